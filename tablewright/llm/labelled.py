"""Word counts of labelled texts, and sums over all of their rows, from which models are fitted."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import ALPHANUMERIC, words_of
from tablewright.operators.joins import join_dimension

#: Bits of a word's hash that tell words apart in a model, which bounds its size.
WORD_BITS = 18


def training_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(text, label)`` of all labelled documents, or of at most ``max_rows``, picked by a hash of their key."""
    picked = labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("label"))
    if max_rows is not None:
        picked = picked.orderBy(F.xxhash64(key), "label").limit(max_rows)
    return join_dimension(docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")), picked, key).select("text", "label")


def is_held_out(key: str = "doc_id"):
    """True for the fifth of the rows that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def slots(hashes: np.ndarray) -> np.ndarray:
    """Place of each word in a model."""
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def word_counts(texts: DataFrame, labels: list) -> np.ndarray:
    """Texts with each word slot under each of ``labels``, from rows ``(text, label)``.

    A word counts once in a text, so that one text repeating it proves little.
    """
    width = len(labels)
    place = {label: i for i, label in enumerate(labels)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width << WORD_BITS, np.int64)
        for batch in batches:
            kind = np.array([place.get(x, -1) for x in batch.column(1).to_pylist()], np.int64)
            for piece in words_of(batch.column(0), ALPHANUMERIC):
                row = np.repeat(np.arange(len(piece.bounds) - 1), np.diff(piece.bounds)) + piece.first_row
                once = np.unique(row << WORD_BITS | slots(piece.hashes))
                row, slot = once >> WORD_BITS, once & (1 << WORD_BITS) - 1
                known = kind[row] >= 0
                total += np.bincount(slot[known] * width + kind[row[known]], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["slot", "n"])

    rows = texts.select("text", "label").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(width << WORD_BITS)
    out[rows["slot"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    return out.reshape(-1, width)


def summed(rows: DataFrame, of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum, over all ``rows`` of ``(x array<double>, label int)``, of an array that ``of`` makes from some rows at a time.

    Its arguments are a matrix with a row for each x, and the labels. Tasks add up their own rows; without rows the sum is empty.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of(batch.column(0).flatten().to_numpy().reshape(len(batch), -1), batch.column(1).to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(float))], names=["slot", "n"])

    total = rows.select("x", "label").mapInArrow(add, "slot long, n double").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    return total.sort_values("slot")["n"].to_numpy(float)


def newton(slopes: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], width: int, penalty: float, steps: int = 30) -> np.ndarray:
    """The weights with the least loss and ridge penalty, by Newton's method; ``slopes`` gives the loss's gradient and its Hessian.

    They are rounded, so that the order in which rows were added up does not show.
    """
    w = np.zeros(width)
    for _ in range(steps):
        gradient, curvature = slopes(w)
        step = np.linalg.solve(curvature + penalty * np.eye(width), -gradient - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return np.round(w, 9)


def fit_logistic(rows: DataFrame, width: int, x_of: Callable[[np.ndarray], np.ndarray], penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression of the label on the ``width`` columns that ``x_of`` makes of each row's x."""
    def slopes(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def of(x: np.ndarray, label: np.ndarray) -> np.ndarray:
            x = x_of(x)
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            return np.concatenate([x.T @ (p - label), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])

        total = summed(rows, of)
        return total[:width], total[width:].reshape(width, width)

    return newton(slopes, width, penalty)
