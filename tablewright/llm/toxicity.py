"""Toxic passages as maximum-scoring segments of word evidence.

Each word weighs the log-odds of standing in a toxic rather than in another text, with a Dirichlet
prior in proportion to the word's overall frequency, brought towards zero by some standard errors,
so that rare words say nothing. Less a drift
that makes ordinary text fall, the weights are added up along the text; one linear scan finds all
maximal segments. Their best sums in clean texts follow an extreme-value law that grows with the
logarithm of the length. Measured against it, a sum means the same in short and in long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.labelled import fit_logistic, is_held_out, slots, summed, training_texts, word_counts
from tablewright.llm.words import ALPHANUMERIC, words_of
from tablewright.session import materialize
from tablewright.sources.tables import read_table

#: Prior belief in each word, as a share of its occurrences, and what every word costs a segment.
PRIOR, DRIFT = 0.1, 0.5
#: Standard errors taken off a word's log-odds.
ERRORS = 3.5
#: Expected number of equally high segments in a clean text below which a passage is significant.
SIGNIFICANT = 0.05

PASSAGES = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("sum", T.DoubleType())]))


class Model(NamedTuple):
    weights: np.ndarray
    decay: float
    scale: float
    calibration: np.ndarray

    def excess(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Minus the logarithm of how many segments that high a clean text of that length has."""
        return self.decay * best - np.log(self.scale * np.maximum(words, 1))

    def score(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        x = np.stack([np.ones(len(best)), self.excess(best, words), best > 0], axis=1)
        return 1 / (1 + np.exp(-np.clip(x @ self.calibration, -30, 30)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments ``(first, last, sum)`` of a sequence, in order.

    Only words with a positive score can begin or end one; the sums between come from running
    totals, so the scan is linear and touches few words of an ordinary text.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    for at in np.flatnonzero(scores > 0).tolist():
        first, low, high = at, total[at], total[at + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= high:
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
        found.append((first, at, low, high))
    return [(first, last, float(high - low)) for first, last, low, high in found]


def _evidence(texts: pa.Array, weights: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of words and the maximal segments, in code points, of each text."""
    for piece in words_of(texts, ALPHANUMERIC):
        scores = weights[slots(piece.hashes)]
        for row, (low, high) in enumerate(zip(piece.bounds[:-1].tolist(), piece.bounds[1:].tolist())):
            own = scores[low:high]
            if not (own > 0).any():
                yield high - low, []
                continue
            text = piece.data[piece.text_starts[row]:piece.text_starts[row + 1]]
            points = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
            place = lambda byte: int(points[byte - piece.text_starts[row]])
            yield high - low, [(place(piece.starts[low + a]), place(piece.ends[low + b]), s) for a, b, s in maximal_segments(own)]


def fit(texts: DataFrame) -> Model:
    """Learn from rows ``(text, label)``, label 1 being toxic; without rows of both kinds every text scores alike."""
    counts = word_counts(texts, [0, 1])
    believed = counts + PRIOR * counts.sum(1, keepdims=True) + 1e-6
    odds = np.log(believed / (believed.sum(0) - believed))
    difference, error = odds[:, 1] - odds[:, 0], np.sqrt((1 / believed).sum(1))
    weights = np.sign(difference) * np.maximum(np.abs(difference) - ERRORS * error, 0) - DRIFT

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [[float(n), max((s for *_, s in found), default=0.0)] for n, found in _evidence(batch.column(0), weights)]
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.list_(pa.float64())), batch.column(1)], names=["x", "label"])

    def of_clean(x: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Texts by label; clean texts with a sum, those sums, and words of clean texts."""
        words, best = x[label == 0].T
        return np.array([(label == 0).sum(), (label == 1).sum(), (best > 0).sum(), best.sum(), words.sum()])

    seen = materialize(texts.mapInArrow(measure, "x array<double>, label int"))  # two numbers for each text
    total = summed(seen, of_clean)
    zeros, ones, hit, sums, words = total if len(total) else np.zeros(5)
    # Above zero the sums of clean texts fall off exponentially; the scale is their number per word.
    model = Model(weights, 1 / max(sums / hit, 0.1) if hit else 1.0, max(hit, 1) / max(words, 1), np.zeros(3))
    if not zeros or not ones:
        return model
    columns = lambda x: np.stack([np.ones(len(x)), model.excess(x[:, 1], x[:, 0]), x[:, 1] > 0], axis=1)
    return model._replace(calibration=fit_logistic(seen, 3, columns))


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``toxicity`` (0 to 1) and ``toxic_passages``: the significant
    ones, in code points.

    A null or empty text has no passage and the score of a text without any evidence. Columns
    named like the added ones are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "toxicity", "toxic_passages")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = list(_evidence(batch.column(0), model.weights))
            words = np.array([n for n, _ in seen], float)
            best = np.array([max((s for *_, s in found), default=0.0) for _, found in seen])
            passages = [[{"start": a, "end": b, "sum": s} for a, b, s in found if model.excess(np.float64(s), np.float64(n)) >= -np.log(SIGNIFICANT)] for n, found in seen]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(model.score(best, words)), pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("sum", pa.float64())])))],
                names=[*kept, "toxicity", "toxic_passages"])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_passages", PASSAGES)])
    return docs.select(F.col(text).alias("_text"), *kept).mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones; a fifth of them is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    scored = score_toxicity(docs, fit(training_texts(docs, labels, "toxic")))
    return scored.select("doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
                         "toxic_passages")
