"""Text quality by pairwise ranking.

A Bradley-Terry model gives each document a worth; the chance that one is preferred to another is
the logistic function of the difference. Worth is linear in the make-up of the text and in how
much oftener its words stand in good texts than in bad ones, so it is
learned as a logistic regression on the feature differences of all preference pairs (a good document and
a bad one). How a document fares in its pairs depends only on its own worth and on how the worths of the other kind are
spread, so a pass over the documents sums over all pairs without forming any.
Documents are then kept or not by a quantile of the worths of the training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.labelled import is_held_out, newton, slots, summed, training_texts, word_counts
from tablewright.llm.words import ALPHANUMERIC, NON_SPACE, words_of
from tablewright.session import materialize
from tablewright.sources.tables import read_table

#: Weight of the ridge penalty beside the mean loss of a pair.
PENALTY = 0.001
#: Places between which worths are told apart: some for the spread of worths while learning, many for the cut.
PLACES, CUTS = np.linspace(-30, 30, 241), np.linspace(-30, 30, 60_001)
#: Texts' worth of belief that a word says nothing about quality.
DOUBT = 4.0
#: Score of a document at the quantile that parts good from bad.
CUT = 0.3


def _classes() -> np.ndarray:
    """Classes of bytes whose shares describe a text: each punctuation mark, letters by case,
    digits, white space, line ends, controls and non-ASCII."""
    table = np.zeros(256, np.int64)
    kinds = {c: i for i, c in enumerate(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum())}
    n = len(kinds)
    for byte in range(256):
        c = chr(byte)
        table[byte] = (kinds[c] if c in kinds else n if byte > 0x7F else n + 1 if c.isupper() else n + 2 if c.islower() else n + 3 if c.isdigit()
                       else n + 4 if c == " " else n + 5 if c == "\n" else n + 6)
    return table


_CLASSES = _classes()
_WIDTH = int(_CLASSES.max()) + 1


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: root shares of byte classes, word length, share of repeated words, length."""
    rows = []
    for piece in words_of(texts, NON_SPACE):
        size, n = np.diff(piece.text_starts), len(piece.text_starts) - 1
        row = np.repeat(np.arange(n), size)
        share = np.bincount(row * _WIDTH + _CLASSES[piece.data], minlength=n * _WIDTH).reshape(n, _WIDTH) / np.maximum(size, 1)[:, None]
        words = np.diff(piece.bounds)
        distinct = [len(np.unique(piece.hashes[a:b])) for a, b in zip(piece.bounds[:-1], piece.bounds[1:])]
        rows.append(np.column_stack([np.sqrt(share), np.log1p(size / np.maximum(words, 1)), 1 - np.array(distinct) / np.maximum(words, 1), np.log1p(words) / 10]))
    return np.concatenate(rows) if rows else np.zeros((0, _WIDTH + 3))


def word_gains(counts: np.ndarray) -> np.ndarray:
    """What each word says for a text: log-odds of good against bad texts, from the number of bad and good texts with
    the word. A word never seen says nothing."""
    share = (counts.sum(0) + 1) / (counts.sum() + 2)
    bad, good = ((counts + DOUBT * share) / share).T
    return np.log(good / bad).astype(np.float32)


def word_evidence(texts: pa.Array, gains: np.ndarray) -> np.ndarray:
    """Mean gain of each text's words, repeated ones included; 0 without words."""
    means = []
    for piece in words_of(texts, ALPHANUMERIC):
        size = np.diff(piece.bounds)
        total = np.bincount(np.repeat(np.arange(len(size)), size), gains[slots(piece.hashes)], len(size))
        means.append(total / np.maximum(size, 1))
    return np.concatenate(means) if means else np.zeros(0)


class Model(NamedTuple):
    gains: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def worth(self, texts: pa.Array) -> np.ndarray:
        x = np.column_stack([features(texts), word_evidence(texts, self.gains)])
        return (x - self.centre) / self.spread @ self.weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """0 to 1, rising with worth, ``CUT`` at the cutting quantile."""
        return 1 / (1 + np.exp(-np.clip(self.worth(texts) - self.cut + np.log(CUT / (1 - CUT)), -30, 30)))


def fit(texts: DataFrame) -> Model:
    """Learn from rows ``(text, label)``, label 1 being good; without rows of both kinds every text scores alike.

    What words say is counted in one half of the texts for the other half, as a word's own text would speak for it.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    counts = word_counts(texts.select("text", (2 * half + F.col("label")).cast("int").alias("label")), [0, 1, 2, 3])
    of_other_half = word_gains(counts[:, 2:]), word_gains(counts[:, :2])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = np.where(np.asarray(batch.column(2)) == 0, *(word_evidence(batch.column(0), gains) for gains in of_other_half))
            x = np.column_stack([features(batch.column(0)), evidence])
            yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64())), batch.column(1)], names=["x", "label"])

    rows = materialize(texts.select("text", "label", half.alias("half")).mapInArrow(measure, "x array<double>, label int"))
    gains, width = word_gains(counts[:, :2] + counts[:, 2:]), _WIDTH + 4
    total = summed(rows, lambda x, label: np.concatenate([[(label == 0).sum(), (label == 1).sum()], x.sum(0), (x * x).sum(0)]))
    if not len(total) or not total[:2].all():
        return Model(gains, np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    centre, squares = total[2:].reshape(2, width) / total[:2].sum()
    spread = np.sqrt(np.maximum(squares - centre ** 2, 0)) + 0.01
    weights = newton(lambda w: _pair_slopes(rows, centre, spread, w, total[:2]), width, PENALTY)

    def spread_of(x: np.ndarray, label: np.ndarray) -> np.ndarray:
        place = np.searchsorted(CUTS[1:-1], (x - centre) / spread @ weights, "right")
        return np.bincount(label * (len(CUTS) - 1) + place, minlength=2 * (len(CUTS) - 1))

    # Of all quantiles, the one that parts the labels best, errors on either side weighing the same.
    below = np.cumsum(summed(rows, spread_of).reshape(2, -1), axis=1)
    cuts = np.searchsorted(below.sum(0), np.arange(1, 100) / 100 * below[:, -1].sum())
    right = below[0, cuts] / below[0, -1] - below[1, cuts] / below[1, -1]
    return Model(gains, centre, spread, weights, float(CUTS[cuts[int(np.argmax(right))] + 1]))


def _pair_slopes(rows: DataFrame, centre: np.ndarray, spread: np.ndarray, w: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and Hessian of the mean loss over all pairs of a good and a bad text.

    The first pass finds how the worths of either kind are spread over ``PLACES``, each shared by the two places beside it.
    """
    n, width = len(PLACES), len(w)

    def placed(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = (x - centre) / spread
        worth = np.clip(x @ w, PLACES[0], PLACES[-1])
        return x, worth, np.minimum(np.searchsorted(PLACES, worth, "right") - 1, n - 2)

    def worths(x: np.ndarray, label: np.ndarray) -> np.ndarray:
        _, worth, at = placed(x)
        share = (worth - PLACES[at]) / (PLACES[1] - PLACES[0])
        return np.bincount(label * n + at, 1 - share, 2 * n) + np.bincount(label * n + at + 1, share, 2 * n)

    bad, good = summed(rows, worths).reshape(2, n) / sizes[:, None]
    wrong = 1 / (1 + np.exp(PLACES[:, None] - PLACES))  # chance that a good text at the first place loses to a bad one at the second
    tied = wrong * (1 - wrong)
    pull, bend = np.stack([good @ wrong, -(wrong @ bad)]), np.stack([good @ tied, tied @ bad])

    def slopes(x: np.ndarray, label: np.ndarray) -> np.ndarray:
        x, worth, at = placed(x)
        pulled, bent = (np.where(label == 0, *(np.interp(worth, PLACES, f) for f in of)) / sizes[label] for of in (pull, bend))
        sums = np.zeros((2 * n, width))
        np.add.at(sums, label * n + at, x / sizes[label][:, None])
        return np.concatenate([x.T @ pulled, ((x * bent[:, None]).T @ x).ravel(), sums.ravel()])

    total = summed(rows, slopes)
    of_bad, of_good = total[width * (width + 1):].reshape(2, n, width)
    both = of_good.T @ tied @ of_bad
    return total[:width], total[width:width * (width + 1)].reshape(width, width) - both - both.T


def score_quality(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` and with ``quality`` (0 to 1), at least ``CUT`` for good texts.

    A null text scores as an empty one. A column named ``quality`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "quality")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(model.score(batch.column(0)))], names=[*kept, "quality"])

    return docs.select(F.col(text).alias("_text"), *kept).mapInArrow(score, T.StructType([*(docs.schema[c] for c in kept), T.StructField("quality", T.DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled ones; a fifth of them is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    scored = score_quality(docs, fit(training_texts(docs, labels, "quality")))
    return scored.select("doc_id", is_held_out().alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= CUT).cast("int").alias("predicted"))
