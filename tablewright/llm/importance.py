"""Importance resampling of documents towards a target collection.

Words and pairs of neighbouring words fall into hashed buckets. What a bucket gains is the logarithm of how
much more often the target has its features than the documents do; a document's weight is the mean
gain of its features. Gumbel noise on the weights makes the highest scores a random draw without
replacement, in which documents like the target are likelier.

Features are found column-wise by Arrow: texts are lower-cased, split and flattened, the words
encoded by a dictionary, and neighbouring numbers of that dictionary stand for pairs, so that each
distinct pair is spelled out and hashed once.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.scratch import Scratch
from tablewright.sources.tables import read_table

#: Hashed buckets of features.
BUCKETS = 10_000
#: What stands between words: every ASCII character but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text whose features are found together; a longer text is taken alone.
PIECE_BYTES = 1 << 22


class Features(NamedTuple):
    """Words of the texts of a piece, and the buckets of all features with the text that each belongs to."""
    words: np.ndarray
    text: np.ndarray
    bucket: np.ndarray


def _buckets(features: pa.Array) -> np.ndarray:
    return np.fromiter((zlib.crc32(x) % BUCKETS for x in features.cast(pa.binary()).to_pylist()), np.int64, len(features))


def features_of(texts: pa.Array) -> Iterator[Features]:
    """Features of the texts, in order, a piece at a time; null is empty."""
    texts = texts.fill_null("")
    ends = np.cumsum(np.asarray(pc.binary_length(texts), np.int64))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PIECE_BYTES, "right")))
        yield _features(texts.slice(at, end - at))
        at = end


def _features(texts: pa.Array) -> Features:
    split = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    encoded = pc.list_flatten(split).dictionary_encode()
    number, text = np.asarray(encoded.indices, np.int64), np.asarray(pc.list_parent_indices(split), np.int64)
    known = encoded.dictionary
    filled = np.asarray(pc.binary_length(known), np.int64)[number] > 0  # a text's ends can leave an empty word
    number, text = number[filled], text[filled]
    together = text[1:] == text[:-1]
    pairs, place = np.unique((number[:-1] * len(known) + number[1:])[together], return_inverse=True)
    written = pc.binary_join_element_wise(known.take(pa.array(pairs // max(len(known), 1))), known.take(pa.array(pairs % max(len(known), 1))), " ")
    return Features(np.bincount(text, minlength=len(texts)), np.concatenate([text, text[1:][together]]),
                    np.concatenate([_buckets(known)[number], _buckets(written)[place]]))


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Features of all texts in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in features_of(batch.column(0)):
                total += np.bincount(piece.bucket, minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What each bucket gains: a thousand times the log-ratio of its smoothed shares, floored."""
    s, t = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(documents.tolist(), target.tolist())], np.int64)


def noise(key: object, seed: int) -> int:
    """A thousand times a Gumbel number that depends on the seed and the key alone, floored."""
    h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, key: str = "doc_id", text: str = "text",
             target_text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words, those like ``target`` likelier.

    Returns ``(key, n_features, weight, score, rank)`` for every row; ``rank`` counts the drawn ones by score
    and is null for the others. Ties go to the smaller key, a null one first. A null or empty text has no
    features and weight 0, as all have where both collections are empty. Rows that share a key have the
    same noise and count each. Other columns are left out.
    """
    gain = gains(bucket_counts(docs, text), bucket_counts(target, target_text))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = [], [], []
            for piece in features_of(batch.column(1)):
                n = np.bincount(piece.text, minlength=len(piece.words))
                order = np.argsort(piece.text, kind="stable")
                summed = np.concatenate([[0], np.cumsum(gain[piece.bucket[order]])])
                ends = np.cumsum(n)
                weight.append((summed[ends] - summed[ends - n]) // np.maximum(n, 1))
                words.append(piece.words)
                features.append(n)
            if not words:
                continue
            weight = np.concatenate(weight)
            total = weight + np.array([noise(x, seed) for x in batch.column(0).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x) for x in (np.concatenate(features), weight, total)), pa.array(np.concatenate(words) >= least_words)],
                                             names=["key", "n_features", "weight", "score", "fit"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    numbers = [T.StructField(x, T.LongType()) for x in ("n_features", "weight", "score")]
    scratch = Scratch(docs.sparkSession, "importance")
    scored = scratch.keep(rows.mapInArrow(score, T.StructType([rows.schema["key"], *numbers, T.StructField("fit", T.BooleanType())])))

    # Scores are whole numbers within some ten thousand, so one row for each tells how many rows come before it.
    levels = scored.where("fit").groupBy("score").agg(F.count(F.lit(1)).alias("here"))
    before = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.floor(F.sum("here").over(Window.partitionBy(F.lit(0))) * percent / 100)
    levels = levels.select("score", F.coalesce(F.sum("here").over(before), F.lit(0)).alias("before"), wanted.alias("wanted"))
    within = Window.partitionBy("score").orderBy("key", "n_features", "weight")
    placed = (scored.where("fit").join(F.broadcast(levels.where("before < wanted")), "score")
              .withColumn("rank", (F.col("before") + F.row_number().over(within)).cast("long")))
    rank = F.when(F.col("rank") <= F.col("wanted"), F.col("rank"))
    columns = [F.col("key").alias(key), "n_features", "weight", "score"]
    drawn = placed.select(*columns, rank.alias("rank"))
    others = scored.join(F.broadcast(levels.where("before < wanted").select(F.col("score").alias("level"))), (F.col("score") == F.col("level")) & F.col("fit"), "left_anti")
    return scratch.finish(drawn.unionByName(others.select(*columns, F.lit(None).cast("long").alias("rank"))))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
