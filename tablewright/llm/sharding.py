"""Byte-bounded shards by extendible hashing.

A directory maps leading bits of a document's hash to shards. It starts with about as many
buckets as full shards are needed; only a bucket over the byte limit splits on its next bit, again
and again, until every shard fits. Adding data therefore moves only documents of shards that
overflow. The directory is made from byte totals of small cells of the hash range, so the texts
themselves are neither moved nor grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.scratch import Scratch
from tablewright.sources.tables import read_table

#: Bits by which one round can split a bucket.
ROUND_BITS = 8
#: Bits of the hash that can be used.
HASH_BITS = 60


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", max_bytes: int = 128 << 20) -> DataFrame:
    """``(key, n_bytes, shard, shard_bytes)`` per row of ``docs``.

    ``shard`` names the leading hash bits of the shard, which holds ``shard_bytes``, at most
    ``max_bytes`` unless a single text (with rows equal to it, which hash alike) is larger: that
    one is a shard alone. The hash covers key and text, so many rows under one key still spread;
    null keys and texts hash as null and an empty text, of 0 bytes.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    body = F.coalesce(F.col(text), F.lit(""))
    rows = scratch.keep(docs.select(F.col(key).alias("key"), F.octet_length(body).cast("long").alias("n_bytes"),
                                    F.shiftrightunsigned(F.xxhash64(F.col(key), body), 64 - HASH_BITS).alias("hash")))
    total = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    depth = max(0, (total // max_bytes).bit_length() - 1)
    prefix = lambda bits: F.shiftright("hash", HASH_BITS - bits)

    open_rows, done = rows.withColumn("start", F.lit(depth)), None
    while True:
        # Byte totals of cells ROUND_BITS deeper than the buckets, then of every bucket between.
        deepest = min(depth + ROUND_BITS, HASH_BITS)
        cells = open_rows.groupBy(prefix(deepest).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), (F.min("hash") == F.max("hash")).alias("alone"))
        sums = [F.sum("n_bytes").over(Window.partitionBy(F.shiftright("cell", deepest - bits))) for bits in range(depth, deepest + 1)]
        cells = cells.withColumn("sums", F.array(*sums)).withColumn("fits", F.array_position(F.transform("sums", lambda s: s <= max_bytes), True).cast("int"))
        cells = cells.select("cell", F.when(F.col("fits") > 0, depth + F.col("fits") - 1).when(F.col("alone") | F.lit(deepest == HASH_BITS), deepest).alias("bits"),
                             F.when(F.col("fits") > 0, F.element_at("sums", F.greatest("fits", F.lit(1)))).otherwise(F.col("n_bytes")).alias("shard_bytes"))
        placed = scratch.keep(open_rows.drop("bits", "shard_bytes", "start").withColumn("cell", prefix(deepest)).join(cells, "cell").drop("cell"))
        fitting = placed.where("bits is not null")
        done = fitting if done is None else done.unionByName(fitting)
        open_rows = placed.where("bits is null")
        if deepest == HASH_BITS or open_rows.isEmpty():
            break
        depth = deepest
    shard = F.concat_ws("-", "bits", F.substr(F.lpad(F.bin("hash"), HASH_BITS, "0"), F.lit(1), F.col("bits")))
    return scratch.finish(done.select(F.col("key").alias(key), "n_bytes", shard.alias("shard"), "shard_bytes"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, each shard at most 128 MB of text."""
    return assign_shards(read_table(spark, data_dir, "documents"))
