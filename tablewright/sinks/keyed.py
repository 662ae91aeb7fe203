"""Keyed tables that accept repeated and out-of-order batch merges.

A keyed table is stored as one Parquet partition per source batch (``batch=<id>``). Merging a
batch overwrites only that batch's partition (dynamic partition overwrite), so merging the
same batch again replaces what it contributed instead of adding to it, and a merge that
stopped midway is simply merged again. Reading the table reduces the batch partitions to one
row per key with an aggregate that does not depend on batch order: a sum for additive
totals, or a "latest wins" choice for upserts. The reduction is a partial-then-final
aggregation, so the read scales with the number of keys, not with the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch"


def merge_batches(rows: DataFrame, table_path: str, batches: DataFrame, batch_col: str = BATCH_COL) -> None:
    """Write ``rows`` (which carry ``batch_col``) into their batch partitions, replacing only
    the partitions of the batches that ``batches`` names in the same column.

    Each of them gets one more row without keys, which readers leave out. So a batch that has no
    rows any more is replaced as well.
    """
    marks = batches.select(batch_col).distinct()
    (rows.unionByName(marks, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col).parquet(table_path))


def read_summed(spark: SparkSession, table_path: str, schema: str, keys: Sequence[str],
                measures: Sequence[str]) -> DataFrame:
    """The keyed view of an additive table: measures summed over every batch."""
    stored = spark.read.schema(f"{schema}, {BATCH_COL} string").parquet(table_path)
    return stored.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def read_latest(spark: SparkSession, table_path: str, schema: str, keys: Sequence[str],
                order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The keyed view of an upsert table: per key, the row with the largest ``order`` tuple."""
    stored = spark.read.schema(f"{schema}, {BATCH_COL} string").parquet(table_path)
    return latest_per_key(stored.where(F.col(keys[0]).isNotNull()), keys, order, values)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key holding the values of the row with the largest ``order`` tuple.

    ``max`` over a struct compares field by field, so this is a hash aggregation with
    partial aggregation, not a sort or a window: a hot key is reduced inside every task.
    """
    best: Column = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in values]))
    picked = df.groupBy(*keys).agg(best.alias("_best"))
    out = [F.col(k) for k in keys]
    for c in values:
        out.append(F.col(f"_best._v_{c}").alias(c) if c not in order else F.col(f"_best.{c}").alias(c))
    return picked.select(*out)
