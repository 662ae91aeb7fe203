"""Channel viewing totals. A few channels take most views; both reports are hash aggregates
with partial aggregation, and the distinct-viewer count is planned as a first aggregation by
``(channel, user)``, which spreads a hot channel's viewers over all tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table


def channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views (rows) and minutes (non-null values as written) per channel."""
    return (read_table(spark, data_dir, "channel_views").groupBy("channel")
            .agg(F.count(F.lit(1)).alias("views"), F.sum("minutes").alias("total_minutes")))


def channel_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers per channel and their mean non-negative minutes per viewer."""
    views = read_table(spark, data_dir, "channel_views")
    valid = F.when(F.col("minutes") >= 0, F.col("minutes"))
    return (views.groupBy("channel")
            .agg(F.countDistinct("user_id").alias("viewers"), F.coalesce(F.sum(valid), F.lit(0)).alias("_m"))
            .select("channel", "viewers", (F.col("_m") / F.col("viewers")).alias("minutes_per_viewer")))
