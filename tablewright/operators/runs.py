"""Consecutive-day runs (gaps and islands).

Within one key's distinct days in date order, ``day - row_number`` (the *anchor*) stays
constant along a run of consecutive calendar days and changes at every gap, so grouping by
``(key, anchor)`` yields the runs. Days are made distinct per key first, so a key's window
holds at most one row per calendar day however many events it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_day_runs(days: DataFrame, key: str, day: str) -> DataFrame:
    """``(key, day, day_no, anchor)`` for the distinct ``(key, day)`` pairs of ``days``."""
    distinct_days = days.select(key, day).where(F.col(day).isNotNull()).distinct()
    day_no = F.row_number().over(Window.partitionBy(key).orderBy(day))
    return (distinct_days.withColumn("day_no", day_no)
            .withColumn("anchor", F.date_sub(F.col(day), F.col("day_no"))))


def day_runs_summary(labelled: DataFrame, key: str, day: str) -> DataFrame:
    """One row per run: ``(key, anchor, start_day, end_day, days)``."""
    return labelled.groupBy(key, "anchor").agg(
        F.min(day).alias("start_day"), F.max(day).alias("end_day"), F.count(F.lit(1)).alias("days"))
