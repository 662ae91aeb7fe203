"""Monthly visit reports: running maximum and total, and change against the previous month.

Months are opaque text ordered by code point, so a month written with an unusual hyphen is
its own month; a null month sorts after every known month. Visits are summed per user and month first, so each user's window holds one
row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators import running as run_ops
from tablewright.sources.tables import read_table


def monthly_visits(spark: SparkSession, data_dir: str, out: str = "visits") -> DataFrame:
    return run_ops.period_totals(read_table(spark, data_dir, "user_visits"), "user_id", "month", "visits", out)


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per user and month (non-null values summed, repeated rows counted)."""
    return monthly_visits(spark, data_dir)


def running_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = monthly_visits(spark, data_dir)
    return run_ops.running(monthly, "user_id", "month", "visits", {"max_visits": "max", "total_visits": "sum"})


def running_monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = monthly_visits(spark, data_dir, out="amount")
    return run_ops.running(monthly, "user_id", "month", "amount", {"running_total": "sum"})


def visits_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("month").asc_nulls_last())
    return (monthly_visits(spark, data_dir)
            .withColumn("prev_month", F.lag("month").over(w))
            .withColumn("change", F.col("visits") - F.lag("visits").over(w)))
