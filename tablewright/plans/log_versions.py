"""The clean log in published versions: readers never see half a load, and earlier reports can be repeated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans import weblog
from tablewright.session import work_dir
from tablewright.sinks import versions

#: Last file day of each weekly load; one more takes everything later, and files without a day.
WEEKS = ("2024-03-07", "2024-03-14", "2024-03-21", "2024-03-28")


def publish_load(lines: DataFrame, table: str, version: int, adds_to: int | None = None) -> bool:
    """Clean ``lines`` and publish them with all earlier loads; False where that version is there already."""
    clean = weblog.clean_rows(weblog.parse_access_log(lines))
    return versions.publish(clean.hint("rebalance", "day"), table, version, adds_to, ["day"])


def compact(spark: SparkSession, table: str) -> int:
    """Publish the latest version's rows once more in few files per day; returns the new version's number."""
    latest = max(versions.versions(spark, table))
    rows = versions.read_version(spark, table, weblog.CLEAN_SCHEMA, latest)
    versions.publish(rows.hint("rebalance", "day"), table, latest + 1, partition_by=["day"])
    return latest + 1


def daily_by_version(spark: SparkSession, table: str) -> DataFrame:
    """Visits and bytes of each day as each version has them."""
    out = None
    for version in versions.versions(spark, table):
        rows = versions.read_version(spark, table, weblog.CLEAN_SCHEMA, version)
        days = rows.groupBy("day").agg(F.count(F.lit(1)).alias("visits"), F.sum("traffic").alias("total_traffic"))
        days = days.select(F.lit(version).alias("version"), "day", "visits", "total_traffic")
        out = days if out is None else out.unionByName(days)
    return out


def log_version_publish_job(spark: SparkSession, data_dir: str, table: str | None = None, weeks: Sequence[str] = WEEKS) -> DataFrame:
    """Publish the log load by load and report what each version holds. A rerun goes on after the last version."""
    table = table or work_dir(spark, "log_versions")
    lines = weblog.read_access_log(spark, data_dir)
    day = weblog.file_day_of(F.col("source_file"))
    for number, (after, last) in enumerate(zip(["", *weeks], [*weeks, None]), 1):
        load = lines.where((day > after) & (day <= last) if last else day.isNull() | (day > after))
        publish_load(load, table, number, number - 1 or None)
    return daily_by_version(spark, table)
