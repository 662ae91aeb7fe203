"""Streaming access-log jobs: continuous cleaning, live course totals and hourly visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import timefmt
from tablewright.plans import weblog
from tablewright.session import work_dir
from tablewright.streaming import runner

LOG_SCHEMA = "line string, source_file string"
# Schema, keys and values of the live tables.
TOTALS = ("day string, course_type string, course_id bigint, visits bigint, total_traffic bigint",
          ["day", "course_type", "course_id"], ["visits", "total_traffic"])
HOURLY = ("window_start string, course_type string, course_id bigint, visits bigint",
          ["window_start", "course_type", "course_id"], ["visits"])


def clean_stream(spark: SparkSession, source, max_files_per_trigger: int | None = None) -> DataFrame:
    return weblog.parse_access_log(runner.read_stream(spark, source, LOG_SCHEMA, max_files_per_trigger))


def start_log_ingest(spark: SparkSession, source, clean_path: str, rejects_path: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append clean rows (partitioned by day) and rejected lines to two Parquet tables.

    The file sink commits each batch's files in its own log, and readers of the table see
    only committed files, so a restart from ``checkpoint`` neither loses nor repeats lines.
    """
    parsed = clean_stream(spark, source, max_files_per_trigger)
    clean = (weblog.clean_rows(parsed).writeStream.format("parquet").partitionBy("day").outputMode("append"))
    rejects = weblog.reject_rows(parsed).writeStream.format("parquet").outputMode("append")
    return [runner.start(clean, f"{checkpoint}/clean", available_now, clean_path),
            runner.start(rejects, f"{checkpoint}/rejects", available_now, rejects_path)]


def log_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "log_stream")
    for q in start_log_ingest(spark, runner.table_files(data_dir, "access_log"), f"{out}/clean", f"{out}/rejects",
                              f"{out}/_checkpoints"):
        runner.run_to_end(q)
    return weblog.read_clean_table(spark, f"{out}/clean")


def start_live_course_traffic(spark: SparkSession, source, table: str, checkpoint: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None, compact_every: int = 100):
    """Running visits and bytes per ``(day, course_type, course_id)``.

    The totals live in the query's state store; each batch emits only the keys it changed
    (update mode), stored per epoch and put together by :func:`runner.keyed_upserts`.
    """
    totals = weblog.course_totals(weblog.clean_rows(clean_stream(spark, source, max_files_per_trigger)))
    writer = totals.writeStream.outputMode("update").foreachBatch(runner.keyed_upserts(table, *TOTALS, compact_every))
    return runner.start(writer, checkpoint, available_now)


def read_live_course_traffic(spark: SparkSession, table: str) -> DataFrame:
    return runner.read_epoch_upserts(spark, table, *TOTALS)


def live_course_traffic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "live_course_traffic")
    runner.run_to_end(start_live_course_traffic(spark, runner.table_files(data_dir, "access_log"), f"{out}/table",
                                                f"{out}/_checkpoint"))
    return read_live_course_traffic(spark, f"{out}/table")


def hourly_visits(clean: DataFrame, offset: str = weblog.LOCAL_OFFSET) -> DataFrame:
    """Visits per tumbling event-time hour and course; every row counts, however late.

    ``clean`` carries ``epoch``, the instant of each row. The hour window is fixed local
    hours: its start is the instant minus the local seconds past the hour. There is no
    watermark: dropping late rows is not allowed here, so state is kept for every hour seen.
    """
    local = F.col("epoch") + F.lit(timefmt.parse_offset(offset))
    start = F.col("epoch") - F.pmod(local, F.lit(3600))
    counts = clean.groupBy(start.alias("_hour"), "course_type", "course_id").agg(F.count(F.lit(1)).alias("visits"))
    return counts.select(weblog.render_local(F.col("_hour"), offset).alias("window_start"), "course_type",
                         "course_id", "visits")


def start_live_hourly_course_visits(spark: SparkSession, source, table: str, checkpoint: str,
                                    available_now: bool = True, max_files_per_trigger: int | None = None):
    parsed = clean_stream(spark, source, max_files_per_trigger)
    counts = hourly_visits(parsed.where(F.col("reason").isNull()).select(*weblog.CLEAN_COLUMNS, "epoch"))
    writer = counts.writeStream.outputMode("update").foreachBatch(runner.keyed_upserts(table, *HOURLY))
    return runner.start(writer, checkpoint, available_now)


def read_live_hourly_course_visits(spark: SparkSession, table: str) -> DataFrame:
    return runner.read_epoch_upserts(spark, table, *HOURLY)


def live_hourly_course_visits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "live_hourly_visits")
    runner.run_to_end(start_live_hourly_course_visits(spark, runner.table_files(data_dir, "access_log"), f"{out}/table",
                                                      f"{out}/_checkpoint"))
    return read_live_hourly_course_visits(spark, f"{out}/table")
