"""Course jobs that write tables: rankings stored in a database, daily totals merged into a
keyed table, and the incremental load of one day's log files.

All of them read the clean log either as a lazy plan over the raw lines or from the
day-partitioned clean table, where a filter on ``day`` prunes whole directories before any
file is opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans import weblog
from tablewright.session import work_dir
from tablewright.sinks import jdbc, keyed
from tablewright.sinks.files import write_parquet

TRAFFIC_TOP_TYPES = "day VARCHAR(20), course_id BIGINT, traffic BIGINT"
DAY_TOP_TYPES = "day VARCHAR(20), course_id BIGINT, times BIGINT"


def scan_partitioned(spark: SparkSession, data_dir: str, day: str = weblog.RANKING_DAY,
                     out_dir: str | None = None) -> DataFrame:
    """Write the day-partitioned clean table, then read back one day; the filter on ``day``
    prunes every other day's directory before any file is opened."""
    out = out_dir or work_dir(spark, "clean_table")
    return weblog.log_clean_job(spark, data_dir, out).where(F.col("day") == F.lit(day))


def _ranking_job(spark: SparkSession, data_dir: str, day: str, course_type: str, measure: str,
                 out_dir: str | None, jdbc_url: str | None, jdbc_table: str, jdbc_properties: dict | None,
                 rename: dict, column_types: str, clean: DataFrame | None) -> DataFrame:
    if clean is None:
        clean = weblog.log_clean_job(spark, data_dir, out_dir or work_dir(spark, f"{jdbc_table}_ranking"))
    ranking = weblog.rank_courses(clean, day, course_type, measure)
    url = jdbc_url or jdbc.jdbc_url_from_session(spark)
    if url:
        to_db = ranking.select("day", "course_id", *[F.col(a).alias(b) for a, b in rename.items()])
        jdbc.write_jdbc(to_db, url, jdbc_table, mode="append", properties=jdbc_properties,
                        column_types=column_types)
    return ranking


def course_traffic_ranking_job(spark: SparkSession, data_dir: str, day: str = weblog.RANKING_DAY,
                               course_type: str = "article", out_dir: str | None = None,
                               jdbc_url: str | None = None, jdbc_properties: dict | None = None,
                               clean: DataFrame | None = None) -> DataFrame:
    """Clean the log into the day-partitioned table, rank one day's courses of one type by
    bytes, and append the ranking to database table ``traffic_top(day, course_id, traffic)``
    when a JDBC URL is given (argument or session setting ``tablewright.jdbc.url``).

    In daily operation the clean table already exists. Pass it as ``clean``, from
    :func:`weblog.read_cleaned` or :func:`read_loaded_table`: nothing is then cleaned again, and
    only the partition of that day is read.
    """
    return _ranking_job(spark, data_dir, day, course_type, "traffic", out_dir, jdbc_url, "traffic_top",
                        jdbc_properties, {"total_traffic": "traffic"}, TRAFFIC_TOP_TYPES, clean)


def course_visits_ranking_job(spark: SparkSession, data_dir: str, day: str = weblog.RANKING_DAY,
                              course_type: str = "article", out_dir: str | None = None,
                              jdbc_url: str | None = None, jdbc_properties: dict | None = None,
                               clean: DataFrame | None = None) -> DataFrame:
    """As :func:`course_traffic_ranking_job`, by visits, into ``day_top(day, course_id, times)``."""
    return _ranking_job(spark, data_dir, day, course_type, "visits", out_dir, jdbc_url, "day_top",
                        jdbc_properties, {"times": "times"}, DAY_TOP_TYPES, clean)


# --------------------------------------------------------------------------------------
# Keyed daily totals
# --------------------------------------------------------------------------------------

TOTALS_KEYS = ("day", "course_type", "course_id")
TOTALS_SCHEMA = "day string, course_type string, course_id bigint, visits bigint, total_traffic bigint"


def file_batch() -> Column:
    """The batch of a raw line: the eight-digit day of its source file."""
    return F.regexp_extract(F.col("source_file"), r"([0-9]{8})\.log$", 1).alias(keyed.BATCH_COL)


def batch_totals(lines: DataFrame) -> DataFrame:
    """Clean a batch of raw lines and sum them per course and day, tagged with their batch."""
    parsed = weblog.parse_access_log(lines)
    clean = parsed.where(F.col("reason").isNull())
    return (clean.groupBy(file_batch(), *TOTALS_KEYS)
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("traffic").alias("total_traffic")))


def merge_course_totals(lines: DataFrame, table_path: str) -> None:
    """Merge the batches present in ``lines`` into the keyed totals table; merging a batch
    again replaces its earlier contribution, also when none of its lines is clean any more."""
    keyed.merge_batches(batch_totals(lines), table_path, lines.select(file_batch()))


def read_course_totals(spark: SparkSession, table_path: str) -> DataFrame:
    return keyed.read_summed(spark, table_path, TOTALS_SCHEMA, TOTALS_KEYS, ("visits", "total_traffic"))


def course_traffic_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge every source-file day of the log into a keyed totals table and return the table."""
    path = table_path or work_dir(spark, "course_totals")
    merge_course_totals(weblog.read_access_log(spark, data_dir), path)
    return read_course_totals(spark, path)


# --------------------------------------------------------------------------------------
# Incremental daily load
# --------------------------------------------------------------------------------------

LOAD_SCHEMA = weblog.CLEAN_SCHEMA + ", file_day string"


def load_day_files(spark: SparkSession, lines: DataFrame, file_day: str, table_path: str,
                   rejects_path: str | None = None) -> None:
    """Load the lines of one file day into the clean table partitioned by ``(file_day, day)``.

    Late lines keep their own event day, but all rows of the batch lie under
    ``file_day=<file_day>``. A load replaces that whole folder, so lines that a corrected file no
    longer has go too. A rerun, also after a stop midway, leaves the same table and never touches
    rows loaded from other files.
    """
    batch = lines.where(F.col("source_file").endswith(f"access-{file_day}.log"))
    parsed = weblog.parse_access_log(batch)
    (weblog.clean_rows(parsed).hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("day").parquet(f"{table_path}/file_day={file_day}"))
    if rejects_path:
        write_parquet(weblog.reject_rows(parsed), f"{rejects_path}/file_day={file_day}")


def read_loaded_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(LOAD_SCHEMA).parquet(table_path)


def log_daily_incremental_load(spark: SparkSession, data_dir: str, file_day: str = "20240311",
                               table_path: str | None = None, rejects_path: str | None = None) -> DataFrame:
    """Load one day's files into the clean table and return the rows that batch contributes."""
    base = work_dir(spark, "incremental_load")
    path = table_path or f"{base}/clean"
    load_day_files(spark, weblog.read_access_log(spark, data_dir), file_day, path, rejects_path or f"{base}/rejects")
    return (read_loaded_table(spark, path).where(F.col("file_day") == F.lit(file_day))
            .select(*weblog.CLEAN_COLUMNS))
