"""Daily work on the stored access log: loading folders of log files, recovering rejected lines
and ranking courses from the clean table without cleaning the log again.

The stored log is the folder that :func:`weblog.write_clean_and_rejects` writes.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import weblog as fields
from tablewright.plans import weblog
from tablewright.session import materialize
from tablewright.sources.text import scan_named_lines

# Month names as most web servers write them.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
NAMED_MONTH = r"^[0-9]{2}/[A-Za-z]{3}/"
STORED_SCHEMA = f"{weblog.CLEAN_SCHEMA}, line string, source_file string, reason string, rejects_file string, outcome string"
GROWTH_SCHEMA = "position int, course_type string, course_id bigint, visits bigint, prev_visits bigint, change bigint"


def load_log_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Clean every log file under ``folder`` into the stored log at ``out_dir``, which is replaced.

    Returns the lines read, cleaned and rejected per file, counted in the stored rows, so the
    report says what really arrived. Only two small columns are read for it.
    """
    weblog.write_clean_and_rejects(weblog.parse_access_log(scan_named_lines(spark, folder)), out_dir)
    stored = spark.read.schema("source_file string, outcome string, day string").parquet(out_dir)
    return stored.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col("outcome") == "clean").alias("clean_lines"),
        F.count_if(F.col("outcome") == "rejects").alias("rejected_lines"))


def with_month_number(line: Column) -> Column:
    """The line with the month name in its time written as a number; null where there is none."""
    tokens = fields.tokens(line)
    time = fields.raw_time(tokens)
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.initcap(F.substring(time, 4, 3)))
    numbered = F.concat(F.substring(time, 1, 3), F.lpad(month.cast("string"), 2, "0"), F.substring(time, 7, 1000))
    rest = F.slice(tokens, F.lit(6), F.greatest(F.size(tokens) - 5, F.lit(0)))
    return F.when(time.rlike(NAMED_MONTH) & (month > 0), F.concat_ws(" ", F.slice(tokens, 1, 3), F.array(numbered), rest))


def recover_named_months(spark: SparkSession, out_dir: str) -> DataFrame:
    """Move rejected lines whose time names its month to the clean rows of the stored log.

    Returns all rows recovered so far. They lie in day partitions of their own and remember the rejects file that
    they come from. One write replaces these partitions and the rejects together, and old files go only when it has
    succeeded. A run that is stopped while they are exchanged leaves rejects files that are read again: what they gave
    before is then replaced, not added to. Lines rejected since the last run add to the days recovered earlier.
    """
    stored = spark.read.schema(STORED_SCHEMA).parquet(out_dir)
    rejects = stored.where("outcome = 'rejects' and reason is not null").select(
        F.col("line").alias("old_line"), "source_file", F.col("reason").alias("old_reason"), F.col("_metadata.file_name").alias("rejects_file"))
    numbered = F.when(F.col("old_reason") == "bad_time", with_month_number(F.col("old_line")))
    parsed = materialize(weblog.parse_access_log(rejects.withColumn("line", F.coalesce(numbered, F.lit("")))))
    recovered = parsed.where("reason is null").select(*weblog.CLEAN_COLUMNS, "source_file", "rejects_file", F.lit("recovered").alias("outcome"))
    if not recovered.isEmpty():
        files, days = parsed.select("rejects_file").distinct(), recovered.select("day").distinct()
        earlier = (stored.where("outcome = 'recovered'").select(*recovered.columns).join(days, "day", "left_semi")
                   .join(files, "rejects_file", "left_anti").select(*recovered.columns))
        left = parsed.where("reason is not null").select(F.col("old_line").alias("line"), "source_file", F.col("old_reason").alias("reason"), F.lit("rejects").alias("outcome"))
        # Without a line left, an empty mark still replaces the old rejects.
        mark = spark.createDataFrame([("rejects",)], "outcome string")
        rows = materialize(recovered.unionByName(earlier).unionByName(left, allowMissingColumns=True).unionByName(mark, allowMissingColumns=True))
        (rows.hint("rebalance", "outcome", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("outcome", "day").parquet(out_dir))
    stored = spark.read.schema(f"{weblog.CLEAN_SCHEMA}, outcome string").parquet(out_dir)
    return stored.where(F.col("outcome") == "recovered").select(*weblog.CLEAN_COLUMNS)


def course_growth(clean: DataFrame, week: str) -> DataFrame:
    """Courses by growth in visits from the week before to the one that starts on day ``week``.

    The filter on ``day`` leaves all but fourteen partitions of the clean table unread. The ranking
    sorts one row per course.
    """
    start = date.fromisoformat(week)
    first, last = start - timedelta(days=7), start + timedelta(days=6)
    later = F.col("day") >= week
    visits = (clean.where(F.col("day").between(first.isoformat(), last.isoformat())).groupBy("course_type", "course_id")
              .agg(F.count_if(later).alias("visits"), F.count_if(~later).alias("prev_visits"))
              .withColumn("change", F.col("visits") - F.col("prev_visits")))
    order = Window.orderBy(F.col("change").desc(), "course_type", "course_id")
    return visits.select(F.row_number().over(order).alias("position"), "course_type", "course_id", "visits", "prev_visits", "change")


def store_course_growth(spark: SparkSession, clean: DataFrame, week: str, table_path: str) -> DataFrame:
    """Store the growth ranking of one week, replacing only that week's earlier ranking."""
    path = f"{table_path}/week={week}"
    course_growth(clean, week).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return spark.read.schema(GROWTH_SCHEMA).parquet(path)
