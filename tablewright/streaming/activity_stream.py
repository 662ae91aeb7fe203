"""Streaming rating ingest, live popular movies and live login streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.runs import day_runs_summary, label_day_runs
from tablewright.plans import logins, movies
from tablewright.session import work_dir
from tablewright.streaming import runner

LINE_SCHEMA = "line string"
LOGIN_SCHEMA = "user_id bigint, dt string, login_status string"
RATINGS_SCHEMA = "user_id int, movie_id int, rating double, timestamp bigint"
#: Schema, keys and values of the table of rating counts.
COUNTS = ("movie_id int, rating_count bigint", ["movie_id"], ["rating_count"])


def start_rating_ingest(spark: SparkSession, source, ratings_path: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Clean arriving rating lines and append them to a Parquet ratings table exactly once."""
    lines = runner.read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)
    writer = movies.parse_ratings(lines).writeStream.format("parquet").outputMode("append")
    return runner.start(writer, checkpoint, available_now, ratings_path)


def rating_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "rating_stream")
    runner.run_to_end(start_rating_ingest(spark, runner.table_files(data_dir, "rating_lines"), f"{out}/ratings",
                                          f"{out}/_checkpoint"))
    return spark.read.schema(RATINGS_SCHEMA).parquet(f"{out}/ratings")


def start_live_rating_counts(spark: SparkSession, source, table: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None):
    """Running rating count per movie, kept in the query's state and stored per epoch."""
    ratings = movies.parse_ratings(runner.read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger))
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(runner.keyed_upserts(table, *COUNTS))
    return runner.start(writer, checkpoint, available_now)


def read_popular_movies(spark: SparkSession, table: str, titles: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most-rated catalogued movies from the live counts."""
    counts = runner.read_epoch_upserts(spark, table, *COUNTS)
    order = [F.col("rating_count").desc(), F.col("movie_id").asc(), F.col("title").asc()]
    top = counts.join(titles, "movie_id").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "movie_id", "title", "rating_count")


def live_popular_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 5) -> DataFrame:
    out = out_dir or work_dir(spark, "live_popular")
    runner.run_to_end(start_live_rating_counts(spark, runner.table_files(data_dir, "rating_lines"), f"{out}/counts",
                                               f"{out}/_checkpoint"))
    titles = movies.clean_movies(spark, data_dir).select("movie_id", "title").distinct()
    return read_popular_movies(spark, f"{out}/counts", titles, n)


def start_success_days(spark: SparkSession, source, days_path: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep each user's distinct success days as attempts stream in, in any order.

    ``dropDuplicates`` on ``(user_id, day)`` holds one state entry per user and day, so
    several logins a day and replayed input count once; the new days are appended to a
    Parquet table through the exactly-once file sink.
    """
    attempts = runner.read_stream(spark, source, LOGIN_SCHEMA, max_files_per_trigger)
    days = (attempts.select("user_id", logins.login_day(F.col("dt")).alias("day"),
                            logins.is_success(F.col("login_status")).alias("ok"))
            .where(F.col("ok") & F.col("day").isNotNull()).select("user_id", "day")
            .dropDuplicates(["user_id", "day"]))
    writer = days.writeStream.format("parquet").outputMode("append")
    return runner.start(writer, checkpoint, available_now, days_path)


def read_streaks(spark: SparkSession, days_path: str, min_days: int = 8) -> DataFrame:
    """Runs of at least ``min_days`` days over the success days collected so far; late days
    that fill a gap merge the runs on either side."""
    days = spark.read.schema("user_id bigint, day date").parquet(days_path)
    runs = day_runs_summary(label_day_runs(days, "user_id", "day"), "user_id", "day")
    return runs.where(F.col("days") >= min_days).select("user_id", "anchor", "start_day", "end_day", "days")


def live_login_streaks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long login streaks over the success days that the stream has collected."""
    out = out_dir or work_dir(spark, "live_streaks")
    runner.run_to_end(start_success_days(spark, runner.table_files(data_dir, "login_attempts"), f"{out}/days", f"{out}/_checkpoint"))
    return read_streaks(spark, f"{out}/days")
