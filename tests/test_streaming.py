"""Streaming jobs: the final result equals the batch job, also across a stop and restart."""

import tempfile

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from tablewright.plans import activity_sql, movies_sql, weblog, weblog_sql
from tablewright.sinks import versions
from tablewright.streaming import activity_stream, runner, weblog_stream


def land_in_parts(spark, data_dir, table, parts):
    """Copy a table into a fresh landing folder as ``parts`` files, and return the folder and
    the file paths in arrival order (the test moves them in one by one)."""
    staging = tempfile.mkdtemp(prefix="stage-", dir="/tmp") + "/parts"
    df = spark.read.parquet(f"{data_dir}/{table}.parquet").withColumn("_part", F.pmod(F.xxhash64("*"), F.lit(parts)))
    df.write.partitionBy("_part").parquet(staging)
    return staging


def arrive(spark, staging, landing, part):
    spark.read.parquet(f"{staging}/_part={part}").write.mode("append").parquet(landing)


@pytest.fixture
def folders():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def test_log_ingest_survives_restart(spark, folders):
    data_dir = f"{data_root()}/odd"
    staging = land_in_parts(spark, data_dir, "access_log", 3)
    landing = f"{folders}/landing"
    arrive(spark, staging, landing, 0)
    for q in weblog_stream.start_log_ingest(spark, landing, f"{folders}/clean", f"{folders}/rejects",
                                            f"{folders}/ckpt", max_files_per_trigger=1):
        runner.run_to_end(q)
    arrive(spark, staging, landing, 1)
    arrive(spark, staging, landing, 2)
    for _ in range(2):  # a restart, then a restart with nothing new
        for q in weblog_stream.start_log_ingest(spark, landing, f"{folders}/clean", f"{folders}/rejects",
                                                f"{folders}/ckpt", max_files_per_trigger=1):
            runner.run_to_end(q)
    from tablewright.plans import weblog
    got = rows_of_spark(weblog.read_clean_table(spark, f"{folders}/clean"))
    want = rows_of_duck(duck(data_dir), weblog_sql.LOG_CLEAN_SQL)
    assert_same_rows(got, want, "log_stream_ingest")
    rejects = rows_of_spark(weblog.read_rejects_table(spark, f"{folders}/rejects"))
    assert_same_rows(rejects, rows_of_duck(duck(data_dir), weblog_sql.LOG_REJECTS_SQL), "stream rejects")


def test_live_course_traffic_restart(spark, folders):
    data_dir = f"{data_root()}/odd"
    staging = land_in_parts(spark, data_dir, "access_log", 2)
    landing = f"{folders}/landing"
    arrive(spark, staging, landing, 0)
    runner.run_to_end(weblog_stream.start_live_course_traffic(spark, landing, f"{folders}/t", f"{folders}/c"))
    arrive(spark, staging, landing, 1)
    runner.run_to_end(weblog_stream.start_live_course_traffic(spark, landing, f"{folders}/t", f"{folders}/c"))
    got = rows_of_spark(weblog_stream.read_live_course_traffic(spark, f"{folders}/t"))
    assert_same_rows(got, rows_of_duck(duck(data_dir), weblog_sql.COURSE_DAILY_TOTALS_SQL), "live totals")


def test_live_totals_are_put_together_and_stay_right(spark, folders):
    data_dir = f"{data_root()}/odd"
    staging = land_in_parts(spark, data_dir, "access_log", 5)
    landing, table = f"{folders}/landing", f"{folders}/t"
    want = duck(data_dir)
    for part in range(5):
        arrive(spark, staging, landing, part)
        runner.run_to_end(weblog_stream.start_live_course_traffic(spark, landing, table, f"{folders}/c", compact_every=2))
    whole = versions.versions(spark, f"{table}/_compacted")
    assert len(whole) >= 2 and all(v % 2 for v in whole)
    read = weblog_stream.read_live_course_traffic(spark, table)
    opened = {f.split("epoch_id=")[1].split("/")[0] for f in read.inputFiles() if "epoch_id=" in f}
    assert all(int(epoch) > whole[-1] for epoch in opened)
    assert_same_rows(rows_of_spark(read), rows_of_duck(want, weblog_sql.COURSE_DAILY_TOTALS_SQL), "compacted totals")


HOURLY_SQL = weblog_sql.LIVE_HOURLY_COURSE_VISITS_SQL



def test_live_hourly_visits(spark):
    data_dir = f"{data_root()}/odd"
    got = rows_of_spark(weblog_stream.live_hourly_course_visits(spark, data_dir))
    assert_same_rows(got, rows_of_duck(duck(data_dir), HOURLY_SQL), "hourly")


def test_rating_ingest_and_popular_movies(spark, folders):
    data_dir = f"{data_root()}/odd"
    staging = land_in_parts(spark, data_dir, "rating_lines", 2)
    landing = f"{folders}/landing"
    arrive(spark, staging, landing, 0)
    runner.run_to_end(activity_stream.start_rating_ingest(spark, landing, f"{folders}/r", f"{folders}/c1"))
    runner.run_to_end(activity_stream.start_live_rating_counts(spark, landing, f"{folders}/n", f"{folders}/c2"))
    arrive(spark, staging, landing, 1)
    runner.run_to_end(activity_stream.start_rating_ingest(spark, landing, f"{folders}/r", f"{folders}/c1"))
    runner.run_to_end(activity_stream.start_live_rating_counts(spark, landing, f"{folders}/n", f"{folders}/c2"))
    got = rows_of_spark(spark.read.schema(activity_stream.RATINGS_SCHEMA).parquet(f"{folders}/r"))
    assert_same_rows(got, rows_of_duck(duck(data_dir), movies_sql.CLEAN_RATINGS_SQL), "rating ingest")
    from tablewright.plans import movies
    titles = movies.clean_movies(spark, data_dir).select("movie_id", "title").distinct()
    top = rows_of_spark(activity_stream.read_popular_movies(spark, f"{folders}/n", titles))
    assert_same_rows(top, rows_of_duck(duck(data_dir), movies_sql.POPULAR_MOVIES_SQL), "live popular")


def test_live_login_streaks_out_of_order(spark, folders):
    data_dir = f"{data_root()}/odd"
    staging = land_in_parts(spark, data_dir, "login_attempts", 3)
    landing = f"{folders}/landing"
    for part in (2, 0, 1):
        arrive(spark, staging, landing, part)
        runner.run_to_end(activity_stream.start_success_days(spark, landing, f"{folders}/d", f"{folders}/c"))
    got = rows_of_spark(activity_stream.read_streaks(spark, f"{folders}/d"))
    assert_same_rows(got, rows_of_duck(duck(data_dir), activity_sql.LOGIN_STREAKS_SQL), "live streaks")


def test_log_ingest_from_arriving_text_files(spark, folders):
    lines = spark.read.parquet(f"{data_root()}/odd/access_log.parquet")
    landing = runner.TextFiles(f"{folders}/landing")
    for part in range(2):
        lines.where(F.pmod(F.xxhash64("*"), F.lit(2)) == part).select("line").write.text(f"{landing.folder}/web{part}/access.log")
        for query in weblog_stream.start_log_ingest(spark, landing, f"{folders}/clean", f"{folders}/rejects", f"{folders}/c"):
            runner.run_to_end(query)
    got = rows_of_spark(weblog.read_clean_table(spark, f"{folders}/clean"))
    assert_same_rows(got, rows_of_duck(duck(f"{data_root()}/odd"), weblog_sql.LOG_CLEAN_SQL), "text ingest")
    files = weblog.read_rejects_table(spark, f"{folders}/rejects").select("source_file").distinct().collect()
    assert {f.source_file for f in files} == {"web0/access.log", "web1/access.log"}


def test_rating_ingest_from_arriving_text_files(spark, folders):
    spark.read.parquet(f"{data_root()}/odd/rating_lines.parquet").select("line").write.text(f"{folders}/landing")
    runner.run_to_end(activity_stream.start_rating_ingest(spark, runner.TextFiles(f"{folders}/landing"), f"{folders}/r", f"{folders}/c"))
    got = rows_of_spark(spark.read.schema(activity_stream.RATINGS_SCHEMA).parquet(f"{folders}/r"))
    assert_same_rows(got, rows_of_duck(duck(f"{data_root()}/odd"), movies_sql.CLEAN_RATINGS_SQL), "text ratings")
