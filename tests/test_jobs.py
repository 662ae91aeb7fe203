"""Jobs with outputs: reruns, restarts, sinks, approximations and models."""

import math
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from tablewright.operators.ranking import first_rows, rows_to_sort
from tablewright.plans import course_jobs, movies, movies_sql, recommend, weblog, weblog_sql
from tablewright.sinks.jdbc import write_jdbc


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="job-", dir="/tmp")


def odd():
    return f"{data_root()}/odd"


def test_course_totals_merge_is_idempotent_and_order_free(spark, out):
    lines = weblog.read_access_log(spark, odd())
    table = f"{out}/totals"
    days = sorted(r[0] for r in lines.select(F.regexp_extract("source_file", r"([0-9]{8})\.log$", 1)).distinct().collect())
    for day in reversed(days):  # one batch at a time, newest first
        course_jobs.merge_course_totals(lines.where(F.col("source_file").contains(day)), table)
    course_jobs.merge_course_totals(lines.where(F.col("source_file").contains(days[3])), table)  # a rerun
    course_jobs.merge_course_totals(lines, table)  # every batch again
    got = rows_of_spark(course_jobs.read_course_totals(spark, table))
    assert_same_rows(got, rows_of_duck(duck(odd()), weblog_sql.COURSE_DAILY_TOTALS_SQL), "upsert")


def test_incremental_load_reruns_leave_same_table(spark, out):
    lines = weblog.read_access_log(spark, odd())
    table = f"{out}/clean"
    for day in ("20240311", "20240312", "20240311", "20240312"):
        course_jobs.load_day_files(spark, lines, day, table)
    loaded = course_jobs.read_loaded_table(spark, table)
    got = rows_of_spark(loaded.select(*weblog.CLEAN_COLUMNS))
    want = rows_of_duck(duck(odd()), weblog_sql.PARSED_LOG_CTE + """
        SELECT url, course_type, course_id, traffic, ip, city, time, day FROM clean
        WHERE source_file LIKE '%access-20240311.log' OR source_file LIKE '%access-20240312.log'""")
    assert_same_rows(got, want, "incremental")
    # late lines of the 12th's files land in the 11th's partition under their own file day
    assert loaded.where((F.col("file_day") == "20240312") & (F.col("day") < "2024-03-12")).count() > 0


def test_clean_job_partitions_and_accounts_for_every_line(spark, out):
    clean = weblog.log_clean_job(spark, odd(), out)
    rejects = weblog.read_rejected(spark, out)
    assert clean.count() + rejects.count() == weblog.read_access_log(spark, odd()).count()
    assert any(name.startswith("day=2024-03-") for name in os.listdir(f"{out}/outcome=clean"))
    plan = clean.where(F.col("day") == "2024-03-11")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*day#\d+ = 2024-03-11", plan)


def test_format_job_refuses_existing_target(spark, out):
    weblog.log_format_job(spark, odd(), f"{out}/fmt")
    with pytest.raises(Exception):
        weblog.log_format_job(spark, odd(), f"{out}/fmt")


def test_jdbc_errors_are_raised(spark):
    df = spark.createDataFrame([("2024-03-11", 1, 2 ** 40)], "day string, course_id long, traffic long")
    # a made-up URL for the test: no driver serves it, so the write must fail loudly
    with pytest.raises(Exception):
        write_jdbc(df, "jdbc:nosuchdriver://nowhere/db", "traffic_top")


def test_rating_merge_reapplied_batches(spark, out):
    lines = movies.read_table(spark, odd(), "rating_lines").withColumn("batch", F.pmod(F.xxhash64("line"), F.lit(3)).cast("string"))
    table = f"{out}/ratings"
    for b in ("2", "0", "1", "0"):
        movies.merge_rating_batch(lines.where(F.col("batch") == b).drop("batch"), b, table)
    got = rows_of_spark(movies.read_ratings_table(spark, table))
    assert_same_rows(got, rows_of_duck(duck(odd()), movies_sql.LATEST_RATINGS_SQL), "rating merge")


def test_approx_distinct_within_bounds(spark):
    approx = weblog.course_unique_visitors_approx(spark, odd())
    exact = weblog.course_unique_visitors(spark, odd())
    rows = approx.join(exact, ["day", "course_type", "course_id"]).collect()
    assert len(rows) == exact.count()
    errs = [abs(r.visitors_estimate - r.visitors) for r in rows]
    assert all(e <= max(0.1 * r.visitors, 2) for e, r in zip(errs, rows))
    assert sum(e <= max(0.05 * r.visitors, 2) for e, r in zip(errs, rows)) >= 0.95 * len(rows)


def test_monthly_sketch_merge_within_bounds(spark):
    approx = weblog.course_monthly_visitors_approx(spark, odd())
    exact = (weblog.clean_log(spark, odd()).withColumn("month", F.substring("day", 1, 7))
             .groupBy("month", "course_type", "course_id").agg(F.countDistinct("ip").alias("visitors")))
    rows = approx.join(exact, ["month", "course_type", "course_id"]).collect()
    assert len(rows) == exact.count() == approx.count()
    assert all(abs(r.visitors_estimate - r.visitors) <= max(0.05 * r.visitors, 2) for r in rows)


def test_percentiles_within_rank_error(spark):
    got = {r.course_type: r for r in weblog.traffic_percentiles_approx(spark, odd()).collect()}
    values = {}
    for r in weblog.clean_log(spark, odd()).select("course_type", "traffic").collect():
        values.setdefault(r.course_type, []).append(r.traffic)
    for ctype, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[ctype].requests == n
        for q, v in ((0.5, got[ctype].p50), (0.9, got[ctype].p90), (0.99, got[ctype].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (ctype, q)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_prediction_no_worse_than_the_mean(spark, folder):
    data = f"{data_root()}/{folder}"
    pred = recommend.rating_predictions(spark, data).collect()
    train_mean = movies.model_input(spark, data).agg(F.avg("rating")).first()[0]
    scored = [r for r in pred if r.prediction is not None]
    assert len(pred) == 100 and all(0.5 <= r.prediction <= 5.0 for r in scored)
    rmse = math.sqrt(sum((r.prediction - r.rating) ** 2 for r in scored) / len(scored))
    base = math.sqrt(sum((train_mean - r.rating) ** 2 for r in scored) / len(scored))
    assert rmse <= base + 1e-9


def test_learned_recommendations_match_brute_force(spark):
    data = odd()
    got = {(r.user_id, r.rank): r.movie_id for r in recommend.user_movie_recommendations_learned(spark, data).collect()}
    ratings = movies.clean_ratings(spark, data)
    mu, movie_bias, user_bias = recommend.fit_bias_model(ratings)
    bias = {r.movie_id: r.b_movie for r in movie_bias.collect()}
    catalogue = [r.movie_id for r in movies.catalogue(spark, data).collect()]
    seen = {}
    for r in ratings.select("user_id", "movie_id").collect():
        seen.setdefault(r.user_id, set()).add(r.movie_id)
    order = sorted(catalogue, key=lambda m: (-bias.get(m, 0.0), m))
    rated_users = {r.user_id for r in user_bias.collect()}
    want = {}
    for u in rated_users:
        picks = [m for m in order if m not in seen[u]][:10]
        for i, m in enumerate(picks, 1):
            want[(u, i)] = m
    assert got == want


def test_validated_model_uses_biases_when_movies_differ(spark):
    import random

    rng = random.Random(7)
    # made-up ratings for the test: each movie has its own level, plus noise
    level = {m: 1.0 + 4.0 * (m % 5) / 4 for m in range(40)}
    rows = [(u, m, min(5.0, max(0.5, round((level[m] + rng.gauss(0, 0.3)) * 2) / 2)), 1_000_000 + i)
            for i, (u, m) in enumerate((rng.randrange(200), rng.randrange(40)) for _ in range(6000))]
    train = spark.createDataFrame(rows, "user_id int, movie_id int, rating double, timestamp long")
    mu, movie_bias, user_bias = recommend.fit_validated_model(train)
    assert movie_bias.count() == 40
    scored = recommend.predict(train, mu, movie_bias, user_bias).collect()
    rmse = math.sqrt(sum((r.prediction - r.rating) ** 2 for r in scored) / len(scored))
    base = math.sqrt(sum((mu - r.rating) ** 2 for r in scored) / len(scored))
    assert rmse < 0.5 * base


def test_sql_parameters_are_bound_not_spliced(spark):
    from tablewright.plans import sql_views

    views = {"clean_log": weblog.clean_log(spark, odd()), "ratings": movies.clean_ratings(spark, odd())}
    normal = sql_views.run_sql(spark, views, sql_views.COURSE_TRAFFIC_BY_DAY_SQL,
                               {"day": "2024-03-11", "course_type": "video"})
    assert normal.count() > 0
    # a made-up hostile value for the test: bound as data, it matches no row instead of
    # widening the filter
    hostile = sql_views.run_sql(spark, views, sql_views.COURSE_TRAFFIC_BY_DAY_SQL,
                                {"day": "2024-03-11' OR '1'='1", "course_type": "video"})
    assert hostile.count() == 0
    user = movies.clean_ratings(spark, odd()).select("user_id").first()[0]
    got = rows_of_spark(sql_views.run_sql(spark, views, sql_views.USER_RATINGS_SQL, {"user_id": user}))
    want = rows_of_duck(duck(odd()), movies_sql.CLEAN_RATINGS_SQL.replace(
        "SELECT * FROM ratings", f"SELECT * FROM ratings WHERE user_id = {user}"))
    assert_same_rows(got, want, "bound user")


def log_lines(spark, *lines, file="edge01/access-20240311.log"):
    return spark.createDataFrame([(line, file) for line in lines], "line string, source_file string")


def visit(day, url="http://courses.example/article/31"):
    """An access-log line made up for the tests."""
    return f'198.51.100.4 - - [{day}/03/2024:09:10:11 +0800] "GET /a HTTP/1.1" 200 512 "{url}" "agent" x=1'


def test_log_without_clean_lines_gives_no_rows(spark, out):
    log_lines(spark, "noise", "more noise").write.parquet(f"{out}/access_log.parquet")
    assert weblog.log_clean_job(spark, out, f"{out}/clean").count() == 0
    assert weblog.read_rejected(spark, f"{out}/clean").count() == 2
    assert course_jobs.course_visits_ranking_job(spark, out).count() == 0
    assert course_jobs.log_daily_incremental_load(spark, out).count() == 0


def test_clean_table_has_one_file_for_a_small_day(spark, out):
    lines = log_lines(spark, *[visit(day) for day in ("11", "12", "13") for _ in range(40)]).repartition(8)
    weblog.write_clean_and_rejects(weblog.parse_access_log(lines), out)
    files = [name for _, _, names in os.walk(out) for name in names if name.endswith(".parquet")]
    assert len(files) == 3


def test_ranking_from_an_existing_clean_table(spark, out):
    clean = weblog.log_clean_job(spark, odd(), out)
    ranking = course_jobs.course_traffic_ranking_job(spark, "/no/such/folder", clean=clean)
    assert_same_rows(rows_of_spark(ranking), rows_of_duck(duck(odd()), weblog_sql.COURSE_TRAFFIC_RANKING_SQL), "existing table")


def test_reload_drops_what_a_corrected_batch_no_longer_has(spark, out):
    other = log_lines(spark, visit("10"), file="edge01/access-20240310.log")
    with_late, without, unclean = log_lines(spark, visit("11"), visit("10")), log_lines(spark, visit("11")), log_lines(spark, "noise")
    course_jobs.load_day_files(spark, other, "20240310", f"{out}/clean")
    course_jobs.merge_course_totals(other, f"{out}/totals")
    for lines, days in ((with_late, ["10", "10", "11"]), (without, ["10", "11"]), (unclean, ["10"])):
        course_jobs.load_day_files(spark, lines, "20240311", f"{out}/clean")
        assert sorted(r.day[-2:] for r in course_jobs.read_loaded_table(spark, f"{out}/clean").collect()) == days
        course_jobs.merge_course_totals(lines, f"{out}/totals")
        totals = course_jobs.read_course_totals(spark, f"{out}/totals").collect()
        assert sorted(r.day[-2:] for r in totals for _ in range(r.visits)) == days


def test_rating_batch_without_lines_leaves_nothing(spark, out):
    lines = spark.createDataFrame([("1,2,4.5,100",)], "line string")
    movies.merge_rating_batch(lines, "a", out)
    assert movies.read_ratings_table(spark, out).count() == 1
    movies.merge_rating_batch(lines.where("false"), "a", out)
    assert movies.read_ratings_table(spark, out).count() == 0


def test_tab_in_a_url_stays_in_the_url(spark, out):
    log_lines(spark, visit("11", "http://courses.example/a\tb")).write.parquet(f"{out}/access_log.parquet")
    row = weblog.log_format_job(spark, out, f"{out}/text").first()
    assert (row.url, row.traffic, row.ip) == ("http://courses.example/a\tb", "512", "198.51.100.4")


def test_empty_export_is_reported(spark, out):
    for name in ("link_lines", "movie_lines", "rating_lines", "tag_lines"):
        spark.createDataFrame([], "line string").write.parquet(f"{out}/{name}.parquet")
    report = movies.movie_etl_job(spark, out, f"{out}/tables").collect()
    assert sorted(tuple(r) for r in report) == [(name, 0, 0) for name in ("links", "movies", "ratings", "tags")]


@pytest.mark.parametrize("descending", [False, True])
def test_first_rows_sorts_few_rows_even_among_ties(spark, descending):
    # made-up rows for the test: most share one time, one lies far away
    rows = [(5 if i % 4 else i, i * 7919 % 5000, i % 3) for i in range(5000)] + [(2 ** 62, 1, 1)]
    df = spark.createDataFrame(rows, "t long, a int, b int")
    for n in (1, 40, 1300, 6000):
        got = [tuple(r) for r in first_rows(df, ["t", "a", "b"], n, descending).collect()]
        assert sorted(got) == sorted(sorted(rows, reverse=descending)[:n])
        assert rows_to_sort(df, ["t", "a", "b"], n, descending).count() <= 2 * n
    assert first_rows(df.where("false"), ["t"], 3, descending).count() == 0
