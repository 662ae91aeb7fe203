"""Physical plans: the properties the jobs rely on to scale."""

import re

from support import data_root
from tablewright.plans import movies, scores, weblog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def folder():
    return f"{data_root()}/sf0.001"


def test_log_aggregate_reads_one_column_and_runs_no_python(spark):
    p = plan(weblog.course_daily_totals(spark, folder()))
    assert "ReadSchema: struct<line:string>" in p
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in p
    assert "HashAggregate" in p and "partial_count" in p


def test_top_k_cuts_before_the_shuffle(spark):
    assert "WindowGroupLimit" in plan(weblog.top_courses_per_type_daily(spark, folder()))
    assert "WindowGroupLimit" in plan(scores.top_k_with_gap(spark, folder()))


def test_limits_are_top_k_not_full_sorts(spark):
    assert "TakeOrderedAndProject" in plan(movies.popular_movies(spark, folder()))


def test_cohort_union_scans_once(spark):
    assert plan(scores.cohort_union(spark, folder())).count("FileScan parquet") == 1


def test_best_per_group_is_one_hash_aggregate(spark):
    p = plan(scores.best_per_group(spark, folder()))
    assert "Window" not in p and "min_by" in p


def test_duplicate_search_shuffles_hashes_before_lines(spark):
    p = plan(weblog.duplicate_log_lines(spark, folder()))
    assert "xxhash64(line" in p
    assert "hashpartitioning(_h" in p
    assert "LeftSemi" in p


def test_rating_history_shuffles_the_ratings_once_for_each_use(spark):
    """By movie and second: to add them up, to join them and to be joined."""
    p = plan(movies.rating_history_features(spark, folder()))
    for key in ("movie_id", "user_id"):
        assert len(re.findall(rf"Exchange hashpartitioning\({key}#\d+, timestamp", p)) <= 3
