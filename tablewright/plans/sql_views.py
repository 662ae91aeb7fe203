"""Parameterised Spark SQL over registered views.

Values reach the query as named parameters (``:day``) bound by ``spark.sql(text, args=...)``,
never spliced into the text, so a value cannot change the statement. The views are ordinary
temporary views over lazy DataFrames, so Catalyst still prunes columns and pushes filters to
the Parquet scans under them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import movies, weblog

# Bytes per course of one type on one day, most first.
COURSE_TRAFFIC_BY_DAY_SQL = """
SELECT day, course_id, sum(traffic) AS total_traffic, count(*) AS visits
FROM clean_log
WHERE day = :day AND course_type = :course_type
GROUP BY day, course_id
"""

# What was used most: visits per course of one type on one day, and ratings of at least a given
# score per movie.
COURSE_AND_MOVIE_USE_SQL = """
SELECT 'course' AS kind, course_id AS item_id, count(*) AS uses
FROM clean_log
WHERE day = :day AND course_type = :course_type
GROUP BY course_id
UNION ALL
SELECT 'movie', CAST(movie_id AS BIGINT), count(*)
FROM ratings
WHERE rating >= :min_rating
GROUP BY movie_id
"""

# Rating rows of one user.
USER_RATINGS_SQL = """
SELECT user_id, movie_id, rating, timestamp
FROM ratings
WHERE user_id = :user_id
"""


def run_sql(spark: SparkSession, views: dict[str, DataFrame], text: str, args: dict | None = None) -> DataFrame:
    """Register ``views`` as temporary views and run ``text`` with bound ``args``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})


def sql_over_views(spark: SparkSession, data_dir: str, day: str = weblog.RANKING_DAY,
                   course_type: str = "article", min_rating: float = 4.0) -> DataFrame:
    """Visited courses and well-rated movies through SQL over the clean-log and ratings views."""
    views = {"clean_log": weblog.clean_log(spark, data_dir), "ratings": movies.clean_ratings(spark, data_dir)}
    return run_sql(spark, views, COURSE_AND_MOVIE_USE_SQL, {"day": day, "course_type": course_type, "min_rating": min_rating})
