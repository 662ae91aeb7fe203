"""Login activity: successful-login days, consecutive-day streaks and failure rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.runs import day_runs_summary, label_day_runs
from tablewright.sources.tables import read_table

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_success(status: Column) -> Column:
    """True when the status, spaces ignored, reads as the integer 1 (never null)."""
    return F.coalesce(F.regexp_replace(status, r"\s", "").try_cast("int") == 1, F.lit(False))


def login_day(dt: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` string that names a real day, else null."""
    return F.when(dt.rlike(DATE_SHAPE), F.try_to_date(dt, "yyyy-MM-dd"))


def read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_attempts")


def successful_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful attempts on real days: ``(user_id, day)``, one row per attempt."""
    attempts = read_logins(spark, data_dir)
    return (attempts.select("user_id", login_day(F.col("dt")).alias("day"), is_success(F.col("login_status")).alias("ok"))
            .where(F.col("ok") & F.col("day").isNotNull()).select("user_id", "day"))


def day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's distinct success days with their position and run anchor."""
    return label_day_runs(successful_logins(spark, data_dir), "user_id", "day").select(
        "user_id", "day", "day_no", "anchor")


def login_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of consecutive success days: ``(user_id, anchor, start_day, end_day, days)``."""
    return day_runs_summary(label_day_runs(successful_logins(spark, data_dir), "user_id", "day"), "user_id", "day")


def login_streaks(spark: SparkSession, data_dir: str, min_days: int = 8) -> DataFrame:
    """Runs of at least ``min_days`` consecutive success days."""
    return (login_runs(spark, data_dir).where(F.col("days") >= min_days)
            .select("user_id", "anchor", "start_day", "end_day", "days"))


def streak_user_count(spark: SparkSession, data_dir: str, min_days: int = 7) -> DataFrame:
    """Number of users with a run of at least ``min_days`` days (one row, zero if none)."""
    runs = login_runs(spark, data_dir).where(F.col("days") >= min_days)
    return runs.agg(F.countDistinct("user_id").alias("users"))


def longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return login_runs(spark, data_dir).groupBy("user_id").agg(F.max("days").alias("longest_days"))


def streak_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return (login_runs(spark, data_dir).groupBy("days")
            .agg(F.count(F.lit(1)).alias("runs"), F.countDistinct("user_id").alias("users")))


def daily_login_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per real day: attempts, successes, failures and distinct users with a success."""
    attempts = read_logins(spark, data_dir).select(
        "user_id", login_day(F.col("dt")).alias("day"), is_success(F.col("login_status")).alias("ok"))
    return (attempts.where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(F.col("ok"), 1)).alias("successes"),
                 F.count(F.when(~F.col("ok"), 1)).alias("failures"),
                 F.countDistinct(F.when(F.col("ok"), F.col("user_id"))).alias("active_users")))


def login_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: attempts, failed attempts (anything but status 1) and their share."""
    attempts = read_logins(spark, data_dir).select("user_id", is_success(F.col("login_status")).alias("ok"))
    return (attempts.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(~F.col("ok"), 1)).alias("failures"))
            .withColumn("failure_rate", F.col("failures") / F.col("attempts")))


def login_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the users who first logged in on a day that logged in again so many days later.

    A user is reduced to the set of distinct success days, which the calendar bounds, inside
    every task before the only shuffle of user rows.
    """
    users = successful_logins(spark, data_dir).groupBy("user_id").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    active = (users.select("first_day", F.explode("days").alias("day"))
              .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("active_users")))
    new_users = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return (active.withColumn("new_users", new_users)
            .select("first_day", "days_later", "new_users", "active_users", (F.col("active_users") / F.col("new_users")).alias("retention")))
