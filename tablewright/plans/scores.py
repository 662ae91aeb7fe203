"""Exam-score reports. Repeated rows are copies of one student's row and count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import ranking
from tablewright.sources.tables import read_table


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exam rows (identical repeated rows count once)."""
    return read_table(spark, data_dir, "exam_scores").distinct()


def best_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single best Chinese score of each sex (null sex is its own group)."""
    scores = read_scores(spark, data_dir)
    return ranking.best_per_group(scores, "sex", "chinese_score", "student_id",
                                  ["student_id", "chinese_score"]).select("student_id", "sex", "chinese_score")


def cohort_union(spark: SparkSession, data_dir: str, sex_a: str = "0", min_a: int = 80, sex_b: str = "1",
                 min_b: int = 70, score: str = "chinese_score", score_b: str | None = None) -> DataFrame:
    """Sex ``sex_a`` scoring above ``min_a`` together with sex ``sex_b`` above ``min_b``, without
    duplicates. The two cohorts are one ORed filter over a single scan, then a distinct.

    ``score`` is returned and decides for both cohorts, unless ``score_b`` names another one for the second."""
    scores = read_table(spark, data_dir, "exam_scores")
    keep = (((F.col("sex") == sex_a) & (F.col(score) > min_a)) | ((F.col("sex") == sex_b) & (F.col(score_b or score) > min_b)))
    return scores.where(keep).select("student_id", "sex", score).distinct()


def top_k_with_gap(spark: SparkSession, data_dir: str, k: int = 3, ties: str = "row_number") -> DataFrame:
    scores = read_scores(spark, data_dir).where(F.col("math_score").isNotNull())
    return ranking.top_k_with_gap(scores, "class_id", "math_score", "student_id", k, ties).select(
        "class_id", "row_no", "student_id", "math_score", "score_rank", "gap")


def rank_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_scores(spark, data_dir).where(F.col("math_score").isNotNull())
    return ranking.rank_variants(scores, "class_id", "math_score", "student_id").select(
        "class_id", "student_id", "math_score", "row_no", "score_rank", "dense_rank")


def class_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_scores(spark, data_dir).groupBy("class_id")
            .agg(F.countDistinct("student_id").alias("students"), F.avg("chinese_score").alias("mean_chinese"),
                 F.avg("math_score").alias("mean_math"), F.max("math_score").alias("max_math"),
                 F.min("math_score").alias("min_math")))
