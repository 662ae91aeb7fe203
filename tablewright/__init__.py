"""Spark-native analytics for course-site access logs, movie ratings and user activity.

Every job is a function that takes a caller-owned ``SparkSession`` and input paths and
returns a lazy DataFrame built from Spark's own expressions, so Catalyst can push filters
and projections down to the Parquet scans and plan partial aggregation before shuffles.
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
