"""Reading the input tables of a data folder.

A data folder holds one Parquet table per input, named ``<table>.parquet``. Readers return
lazy DataFrames, so only the columns and row groups a job needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet scan of table ``name`` in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal the rows over ``partitions`` tasks before a costly parse.

    Worth its shuffle only for a table stored as one large row group, which a single task reads.
    Without ``partitions`` the session setting ``tablewright.scan.partitions`` counts; where that
    is unset too, the scan keeps its own splits.
    """
    partitions = partitions or int(df.sparkSession.conf.get("tablewright.scan.partitions", "0"))
    return df.repartition(partitions) if partitions else df
