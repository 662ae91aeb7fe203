"""Tables published in versions that stay as they are.

A version is a short file naming the folders that its rows lie in. It appears in one step, after all rows are written,
so readers see a whole version or none, and a stopped run leaves the last one as it was. A version that adds rows names the
folders of the one before as well, and nothing is written twice. One that stands alone can hold the same rows in fewer files.
Nothing is deleted, and earlier versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    """``path`` and the file system that it lies in."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the published versions, ascending."""
    folder, fs = _path(spark, f"{table}/versions")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(name) for name in names if name.isdigit())


def folders_of(spark: SparkSession, table: str, version: int) -> list[str]:
    """The folders, inside the table's, that hold a version's rows."""
    return [row.value for row in spark.read.text(f"{table}/versions/{version:08d}").collect()]


def publish(rows: DataFrame, table: str, version: int, adds_to: int | None = None, partition_by: Sequence[str] = ()) -> bool:
    """Publish ``rows`` as a version, together with those of version ``adds_to``; False if it is published already."""
    spark = rows.sparkSession
    if version in versions(spark, table):
        return False
    folder = f"rows/{version:08d}-{uuid.uuid4().hex[:12]}"  # what a stopped run has left lies elsewhere
    rows.write.partitionBy(*partition_by).parquet(f"{table}/{folder}")
    names = [*(folders_of(spark, table, adds_to) if adds_to is not None else []), folder]
    draft, fs = _path(spark, f"{table}/drafts/{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write("\n".join(names).encode())
    out.close()
    final, _ = _path(spark, f"{table}/versions/{version:08d}")
    fs.mkdirs(final.getParent())
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"version {version} of {table} was published by another run")
    return True


def read_version(spark: SparkSession, table: str, schema: str, version: int | None = None) -> DataFrame:
    """The rows of a version, by default the latest."""
    version = max(versions(spark, table)) if version is None else version
    rows = None
    for folder in folders_of(spark, table, version):
        part = spark.read.schema(schema).parquet(f"{table}/{folder}")
        rows = part if rows is None else rows.unionByName(part)
    return rows
