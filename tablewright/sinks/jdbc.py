"""Database output through Spark's JDBC writer.

Each task opens one connection and inserts its rows in batches, committing per partition.
``num_partitions`` caps the number of concurrent connections. Database errors propagate and
fail the job; nothing is swallowed. The caller supplies the URL and credentials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
               column_types: str | None = None, batch_size: int = 1000, num_partitions: int | None = None) -> None:
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def jdbc_url_from_session(spark, key: str = "tablewright.jdbc.url") -> str | None:
    """The JDBC URL configured on the session under ``key``, if any."""
    return spark.conf.get(key, None)
