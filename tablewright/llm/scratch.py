"""Intermediate tables of one run, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import work_dir


class Scratch:
    """Writes intermediate results as Parquet and removes them when the result is written.

    Reading a written table cuts the lineage: what a lost executor held is read again instead of
    recomputed, and Spark plans the next join by the table's real size.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.root = work_dir(spark, name)
        self.tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """A written copy of ``df``."""
        self.tables += 1
        return self._write(df, f"{self.root}/{self.tables}")

    def finish(self, df: DataFrame) -> DataFrame:
        """A written copy of the run's result; the tables that ``keep`` made are removed."""
        result = self._write(df, work_dir(self.spark, f"{self.name}-result"))
        self.clear()
        return result

    def clear(self) -> None:
        """Remove the tables that ``keep`` made."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
