"""File sinks: separated text lines and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text_lines(df: DataFrame, path: str, columns: list[str] | None = None, sep: str = "\t") -> None:
    """Write rows as ``sep``-joined text lines; fails if ``path`` already exists.

    Nulls are written as empty fields (``concat_ws`` alone would drop them and shift fields).
    """
    cols = columns or df.columns
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet table, replacing any earlier output at ``path``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
