"""Text and delimited-text scans.

``scan_delimited`` binds fields by position to an explicit schema and drops every line equal to
the file's header line, wherever it appears (a header repeated in a concatenated file, or at
the top of every part file). Headers are never trusted for names or types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row per line, column ``value``."""
    df = spark.read.text(path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def scan_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: str | None = None,
                   null_value: str = "") -> DataFrame:
    """Lines of ``path`` parsed as ``sep``-separated fields bound to ``schema`` by position.

    ``header`` is the header line to drop; when not given, it is the first line of the first
    file, found with a one-row read. Fields that do not convert to their type are null.
    """
    lines = spark.read.text(path)
    if header is None:
        first = lines.limit(1).collect()
        header = first[0].value if first else None
    if header is not None:
        lines = lines.where(F.col("value") != F.lit(header))
    options = {"sep": sep, "nullValue": null_value, "mode": "PERMISSIVE"}
    parsed = lines.select(F.from_csv(F.col("value"), schema, options).alias("r"))
    return parsed.select("r.*")


#: The last folder and the log file, such as web1/access.log, which may itself be a folder of parts.
LOG_NAME = r"([^/]+/[^/]+\.log)(?:/part-[^/]*)?$"
#: So many parts at the end of a path can belong to LOG_NAME.
LOG_NAME_PARTS = 3


def with_file_names(texts: DataFrame, name: str = LOG_NAME) -> DataFrame:
    """``(line, source_file)`` of a text scan or stream.

    ``source_file`` is what the first group of ``name`` finds in a file's path; a path without such
    a name is kept whole.
    """
    # Paths arrive percent-encoded, but with a plain plus sign.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # This runs for every line, and a pattern takes long to fail in the many folders above a log file.
    searched = F.substring_index("_path", "/", -LOG_NAME_PARTS) if name == LOG_NAME else F.col("_path")
    # Path and name are columns of their own, as an expression used twice would be worked out twice.
    found = texts.select("value", path.alias("_path")).select("value", "_path", F.regexp_extract(searched, name, 1).alias("_name"))
    return found.select(F.col("value").alias("line"), F.when(F.col("_name") != "", F.col("_name")).otherwise(F.col("_path")).alias("source_file"))


def scan_named_lines(spark: SparkSession, folder: str, name: str = LOG_NAME) -> DataFrame:
    """Lines of all text files under ``folder``, each with the name of its file."""
    return with_file_names(spark.read.option("recursiveFileLookup", "true").text(folder), name)
