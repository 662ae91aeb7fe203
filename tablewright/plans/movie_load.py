"""Loading the movie site's exports from text files, every line accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans import movies
from tablewright.sinks.files import write_parquet
from tablewright.sources.text import scan_text

#: How the lines of each export are read, and the table that comes of them.
EXPORTS = {
    "links": (movies.link_fields, "movie_id bigint, imdb_id bigint, tmdb_id bigint"),
    "movies": (movies.movie_fields, "movie_id int, title string, genres string"),
    "ratings": (movies.rating_fields, movies.RATINGS_SCHEMA),
    "tags": (movies.tag_fields, "user_id int, movie_id int, tag string, timestamp bigint"),
}


def load_export(lines: DataFrame, export: str, out_dir: str) -> None:
    """Store an export's ``lines`` in ``<out_dir>/<export>``, replacing it: clean rows in one partition, other lines by their fault.

    One write does both, so the text is read once.
    """
    fields, schema = EXPORTS[export]
    clean = F.col("reason").isNull()
    columns = [c.split()[0] for c in schema.split(", ")]
    staged = fields(lines).select(*(F.when(clean, F.col(c)).alias(c) for c in columns), F.when(~clean, F.col("line")).alias("line"),
                                  F.coalesce("reason", F.lit("clean")).alias("outcome"))
    staged.hint("rebalance", "outcome").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(f"{out_dir}/{export}")


def read_export(spark: SparkSession, out_dir: str, export: str) -> DataFrame:
    """The clean rows of a loaded export."""
    schema = EXPORTS[export][1]
    stored = spark.read.schema(f"{schema}, outcome string").parquet(f"{out_dir}/{export}")
    return stored.where("outcome = 'clean'").drop("outcome")


def load_movie_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load the text files under ``<folder>/links``, ``movies``, ``ratings`` and ``tags`` into tables of those names.

    Lines that cannot be used go to ``<out_dir>/rejects`` with their export and the reason. Returns how many lines of each export
    were clean or had which fault, counted in the stored tables. The movie jobs take the tables through :func:`read_export`.
    """
    outcomes = rejects = None
    for export in EXPORTS:
        load_export(scan_text(spark, f"{folder}/{export}").select(F.col("value").alias("line")), export, out_dir)
        stored = spark.read.schema("line string, outcome string").parquet(f"{out_dir}/{export}").select(F.lit(export).alias("export"), "line", "outcome")
        counted = stored.groupBy("export", "outcome").agg(F.count(F.lit(1)).alias("lines"))
        refused = stored.where("outcome != 'clean'").select("export", "line", F.col("outcome").alias("reason"))
        outcomes = counted if outcomes is None else outcomes.unionByName(counted)
        rejects = refused if rejects is None else rejects.unionByName(refused)
    write_parquet(rejects, f"{out_dir}/rejects")
    return outcomes
