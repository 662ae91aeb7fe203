"""A training corpus from raw documents, one stage after the other.

Each stage takes the documents that the one before kept and returns them changed or thinned out;
the last returns token ids. Results are written between stages, so a stage can run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.bpe import encode_texts
from tablewright.llm.decontaminate import remove_overlaps
from tablewright.llm.jaccard_join import similar_groups
from tablewright.llm.language_id import identify_languages
from tablewright.llm.secret_scan import redact_secrets
from tablewright.session import materialize, work_dir
from tablewright.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose id is not among ``ids``; rows without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return _without(docs, identify_languages(docs).where("not accepted"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest id that no other row has.

    Different texts under one id are documents of their own; equal rows of id and text are one. Ids are below 2**62.
    """
    name = max(docs.columns, key=len) + "_"  # longer than every other column's, so it cannot clash
    reused = materialize(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    named = docs.withColumn(name, F.col("doc_id"))
    if not reused.isEmpty():
        free = docs.agg(F.max("doc_id")).first()[0] + 1
        shared = docs.join(reused, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
        named = materialize(_without(named, reused).unionByName(shared.withColumn(name, F.greatest(F.lit(free), F.lit(0)) + F.monotonically_increasing_id())))
    others = similar_groups(named, name).where(F.col(name) != F.col("component_id")).select(name)
    return named.join(others, name, "left_anti").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items, and drop documents that consist mostly of them."""
    return _measured(remove_overlaps(docs, read_table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark."""
    return _measured(redact_secrets(docs, work_dir(spark, "secret-ledger")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_texts(docs).select("doc_id", "lang", "source", "token_ids")


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the texts as they now are."""
    return docs.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
