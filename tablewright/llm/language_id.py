"""Language of texts by Bayesian fusion of several kinds of evidence.

The words of the text, the language that its markup or metadata declares, and the place it comes
from each say something about the language. Word likelihoods come from a naive Bayes model. How far
a declaration can be trusted, and which languages a host serves, are counted over all rows from
what the words say; a host with few pages leans on its address suffix, and a suffix on the whole
collection. Long texts decide for themselves; short ones follow their surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.labelled import WORD_BITS, slots, word_counts
from tablewright.llm.scratch import Scratch
from tablewright.llm.words import ALPHANUMERIC, words_of
from tablewright.sources.tables import read_table

#: Texts from which a language is learned, about, where more declare it.
TEXTS_EACH = 5000
#: Languages whose words are counted in one pass, which bounds the memory of a task.
COUNTED_TOGETHER = 32
#: Words whose weight a text's likelihood has at most, as words are not independent.
FULL_WEIGHT = 40
#: Rows' worth of belief that a host takes from its suffix, and a suffix from the whole.
BORROWED = 5.0


def _primary(declared: Column) -> Column:
    """``en`` for declarations such as ``en-GB`` or `` EN_us``; null for empty ones."""
    code = F.regexp_extract(F.lower(F.trim(declared)), "^[a-z]+", 0)
    return F.when(code != "", code)


class Vocabulary(NamedTuple):
    """Weights of words, kept only for the languages in which they were seen.

    Entries ``bounds[slot]`` to ``bounds[slot + 1]`` belong to a word: a ``language`` and what it gains over
    those without the word. ``unseen`` is the weight in each language of a word seen only in others.
    """
    bounds: np.ndarray
    language: np.ndarray
    gain: np.ndarray
    unseen: np.ndarray

    def weigh(self, words: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """Sum of the weights of each row's words: array of rows by languages."""
        n = len(self.unseen)
        at, end = self.bounds[words], self.bounds[words + 1]
        total = np.outer(np.bincount(row[at < end], minlength=rows), self.unseen).reshape(-1)  # an unknown word says nothing
        while len(at):
            left = at < end
            at, end, row = at[left], end[left], row[left]
            total += np.bincount(row * n + self.language[at], self.gain[at], minlength=rows * n)
            at = at + 1
        return total.reshape(rows, n)


def _vocabulary(rows: DataFrame, declared: dict[str, int], scratch: Scratch) -> Vocabulary:
    """Learn the words of every language in ``declared``, which has the number of rows that declare it."""
    languages = sorted(declared)
    shares = rows.sparkSession.createDataFrame([(x, TEXTS_EACH / declared[x]) for x in languages], "declared string, share double")
    picked = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    texts = rows.join(F.broadcast(shares), "declared").where(picked).select("text", F.col("declared").alias("label"))
    blocks = [languages[i:i + COUNTED_TOGETHER] for i in range(0, len(languages), COUNTED_TOGETHER)]
    if len(blocks) > 1:
        texts = scratch.keep(texts)
    slot, language, gain, sums = [], [], [], []
    for number, block in enumerate(blocks):
        counts = word_counts(texts.where(F.col("label").isin(block)), block)
        word, column = np.nonzero(counts)
        slot.append(word)
        language.append(column + number * COUNTED_TOGETHER)
        gain.append(np.log((counts[word, column] + 0.1) / 0.1).astype(np.float32))
        sums.append((counts + 0.1).sum(0))
    slot = np.concatenate(slot)
    order = np.argsort(slot, kind="stable")
    return Vocabulary(np.searchsorted(slot[order], np.arange((1 << WORD_BITS) + 1)), np.concatenate(language)[order].astype(np.int32),
                      np.concatenate(gain)[order], np.log(0.1 / np.concatenate(sums)))


def _text_chances(rows: DataFrame, vocabulary: Vocabulary, kept: list[str]) -> DataFrame:
    """Log-likelihood (``words``) of each language for each text, and ``chance``, its share of belief."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = []
            for piece in words_of(batch.column(0), ALPHANUMERIC):
                n = np.diff(piece.bounds)
                total = vocabulary.weigh(slots(piece.hashes), np.repeat(np.arange(len(n)), n), len(n))
                logs.append(total * np.minimum(1, FULL_WEIGHT / np.maximum(n, 1))[:, None])
            words = np.concatenate(logs)
            words -= words.max(1, keepdims=True)
            chance = np.exp(words)
            chance /= chance.sum(1, keepdims=True)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *(pa.array(x.tolist(), pa.list_(pa.float64())) for x in (words, chance))], names=[*kept, "words", "chance"])

    doubles = T.ArrayType(T.DoubleType())
    return rows.select("text", *kept).mapInArrow(weigh, T.StructType([*(rows.schema[c] for c in kept), T.StructField("words", doubles), T.StructField("chance", doubles)]))


def identify_languages(rows: DataFrame, key: str = "doc_id", text: str = "text", declared: str = "lang", host: str = "source",
                       least: float = 0.5) -> DataFrame:
    """``(key, language, probability, accepted)`` per row; ``accepted`` if the language is likely enough.

    ``declared`` and ``host`` may be null and texts null or empty: that evidence is then missing,
    and the language follows the rest. Repeated rows get equal results. Where no row declares a
    language there is none to find, and all rows have a null language and are not accepted.
    Every declared language is told apart, however few rows declare it.
    """
    scratch = Scratch(rows.sparkSession, "languages")
    place = F.coalesce(F.lower(F.col(host)), F.lit(""))
    rows = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), _primary(F.col(declared)).alias("declared"),
                       place.alias("host"), F.regexp_extract(place, r"\.([^.:/]+)(?::\d+)?$", 1).alias("suffix"))
    common = {r.declared: r["count"] for r in rows.where("declared is not null").groupBy("declared").count().collect()}
    languages = sorted(common)
    if not languages:
        return rows.select(F.col("key").alias(key), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    n = len(languages)
    seen = scratch.keep(_text_chances(rows, _vocabulary(rows, common, scratch), ["key", "declared", "host", "suffix"]))

    sums = [F.sum(F.get("chance", F.lit(i))).alias(f"s{i}") for i in range(n)]
    whole = lambda row: np.array([row[f"s{i}"] or 0.0 for i in range(n)])
    everywhere = whole(seen.agg(*sums).first()) + 0.5
    everywhere /= everywhere.sum()
    # How often each language is declared as each other one.
    said = {r.declared: whole(r) for r in seen.where("declared is not null").groupBy("declared").agg(*sums).collect()}
    trust = np.array([said.get(d, np.zeros(n)) for d in languages]) + 0.5
    trust = np.log(trust / trust.sum(0))
    declaration = rows.sparkSession.createDataFrame(list(zip(languages, trust.tolist())), "declared string, declaration array<double>")

    array = lambda: F.array(*(F.col(f"s{i}") for i in range(n)))
    suffixes = seen.groupBy("suffix").agg(*sums, F.count(F.lit(1)).alias("rows")).select("suffix", F.zip_with(
        array(), F.array(*map(F.lit, everywhere.tolist())), lambda s, e: (s + BORROWED * e) / (F.col("rows") + BORROWED)).alias("near"))
    hosts = (seen.groupBy("suffix", "host").agg(*sums, F.count(F.lit(1)).alias("rows")).join(suffixes, "suffix")
             .select("host", "near", array().alias("sums"), "rows"))
    # A row's own words are taken out of what its host says.
    prior = F.zip_with(F.zip_with("sums", "chance", lambda s, own: F.greatest(s - own, F.lit(0.0))), "near", lambda s, e: F.log((s + BORROWED * e) / (F.col("rows") - 1 + BORROWED)))
    logs = F.zip_with(F.zip_with("words", F.coalesce("declaration", F.array_repeat(F.lit(0.0), n)), lambda a, b: a + b), prior, lambda a, b: a + b)
    fused = seen.join(hosts, "host").join(F.broadcast(declaration), "declared", "left").select("key", logs.alias("logs")).select("key", "logs", F.array_max("logs").alias("most"))
    names = F.array(*map(F.lit, languages))
    result = fused.select("key", F.element_at(names, F.array_position("logs", F.col("most")).cast("int")).alias("language"),
                          (1 / F.aggregate("logs", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("most")))).alias("probability"))
    return scratch.finish(result.select(F.col("key").alias(key), "language", "probability", (F.col("probability") >= least).alias("accepted")))


def page_evidence(pages: DataFrame) -> DataFrame:
    """``(page_id, text, lang, source)`` of web pages ``(page_id, url, html)``: visible text, language
    declared in the markup, and host."""
    visible = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style|nav)\b.*?</\1\s*>", " "), "<[^>]*>", " ")
    return pages.select("page_id", visible.alias("text"), F.regexp_extract("html", r"""(?i)<html[^>]*?\slang\s*=\s*["']?([A-Za-z-]+)""", 1).alias("lang"),
                        F.regexp_extract("url", r"(?i)^[a-z]+://([^/?#]+)", 1).alias("source"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page by its visible text, the language its markup declares, its host and address suffix."""
    return identify_languages(page_evidence(read_table(spark, data_dir, "pages")), key="page_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether it is certain enough to keep the document."""
    return identify_languages(read_table(spark, data_dir, "documents"))
