"""Secrets in every version of every file, each distinct text scanned once per rule.

A version's text is addressed by its SHA-256 digest. The ledger table holds, for each digest
scanned, the rules applied and what they found. A run scans only pairs of text and rule that the
ledger lacks, appends them, and joins the findings back to all paths with that text. Changing
a rule's pattern changes its version, so only that rule runs again.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.edits import computed_once, replace_spans, total, up_to_each
from tablewright.session import work_dir
from tablewright.sources.tables import read_table


class Rule(NamedTuple):
    """Matches of ``pattern`` (Java syntax) whose group ``group`` has ``least`` characters or more."""
    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"


#: An assignment to a telling name, an access key id, a long hexadecimal string.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"(AKIA[A-Z0-9]+)", 1, 18),
    Rule("hex", r"([0-9a-f]{16,})", 1, 16),
)

FINDING_SPAN = "struct<version: string, start: bigint, end: bigint>"
FINDING = "struct<start: bigint, rule: int, end: bigint>"
LEDGER = f"blob string, versions array<string>, findings array<{FINDING_SPAN}>"


def _matches(text: str, rule: Rule) -> Column:
    """Spans of the rule's leftmost matches, in code points.

    The text between the matches and the matches themselves, taken in turn, give the positions.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.split(text, rule.pattern), F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group)))
    lengths = F.transform(pieces, lambda piece: F.struct(*(F.coalesce(F.length(piece[str(i)]), F.lit(0)).cast("long").alias(name) for i, name in enumerate(("between", "found", "part")))))

    def place(lengths: Column) -> Column:
        before = up_to_each(F.transform(lengths, lambda x: x["between"] + x["found"]), total)
        span = lambda x, start: F.struct(F.lit(rule.version).alias("version"), start.alias("start"), (start + x["found"]).alias("end"))
        return F.array_compact(F.zip_with(lengths, before, lambda x, at: F.when(x["part"] >= rule.least, span(x, at + x["between"]))))

    return F.when(F.col(text).rlike(rule.pattern), computed_once(lengths, place)).otherwise(F.array().cast(f"array<{FINDING_SPAN}>"))


def update_ledger(versions: DataFrame, ledger: str, path: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger table at ``ledger`` (made if missing) lacks for ``versions``; returns
    the ledger.

    One path per distinct text is picked first, from digests alone, so copies cost no scan and no
    transfer of their text, however many there are.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger)
    applied = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("versions"))).alias("applied"))
    texts = versions.select(F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.sha2("text", 256))
    wanted = F.array(*(F.lit(r.version) for r in rules))
    todo = (texts.groupBy("blob").agg(F.min("path").alias("path")).join(applied, "blob", "left")
            .withColumn("todo", F.array_except(wanted, F.coalesce("applied", F.array().cast("array<string>")))).where("size(todo) > 0").drop("applied"))
    found = F.concat(*(F.when(F.array_contains("todo", r.version), _matches("text", r)).otherwise(F.array().cast(f"array<{FINDING_SPAN}>")) for r in rules))
    new = texts.join(todo, ["blob", "path"]).dropDuplicates(["blob", "path"]).select("blob", F.col("todo").alias("versions"), found.alias("findings"))
    new.write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def find_secrets(versions: DataFrame, ledger: str, path: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with ``secrets``: array of ``(start, rule, end)`` by start, then rule.

    Positions are code points, ends exclusive; ``rule`` is the place in ``rules``. A null or empty
    text has none. Every row gets the findings of its own text, whatever its path, so repeated
    rows and paths are safe. A column named ``secrets`` is replaced.
    """
    scanned = update_ledger(versions, ledger, path, text, rules)
    number = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.version), F.lit(i))))
    kept = F.filter(F.flatten(F.collect_list("findings")), lambda f: f["version"].isin([r.version for r in rules]))
    ordered = F.sort_array(F.transform("_found", lambda f: F.struct(f["start"].alias("start"), number[f["version"]].alias("rule"), f["end"].alias("end"))))
    # Two runs at the same time may both have scanned a text.
    once = computed_once(ordered, lambda found: F.filter(found, lambda f, i: (i == 0) | (f != F.get(found, i - 1))))
    findings = scanned.where("size(findings) > 0").groupBy(F.col("blob").alias("_blob")).agg(kept.alias("_found")).select("_blob", once.alias("secrets"))
    versions = versions.drop("secrets")
    return (versions.withColumn("_blob", F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).join(findings, "_blob", "left")
            .select(*versions.columns, F.coalesce("secrets", F.array().cast(f"array<{FINDING}>")).alias("secrets")))


def redact_secrets(docs: DataFrame, ledger: str, path: str = "doc_id", text: str = "text", mark: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; texts without one, null included, stay as they are."""
    names = [f"column_{i}" for i in range(len(docs.columns))]  # so that no column can clash
    body, key = names[docs.columns.index(text)], names[docs.columns.index(path)]
    found = find_secrets(docs.toDF(*names), ledger, key, body, rules)
    redacted = replace_spans(F.col(body), F.col("secrets"), mark)
    return found.withColumn(body, F.when(F.size("secrets") > 0, redacted).otherwise(F.col(body))).select(*names).toDF(*docs.columns)


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, work_dir(spark, "secret-ledger"))
    kinds = F.array(*(F.lit(r.kind) for r in RULES))
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", kinds[s["rule"]], s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("secrets", lambda s: s["rule"] == i)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{r.kind}") for i, r in enumerate(RULES)), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
