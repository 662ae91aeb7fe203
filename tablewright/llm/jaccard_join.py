"""Exact similarity join of documents on their word shingles, for near-duplicate removal.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. The
join looks only at a short prefix of each set in one global order of shingles, rare ones first.
If sets x and y are similar enough, their prefixes of length ``|x| - t + l`` share at least
``l`` shingles for any ``l`` (``t``: the overlap that the threshold asks of x). Each document
picks its own ``l`` by the estimated number of candidates, so a document full of common passages
gets a longer prefix but demands more shared shingles before a pair is verified.

Groups of copies are never expanded into all pairs. Equal sets are one node from the start. Every
shared shingle first links its documents to one leader, which joins up dense groups with as many
verifications as members; only pairs that are still in different components are then
enumerated, so every link between components is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.bits import FILTER_BITS, bit_table, has_bit
from tablewright.llm.components import connected_components
from tablewright.llm.scratch import Scratch
from tablewright.llm.words import NON_SPACE, mix, windows_of, words_of
from tablewright.sources.tables import read_table

#: Most shared shingles that a document may demand before verification.
MAX_SHARED = 4
#: Frequent shingles that are placed at the end of the global order, at most.
MAX_FREQUENT = 1 << 19
#: A shingle is counted as frequent where this many of about COUNTED_TOGETHER shingles are the same.
FREQUENT, COUNTED_TOGETHER = 3, 1 << 21


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for piece in words_of(texts, NON_SPACE):
        shingles = windows_of(piece.hashes, size)
        for low, high in zip(piece.bounds[:-1].tolist(), piece.bounds[1:].tolist()):
            if high - low >= size:
                yield np.unique(shingles[low:high - size + 1])
            else:
                yield windows_of(piece.hashes[low:high], high - low) if high > low else shingles[:0]


def _required(n, percent: int):
    """Least overlap of a set of n shingles with any similar one."""
    return (percent * n + 99) // 100


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), _signed(np.concatenate(parts)) if parts else pa.array([], pa.int64()))


class Order(NamedTuple):
    """Global order of shingles: by hash, except that ``frequent`` ones (sorted) come last, by ``rank``."""
    frequent: np.ndarray
    rank: np.ndarray
    maybe: np.ndarray

    def prefix(self, shingles: np.ndarray, length: int) -> np.ndarray:
        """The first ``length`` of a sorted set in this order."""
        late = np.flatnonzero(self.maybe[shingles >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.frequent, shingles[late]), max(len(self.frequent) - 1, 0))
        found = self.frequent[place] == shingles[late] if len(self.frequent) else np.zeros(len(late), bool)
        late, place = late[found], place[found]
        rest = np.delete(shingles, late) if len(late) else shingles
        if len(rest) >= length:
            return rest[:length]
        return np.concatenate([rest, shingles[late[np.argsort(self.rank[place])]]])[:length]


def _order(docs: DataFrame, size: int) -> Order:
    """Find the most frequent shingles of all documents, at most ``MAX_FREQUENT``.

    Tasks report only what repeats among some million shingles. The larger the collection, the
    more often a shingle of a given share is reported, so the order gets better with size; any
    order gives the same links.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for s in shingle_sets(batch.column(1), size):
                held.append(s)
                total += len(s)
                if total >= COUNTED_TOGETHER:
                    yield counted(held)
                    held, total = [], 0
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        h, n = np.unique(np.concatenate(held), return_counts=True)
        often = n >= FREQUENT
        return pa.RecordBatch.from_arrays([_signed(h[often]), pa.array(n[often])], names=["h", "count"])

    counts = docs.mapInArrow(repeated, "h long, count long").groupBy("h").agg(F.sum("count").alias("count"))
    scratch = Scratch(docs.sparkSession, "frequent-shingles")
    counts = scratch.keep(counts)
    # One row per power-of-1.1 step of the counts, to find the least count that keeps within the bound.
    steps = counts.groupBy(F.floor(F.log("count") / F.log(F.lit(1.1))).alias("step")).count().orderBy(F.desc("step")).collect()
    least, total = 0.0, 0
    for row in steps:
        total += row["count"]
        if total > MAX_FREQUENT:
            least = row.step + 1
            break
    kept = counts.where(F.floor(F.log("count") / F.log(F.lit(1.1))) >= least).toPandas()
    scratch.clear()
    h, count = kept["h"].to_numpy(np.int64).view(np.uint64), kept["count"].to_numpy(np.int64)
    by_hash = np.argsort(h)
    h, count = h[by_hash], count[by_hash]
    rank = np.empty(len(h), np.int64)
    rank[np.lexsort((h, count))] = np.arange(len(h))
    maybe = np.zeros(1 << 22, bool)
    maybe[h >> np.uint64(42)] = True
    return Order(h, rank, maybe)


def _summaries(docs: DataFrame, size: int, percent: int, order: Order | None = None) -> DataFrame:
    """Per document: set size n, two keys equal only for equal sets, and if there is an ``order`` the
    longest prefix that the document may use."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, key, key2, prefix = [], [], [], []
            for s in shingle_sets(batch.column(1), size):
                n.append(len(s))
                key.append(np.add.reduce(s * s + s))
                key2.append(np.add.reduce(mix(s)))
                prefix.append(order.prefix(s, len(s) - _required(len(s), percent) + MAX_SHARED) if order else s[:0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), _signed(np.array(key, np.uint64)), _signed(np.array(key2, np.uint64)),
                 _lists(prefix)], names=["id", "n", "key", "key2", "prefix"])

    schema = T.StructType([docs.schema[0], *(T.StructField(c, T.LongType()) for c in ("n", "key", "key2")),
                           T.StructField("prefix", T.ArrayType(T.LongType()))])
    return docs.mapInArrow(summarise, schema)


def _prefixes(nodes: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``(h, id, n, alone, most, l, level)``: the shingles of each node's chosen prefix that others have too.

    ``level`` is the least l whose prefix holds the shingle (all do if it is below 1). ``alone`` counts shingles that no
    other node has in its prefix. A similar set can still have them behind its prefix, but then its whole prefix comes before
    them, and ``MAX_SHARED`` shingles of it are in this set too. So those with fewer shared shingles before them cannot be
    part of any overlap, and similar sets have ``most`` shingles at most.
    """
    required = F.floor((percent * F.col("n") + 99) / 100).cast("int")
    counts = scratch.keep(nodes.select(F.explode("prefix").alias("h")).groupBy("h").count().where("count > 1"))
    bits = bit_table(counts.select(F.col("h").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot")))

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h, bounds = np.asarray(batch.column(2).flatten()), np.concatenate([[0], np.cumsum(batch.column(2).value_lengths())]).astype(np.int64)
            kept = np.flatnonzero(has_bit(bits, h & (FILTER_BITS - 1)))
            row = np.searchsorted(bounds, kept, "right") - 1
            n = np.asarray(batch.column(1))[row]
            level = kept - bounds[row] - (n - _required(n, percent)) + 1
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(h[kept]), pa.array(level.astype(np.int32))], names=["id", "h", "level"])

    entries = nodes.select("id", "n", "prefix").mapInArrow(repeated, T.StructType([
        nodes.schema["id"], T.StructField("h", T.LongType()), T.StructField("level", T.IntegerType())]))
    shared = scratch.keep(entries.join(counts, "h"))
    # Candidates that share l shingles are at most the sum of the frequencies over l.
    tally = [F.sum(F.when(F.col("level") <= l, F.col("count"))).alias(f"sum{l}") for l in range(1, MAX_SHARED + 1)]
    tally += [F.count(F.when(F.col("level") <= l, 1)).alias(f"have{l}") for l in range(1, MAX_SHARED + 1)]
    tally.append(F.get(F.sort_array(F.collect_list("level")), F.lit(MAX_SHARED - 1)).alias("last"))
    costs = shared.groupBy("id").agg(*tally).join(nodes.select("id", "n", F.size("prefix").alias("length")), "id")
    # With fewer than l shared shingles in the prefix for l, no other document can be similar.
    possible = F.forall(F.array(*((F.col(f"have{l}") >= l) | (required < l) for l in range(1, MAX_SHARED + 1))), lambda x: x)
    cost = F.array_min(F.array(*(F.when((required >= l) | F.lit(l == 1), F.struct((F.col(f"sum{l}") / l).alias("cost"), F.lit(l).alias("l")))
                                 for l in range(1, MAX_SHARED + 1))))
    alone = F.col("length") - F.col(f"have{MAX_SHARED}")
    # The place of the last of the first MAX_SHARED shared shingles, less the others of them.
    absent = F.coalesce(F.col("last") + F.col("n") - required - MAX_SHARED, alone)
    most = F.floor((100 + percent) * (F.col("n") - absent) / percent) - F.col("n")
    chosen = costs.where(possible).select("id", "n", alone.alias("alone"), most.alias("most"), cost["l"].alias("l"))
    return shared.join(chosen, "id").where("level <= l").select("h", "id", "n", "alone", "most", "l", "level")


def sets_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``(id, shingles)`` of the documents named in ``ids``, read again from their texts.

    A bit table spares most other documents the work; the join that follows is exact.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).alias("slot")
    bits = bit_table(ids.select(slot))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(has_bit(bits, np.asarray(batch.column(2)))))
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch.column(0), _lists(list(shingle_sets(batch.column(1), size)))], names=["id", "shingles"])

    found = docs.select("id", "text", slot).mapInArrow(sets, T.StructType([docs.schema[0], T.StructField("shingles", T.ArrayType(T.LongType()))]))
    return found.join(ids, "id", "left_semi").dropDuplicates(["id"])


def overlapping(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole ``sets``, rows ``(id, shingles)``, are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
            .select("a", "b", F.size("sa").alias("na"), F.size("sb").alias("nb"), F.size(F.array_intersect("sa", "sb")).alias("same")))
    return both.where(100 * F.col("same") >= percent * (F.col("na") + F.col("nb") - F.col("same"))).select("a", "b")


def similar_pairs(pairs: DataFrame, docs: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs ``(a, b)`` of documents that are similar enough."""
    ids = scratch.keep(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    return scratch.keep(overlapping(pairs, scratch.keep(sets_of(docs, ids, size)), percent))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id that it
    reaches over links between similar documents.

    Words are runs of anything but ASCII white space, ASCII case ignored. A text with fewer than
    ``size`` words is one shingle; one without words, or null, has none and links with nothing.
    Rows that share an id count as one document.
    Rows with equal texts always share a component, repeated rows included; a null id is never
    the name of a component.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    scratch = Scratch(docs.sparkSession, "similar-groups")
    rows = scratch.keep(_summaries(docs, size, percent).drop("prefix"))
    equal = ["key", "key2", "n"]
    nodes = scratch.keep(_summaries(docs, size, percent, _order(docs, size)).where("n > 0").groupBy(*equal).agg(
        F.min("id").alias("id"), F.first("prefix").alias("prefix")))
    classes = nodes.select("id", *equal)
    lists = scratch.keep(_prefixes(nodes, percent, scratch))
    # Leave out documents too large or too small for all others with the shingle.
    sizes = lists.groupBy("h").agg(F.min("n").alias("least_n"), F.max("most").alias("greatest"))
    lists = scratch.keep(lists.join(sizes, "h").where("most >= least_n and n <= greatest").drop("greatest"))

    def fits(n, most, n2, most2):
        return (100 * F.least(n, n2) >= percent * F.greatest(n, n2)) & (n <= most2) & (n2 <= most)

    leaders = lists.groupBy("h").agg(F.min(F.struct("alone", "id", "n", "most")).alias("x"))
    stars = (lists.join(leaders, "h").where((F.col("id") != F.col("x.id")) & fits(F.col("n"), F.col("most"), F.col("x.n"), F.col("x.most")))
             .select(F.col("x.id").alias("a"), F.col("id").alias("b")).distinct())
    links = similar_pairs(scratch.keep(stars), docs, size, percent, scratch)

    joined = connected_components(links, scratch)
    # No partner is smaller than the smallest document in any of one's lists. That asks for a larger
    # overlap than the threshold alone, and so for a shorter prefix.
    partners = lists.groupBy("id").agg(F.min("least_n").alias("partner"))
    more = F.ceil(percent * (F.col("n") + F.col("partner")) / (100 + percent)) - F.floor((percent * F.col("n") + 99) / 100)
    lists = (lists.join(partners, "id").withColumn("level", F.col("level") + F.greatest(more, F.lit(0))).where("level <= l").drop("partner", "least_n")
             .join(joined, "id", "left").withColumn("root", F.coalesce("root", "id")))
    mixed = lists.groupBy("h").agg(F.min("root").alias("r0"), F.max("root").alias("r1")).where("r0 != r1").select("h")
    open_lists = scratch.keep(lists.join(mixed, "h", "left_semi").drop("alone"))
    other = open_lists.select("h", *(F.col(c).alias(f"{c}2") for c in ("id", "n", "most", "l", "level", "root")))
    needed = F.least("l", "l2")
    pairs = (open_lists.join(other, "h").where((F.col("id") < F.col("id2")) & (F.col("root") != F.col("root2"))
                                               & fits(F.col("n"), F.col("most"), F.col("n2"), F.col("most2")) & (F.greatest("level", "level2") <= needed))
             .groupBy(F.col("id").alias("a"), F.col("id2").alias("b")).agg(F.count(F.lit(1)).alias("shared"), F.first(needed).alias("needed"))
             .where("shared >= needed").select("a", "b"))
    links = links.unionByName(similar_pairs(scratch.keep(pairs), docs, size, percent, scratch))

    roots = connected_components(links, scratch)
    named = classes.join(roots, "id", "left").select("key", "key2", F.coalesce("root", "id").alias("component_id"))
    return scratch.finish(rows.join(named, ["key", "key2"], "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return similar_groups(read_table(spark, data_dir, "documents"))
