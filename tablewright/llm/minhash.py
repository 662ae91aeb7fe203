"""Near duplicates by MinHash signatures, with sequential Bayesian verification.

A signature holds, for many hash functions, the smallest hash of a document's shingles. Two documents
agree in each place with a chance equal to their Jaccard similarity. Those that agree in a whole band
of places are candidates. A candidate's signatures are compared batch by batch; as soon as the agreements so far
leave less than ``MISS`` belief that the pair is similar enough, it is dropped. What survives is checked on
the whole sets, so that every link is true.

Equal sets are one node from the start. Each band's documents are first held against one of them, its leader, which
joins up dense groups with as many comparisons as members. Of the pairs that are still apart, only those are
compared that share enough of what sets them off from the leader.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.components import connected_components
from tablewright.llm.jaccard_join import overlapping, sets_of, shingle_sets, similar_pairs
from tablewright.llm.scratch import Scratch
from tablewright.llm.words import mix
from tablewright.sources.tables import read_table

#: Bands of a signature, and places in each: a pair of similarity 0.8 agrees in none with a chance of 1.3e-7.
BANDS, ROWS = 40, 5
#: Places that verification looks at, and how many at a time.
COMPARED, BATCH = 128, 16
#: Belief that a pair is similar enough below which it is dropped; also the chance, at each look, to drop a pair of just that similarity.
MISS = 1e-7
#: Shingles whose signatures are computed together.
TOGETHER = 1 << 18

_FACTORS, _SHIFTS = np.random.default_rng(1729).integers(1, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest hash of each set, none of them empty, under every hash function: an array of sets by places."""
    shingles, starts = np.concatenate(sets), np.cumsum([0, *(len(s) for s in sets[:-1])])
    return np.stack([np.minimum.reduceat(shingles * a + b, starts) for a, b in zip(_FACTORS, _SHIFTS)], axis=1)


def _signed_documents(docs: DataFrame, size: int) -> DataFrame:
    """Per row: set size n, two keys equal only for equal sets, a hash of each band, and the places to compare, cut to 16 bits."""
    seeds = np.arange(1, BANDS + 1, dtype=np.uint64)

    def grouped(texts: pa.Array) -> Iterator[list[np.ndarray]]:
        held, total = [], 0
        for s in shingle_sets(texts, size):
            held.append(s)
            total += len(s)
            if total >= TOGETHER:
                yield held
                held, total = [], 0
        if held:
            yield held

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in grouped(batch.column(1)):
                n = np.array([len(s) for s in sets], np.int64)
                keys = [np.array([f(s) for s in sets], np.uint64).view(np.int64) for f in (lambda s: np.add.reduce(s * s + s), lambda s: np.add.reduce(mix(s)))]
                filled = np.flatnonzero(n)
                bands, places = np.zeros((len(n), BANDS), np.uint64), np.zeros((len(n), COMPARED), np.uint16)
                if len(filled):
                    signed = mix(signatures([sets[i] for i in filled]))
                    rows = signed.reshape(len(filled), BANDS, ROWS)
                    band = np.broadcast_to(seeds, (len(filled), BANDS))
                    for i in range(ROWS):
                        band = mix(band * np.uint64(31) + rows[:, :, i])
                    bands[filled], places[filled] = band, signed[:, :COMPARED].astype(np.uint16)
                bounds = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(at, len(n)) for i in (0, 2)), pa.array(n), *(pa.array(k) for k in keys), pa.ListArray.from_arrays(bounds, pa.array(bands.reshape(-1).view(np.int64))),
                     pa.array([x.tobytes() for x in places])], names=["id", "doc", "n", "key", "key2", "bands", "places"])
                at += len(n)

    numbers = [T.StructField(x, T.LongType()) for x in ("n", "key", "key2")]
    return docs.mapInArrow(sign, T.StructType([docs.schema["id"], docs.schema["doc"], *numbers, T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("places", T.BinaryType())]))


def least_agreements(percent: int) -> list[int]:
    """After each batch, the agreements that a pair needs to stay.

    With all similarities equally likely beforehand, the belief that it reaches the threshold after k of m agreements is the
    chance of at most k successes in m + 1 draws at that threshold.
    """
    p, out = percent / 100, []
    for m in range(BATCH, COMPARED + 1, BATCH):
        belief, k = (1 - p) ** (m + 1), 0
        while belief < MISS:
            k += 1
            belief += comb(m + 1, k) * p ** k * (1 - p) ** (m + 1 - k)
        out.append(k)
    return out


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose signatures leave them a chance."""
    least = least_agreements(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, COMPARED) for i in (2, 3))
            left, agreed = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for look, needed in enumerate(least):
                places = slice(look * BATCH, (look + 1) * BATCH)
                agreed = agreed + (a[left, places] == b[left, places]).sum(1)
                left, agreed = left[agreed >= needed], agreed[agreed >= needed]
            yield batch.select(["a", "b"]).take(pa.array(left))

    both = (pairs.join(nodes.select(F.col("id").alias("b"), F.col("places").alias("pb")), "b").join(nodes.select(F.col("id").alias("a"), F.col("places").alias("pa")), "a"))
    return both.select("a", "b", "pa", "pb").mapInArrow(compare, T.StructType([pairs.schema["a"], pairs.schema["b"]]))


def _bands(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """``(band, id, n, leader, leader_n)``: the members of each band that several nodes share. It is led by the one that meets most others
    over all its bands, which is likely to be in the middle of a dense group."""
    entries = nodes.select(F.explode("bands").alias("band"), "id", "n")
    lists = scratch.keep(entries.join(entries.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "band"))
    meets = lists.groupBy("id").agg(F.sum("members").alias("meets"))
    leaders = lists.join(meets, "id").groupBy("band").agg(F.max(F.struct("meets", "id", "n")).alias("x"))
    return scratch.keep(lists.drop("members").join(leaders.select("band", F.col("x.id").alias("leader"), F.col("x.n").alias("leader_n")), "band"))


def _pairs_apart(placed: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs ``(a, b)`` that share a band, have different roots and can be similar, from how they differ from the band's leader.

    Sets are similar if few shingles are in only one of them, and those are just the shingles in only one of their differences from a
    third set. Of two documents with different roots one at least is too far from the leader to be similar to it, so the other must share
    some of its differences. These are ordered, those found under one root first, then rare ones. All before the first shared one are
    unmatched, which rules out nearly all pairs of a group of texts made from one.
    """
    members = scratch.keep(placed.select("leader", "id", "n", "root").distinct())
    leaders = members.where("id = leader").select("leader", F.col("n").alias("leader_n"), F.col("root").alias("main"))
    differ = (members.where("id != leader").join(leaders, "leader").join(sets, "id").join(sets.select(F.col("id").alias("leader"), F.col("shingles").alias("theirs")), "leader")
              .select("leader", "id", "n", "leader_n", "root", (F.col("root") == F.col("main")).alias("near"),
                      F.concat(F.array_except("shingles", "theirs"), F.array_except("theirs", "shingles")).alias("differences")))
    single = scratch.keep(differ.withColumn("d", F.size("differences")).withColumn("h", F.explode("differences")).drop("differences"))
    common = single.groupBy("leader", "h").agg(F.count(F.lit(1)).alias("count"), F.min("root").alias("r0"), F.max("root").alias("r1")).where("r0 != r1")
    ordered = (single.join(common.drop("r0", "r1"), ["leader", "h"]).groupBy("leader", "id", "n", "leader_n", "root", "near", "d")
               .agg(F.sort_array(F.collect_list(F.struct("count", "h"))).alias("shared")))
    entries = ordered.select("*", F.posexplode("shared").alias("at", "x")).withColumn("before", F.col("d") - F.size("shared") + F.col("at"))
    # Places too late for any partner: one near the leader needs a partner that is not, the others one of a similar size.
    late = F.when(F.col("near"), (100 + percent) * (2 * F.col("before") - F.col("d")) > (100 - percent) * (F.col("n") - F.col("leader_n")))
    entries = scratch.keep(entries.where(~late.otherwise(percent * F.col("before") > (100 - percent) * F.col("n")))
                           .select("leader", F.col("x.h").alias("h"), "id", "n", "root", "near", "d", "before"))
    other = entries.select("leader", "h", *(F.col(c).alias(f"{c}2") for c in ("id", "n", "root", "near", "d", "before")))
    unmatched = F.col("before") + F.col("before2") + F.abs(F.col("d") - F.col("before") - F.col("d2") + F.col("before2"))
    pairs = entries.where("not near").join(other, ["leader", "h"]).where(
        (F.col("root") != F.col("root2")) & (F.col("near2") | (F.col("id") < F.col("id2"))) & ((100 + percent) * unmatched <= (100 - percent) * (F.col("n") + F.col("n2"))))
    return pairs.select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its key, ``n_shingles``, ``component_id``, the smallest key that it reaches over links
    between similar documents, and ``kept``, true for the document with that key.

    Words are runs of anything but ASCII white space, ASCII case ignored. A text with fewer than ``size`` words is one
    shingle; one without words, or null, has none and links with nothing. Every row is judged by its own text, so rows
    with equal texts share a component, and rows that share a key need not. Rows without a key never name a component and
    are kept where no other row of theirs has one. Other columns are left out.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.xxhash64(key, text).alias("id"), F.col(text).alias("text"), F.col(key).alias("doc"))
    signed = scratch.keep(_signed_documents(docs, size))
    nodes = scratch.keep(signed.where("n > 0").groupBy("key", "key2", "n").agg(
        F.min("id").alias("id"), F.min("doc").alias("doc"), F.first("bands").alias("bands"), F.first("places").alias("places")))
    lists = _bands(nodes, scratch)
    led = lists.where((F.col("id") != F.col("leader")) & (100 * F.least("n", "leader_n") >= percent * F.greatest("n", "leader_n")))
    led = led.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = similar_pairs(scratch.keep(_likely(led, nodes, percent)), docs, size, percent, scratch)

    placed = lists.drop("leader_n").join(connected_components(links, scratch), "id", "left").withColumn("root", F.coalesce("root", "id"))
    apart = placed.where("id != leader").groupBy("band").agg(F.min("root").alias("r0"), F.max("root").alias("r1")).where("r0 != r1").select("band")
    placed = scratch.keep(placed.join(apart, "band", "left_semi"))
    sets = scratch.keep(sets_of(docs, scratch.keep(placed.select("id").distinct()), size))
    rest = scratch.keep(_likely(_pairs_apart(placed, sets, percent, scratch), nodes, percent))
    links = links.unionByName(scratch.keep(overlapping(rest, sets, percent)))

    grouped = scratch.keep(nodes.join(connected_components(links, scratch), "id", "left").select("key", "key2", "doc", F.coalesce("root", "id").alias("root")))
    names = grouped.groupBy("root").agg(F.min("doc").alias("component_id"))
    named = signed.select("doc", "n", "key", "key2").join(grouped.join(names, "root").select("key", "key2", "component_id"), ["key", "key2"], "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc"))
    return scratch.finish(named.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc").eqNullSafe(component).alias("kept")))


def distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
