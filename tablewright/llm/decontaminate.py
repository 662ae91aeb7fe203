"""Find and remove passages of benchmark items in training documents.

A generalised suffix automaton over the items' words recognises every stretch of words that
occurs in any item. Document words stream through it; after each word the automaton holds the
longest match that ends there, and a match as long as a window (``window`` consecutive item
words, or a whole shorter item) marks its words as hit.

The items are dealt into blocks of bounded size. Each block is one automaton, built once and
broadcast. One block suffices for small benchmarks: all documents stream past it in place. For
larger ones the documents are read once, to cut out the stretches whose neighbouring words are
neighbours in some item as well, and only these stream past every automaton. Every row is handled
by itself, so repeated ids and hot sources need no special care.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.bits import FILTER_BITS, bit_table, has_bit
from tablewright.llm.edits import replace_spans
from tablewright.llm.scratch import Scratch
from tablewright.llm.words import ALPHANUMERIC, mix, words_of
from tablewright.sources.tables import read_table

#: Bytes of item text in one automaton.
BLOCK_BYTES = 1 << 20

#: Hit passages: first and last word, and code points (end exclusive), in text order and disjoint.
HITS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("first", "last", "start", "end")]))
ARROW_HITS = pa.list_(pa.struct([(f.name, pa.int64()) for f in HITS.elementType.fields]))
#: The columns that a search adds.
ADDED = {"overlap_words": T.LongType(), "overlap_hits": HITS, "overlap_items": T.ArrayType(T.StringType())}


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, with the items that own each window."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int):
        self.next, self.link, self.length = [{}], [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.owners: dict[tuple[int, int], set[str | None]] = {}
        for item, words in items:
            size, state = min(window, len(words)), 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= size:
                    self.owners.setdefault((self._suffix(state, size), size), set()).add(item)
        self.sizes = sorted({size for _, size in self.owners}, reverse=True)
        pairs = {(a, b) for _, words in items for a, b in zip(words, words[1:])}
        self.pairs = np.unique(_pair_hash(np.array([a for a, _ in pairs], np.uint64), np.array([b for _, b in pairs], np.uint64)))
        self.may_pair = np.zeros(1 << 20, bool)
        self.may_pair[self.pairs >> np.uint64(44)] = True
        self.words = np.unique(np.array([w for _, words in items for w in words], np.uint64))

    def _extend(self, last: int, word: int) -> int:
        """State of the item's prefix that ends with ``word``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            target = self.next[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._split(last, word, target)
        return new

    def _split(self, last: int, word: int, target: int) -> int:
        """Give the shorter matches of ``target`` that are reached from ``last`` a state of their own."""
        short = self._state(dict(self.next[target]), self.link[target], self.length[last] + 1)
        self.link[target] = short
        while last != -1 and self.next[last].get(word) == target:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _suffix(self, state: int, size: int) -> int:
        """State of the last ``size`` words of a match."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def stretches(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last words of the stretches that can hold a window, see :func:`_stretches`."""
        def paired(hashes: np.ndarray) -> np.ndarray:
            near = np.flatnonzero(self.may_pair[hashes >> np.uint64(44)])
            out = np.zeros(len(hashes), bool)
            out[near] = _among(hashes[near], self.pairs)
            return out

        return _stretches(words, bounds, self.sizes[-1], paired, lambda single: _among(single, self.words))

    def stream(self, words: list[int]) -> Iterator[tuple[int, int, set[str | None]]]:
        """Length of every window that ends at each position, with its owners."""
        state = matched = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            inner = state
            for size in self.sizes:
                if size <= matched:
                    inner = self._suffix(inner, size)
                    if owners := self.owners.get((inner, size)):
                        yield at, size, owners


def _pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(3) + b)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _stretches(words: np.ndarray, bounds: np.ndarray, least: int, paired: Callable[[np.ndarray], np.ndarray],
               known: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """First and last words of the stretches of at least ``least`` words that can hold a window.

    Inside a match every two neighbouring words are neighbours in some item too (``paired``, by their common hash).
    Where they are not, the longest match drops to one word at most, so the automaton may start afresh. A stretch of
    one word must be ``known``.
    """
    pair = np.zeros(len(words), bool)
    if len(words) > 1:
        pair[:-1] = paired(_pair_hash(words[:-1], words[1:]))
        pair[bounds[1:-1][bounds[1:-1] > 0] - 1] = False
    last = np.flatnonzero(~pair)
    first = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
    long = last - first + 1 >= least
    first, last = first[long], last[long]
    kept = (last > first) | known(words[first])
    return first[kept], last[kept]


def _scan(texts: pa.Array, automaton: ItemAutomaton) -> tuple[list[int], list[dict[int, int]], list[set[str | None]]]:
    """Per text: number of words, hit passages by first word, and owners of the windows found."""
    counts: list[int] = []
    hits: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
    owners: list[set[str | None]] = [set() for _ in range(len(texts))]
    for piece in words_of(texts, ALPHANUMERIC):
        counts += np.diff(piece.bounds).tolist()
        if not automaton.sizes or not len(piece.hashes):
            continue
        for first, last in zip(*(x.tolist() for x in automaton.stretches(piece.hashes, piece.bounds))):
            row = int(np.searchsorted(piece.bounds, first, "right")) - 1
            found: list[list[int]] = []
            for at, size, own in automaton.stream(piece.hashes[first:last + 1].tolist()):
                owners[piece.first_row + row] |= own
                start, end = first + at - size + 1, first + at
                while found and found[-1][1] >= start - 1:
                    start, end = min(start, found[-1][0]), max(end, found[-1][1])
                    found.pop()
                found.append([start, end])
            text = piece.data[piece.text_starts[row]:piece.text_starts[row + 1]] if found else None
            for start, end in found:
                low, high = (int(x) - int(piece.text_starts[row]) for x in (piece.starts[start], piece.ends[end]))
                points = lambda byte: _points(text[:byte])
                hits[piece.first_row + row].append({
                    "first": start - int(piece.bounds[row]), "last": end - int(piece.bounds[row]),
                    "start": points(low), "end": points(high)})
    return counts, hits, owners


def _points(text: np.ndarray) -> int:
    """Number of code points in UTF-8 bytes."""
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def _automaton(items: DataFrame, window: int) -> ItemAutomaton:
    """The automaton of ``(item, text)`` rows, which the driver holds."""
    rows = items.collect()
    words = [p.hashes[p.bounds[i]:p.bounds[i + 1]].tolist() for p in words_of(pa.array([r.text for r in rows], pa.string()), ALPHANUMERIC)
             for i in range(len(p.bounds) - 1)]
    return ItemAutomaton([(r.item, w) for r, w in zip(rows, words) if w], window)


def find_overlaps(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with the columns ``overlap_words`` (number of words), ``overlap_hits`` (passages
    that items contain, see ``HITS``) and ``overlap_items`` (ids of those items, as text).

    Words are runs of ASCII letters, digits and non-ASCII characters, ASCII case ignored. A null
    or empty text has no words, a null or empty item no windows, and without items nothing is
    hit. Items that share an id count as one; a null item id marks words but is not listed.
    Columns of ``docs`` named like the three added ones are replaced.
    """
    docs = docs.drop(*ADDED)
    items = items.select(F.col(item_id).cast("string").alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text")).distinct()
    blocks = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // BLOCK_BYTES + 1
    if blocks > 1:
        return _find_in_blocks(docs, items, text, window, blocks)
    automaton, columns = _automaton(items, window), docs.columns

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits, owners = _scan(batch.column(columns.index(text)), automaton)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64()), pa.array(hits, ARROW_HITS),
                                              pa.array([sorted(o - {None}) for o in owners], pa.list_(pa.string()))], names=[*columns, *ADDED])

    return docs.mapInArrow(mark, T.StructType([*docs.schema.fields, *(T.StructField(*x) for x in ADDED.items())]))


def _find_in_blocks(docs: DataFrame, items: DataFrame, text: str, window: int, blocks: int) -> DataFrame:
    """:func:`find_overlaps` for items that need several automata."""
    scratch = Scratch(docs.sparkSession, "overlaps")
    items = scratch.keep(items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks))))
    names = [f"column_{i}" for i in range(len(docs.columns))]  # so that no column can clash
    rows = docs.toDF(*names).withColumn("row", F.monotonically_increasing_id())
    rows = scratch.keep(_cut_stretches(rows, names[docs.columns.index(text)], *_neighbours(items, window)))
    stretches = scratch.keep(rows.select("row", F.explode("stretches").alias("x")).select("row", "x.*").repartition("row", "first"))

    found = None
    for block in range(blocks):
        automaton = _automaton(items.where(F.col("block") == block), window)

        def search(batches: Iterator[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, hits, owners = _scan(batch.column(1), automaton)
                at = [i for i, own in enumerate(owners) if own]
                moved = [[{"first": h["first"] + first, "last": h["last"] + first, "start": h["start"] + start, "end": h["end"] + start} for h in hits[i]]
                         for i in at for first, start in [(batch.column(2)[i].as_py(), batch.column(3)[i].as_py())]]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), pa.array(moved, ARROW_HITS),
                                                  pa.array([sorted(owners[i] - {None}) for i in at], pa.list_(pa.string()))], names=["row", "hits", "items"])

        part = scratch.keep(stretches.mapInArrow(search, T.StructType([T.StructField("row", T.LongType()), T.StructField("hits", HITS),
                                                                       T.StructField("items", T.ArrayType(T.StringType()))])))
        found = part if found is None else found.unionByName(part)

    # Passages found by different automata are one where they touch.
    earlier = Window.partitionBy("row").orderBy("first", "last")
    hits = found.select("row", F.explode("hits").alias("x")).select("row", "x.*")
    apart = F.col("first") > F.coalesce(F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-2)) + 1
    hits = (hits.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("row", "passage").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("first", "last", "start", "end"))).alias("hits")))
    owners = found.select("row", F.explode("items").alias("item")).groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    none = [F.lit(None).cast(kind) for kind in (HITS, T.ArrayType(T.StringType()))]
    few = F.size("stretches") > 0  # the other documents are not moved
    marked = rows.where(few).join(hits, "row", "left").join(owners, "row", "left").unionByName(
        rows.where(~few).withColumn("hits", none[0]).withColumn("items", none[1]))
    filled = [F.coalesce(c, F.array().cast(kind)) for c, kind in (("hits", HITS), ("items", T.ArrayType(T.StringType())))]
    return scratch.finish(marked.select(*names, "words", *filled).toDF(*docs.columns, *ADDED))


def _neighbours(items: DataFrame, window: int) -> tuple[np.ndarray, int]:
    """Table of the neighbouring words in items, by hash, and the size of the smallest window.

    Where that is one word, every word is in the table too, as a neighbour of nothing.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words_of(batch.column(0), ALPHANUMERIC):
                sizes = np.diff(piece.bounds)
                hashes = [_pair_hash(piece.hashes[:-1], piece.hashes[1:])]  # a few pairs across items do no harm
                if least := min((min(window, n) for n in sizes[sizes > 0].tolist()), default=0):
                    hashes += [_pair_hash(piece.hashes, np.uint64(0))] * (least == 1)
                    slots = np.unique(np.concatenate(hashes) & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    slots = np.append(slots, -1)  # one row for the size alone
                    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.full(len(slots), least))], names=["slot", "least"])

    found = items.select("text").mapInArrow(pairs, "slot long, least long").groupBy("slot").agg(F.min("least").alias("least"))
    return bit_table(found.where("slot >= 0")), found.agg(F.min("least")).first()[0] or 1


def _cut_stretches(rows: DataFrame, text: str, table: np.ndarray, least: int) -> DataFrame:
    """``rows`` with ``words``, their number, and ``stretches`` of the text that may hold a window: the text, and the
    number of words and code points before it."""
    columns = rows.columns
    piece_type = "array<struct<text: string, first: bigint, start: bigint>>"
    known = lambda hashes: has_bit(table, (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[int] = []
            out: list[list[dict]] = [[] for _ in range(len(batch))]
            for piece in words_of(batch.column(columns.index(text)), ALPHANUMERIC):
                counts += np.diff(piece.bounds).tolist()
                if not len(piece.hashes):
                    continue
                place = points = row = 0
                for first, last in zip(*_stretches(piece.hashes, piece.bounds, least, known, lambda words: known(_pair_hash(words, np.uint64(0))))):
                    own = int(np.searchsorted(piece.bounds, first, "right")) - 1
                    if own != row or not place:
                        row, place, points = own, int(piece.text_starts[own]), 0
                    low, high = int(piece.starts[first]), int(piece.ends[last])
                    points += _points(piece.data[place:low])
                    place = low
                    out[piece.first_row + row].append({"text": piece.data[low:high].tobytes().decode(), "first": int(first - piece.bounds[row]), "start": points})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64()), pa.array(out, pa.list_(pa.struct(
                [("text", pa.string()), ("first", pa.int64()), ("start", pa.int64())])))], names=[*columns, "words", "stretches"])

    return rows.mapInArrow(cut, T.StructType([*rows.schema.fields, T.StructField("words", T.LongType()), T.StructField("stretches", T.DataType.fromDDL(piece_type))]))


def hit_words(hits="overlap_hits"):
    """Number of words inside the hit passages."""
    return F.aggregate(F.col(hits), F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)


def remove_overlaps(docs: DataFrame, items: DataFrame, text: str = "text", window: int = 10,
                    max_coverage: float = 0.5, **columns: str) -> DataFrame:
    """``docs`` without passages of the items.

    A document with more than ``max_coverage`` of its words inside hit passages is removed; from
    the others the passages are cut. Documents without a hit, those without text included, stay
    exactly as they are.
    """
    names = [f"column_{i}" for i in range(len(docs.columns))]  # so that no column can clash
    body = names[docs.columns.index(text)]
    found = find_overlaps(docs.toDF(*names), items, body, window=window, **columns)
    return (found.where(hit_words() <= max_coverage * F.col("overlap_words"))
            .withColumn(body, F.when(F.size("overlap_hits") > 0, replace_spans(F.col(body), F.col("overlap_hits"))).otherwise(F.col(body)))
            .select(*names).toDF(*docs.columns))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside passages of benchmark items, and the items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("overlap_words").alias("n_words"), hit_words().alias("n_hit"),
        F.size("overlap_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap_items", ","), 256).alias("items_sha256"),
        (F.size("overlap_hits") > 0).alias("contaminated"))
