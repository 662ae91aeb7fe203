"""How many groups two items have in common, for all pairs of items that share any.

The count is a sparse matrix product: the items of each group, times themselves. Tasks add up the
products of their groups for some items at a time and put out one row for each pair of items that
met, not one for each meeting. So what is shuffled grows with the pairs of items and the number of tasks, not
with the square of a group's size. Items that seldom meet are counted by sorting their meetings, others in an
array of counters, so the work grows with the meetings and not with the square of the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items on each side of a square of counters, which takes 8 MB, and entries and meetings taken at a time.
BLOCK, ENTRIES, MEETINGS = 1024, 1 << 20, 1 << 20


def _meetings(left: np.ndarray, first: np.ndarray, many: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each of ``left`` beside the ``many`` entries of ``right`` from place ``first`` on, some at a time."""
    ends = np.cumsum(many)
    at = 0
    while at < len(left):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + MEETINGS, "right")))
        n = many[at:end]
        start = np.repeat(first[at:end] - np.concatenate([[0], np.cumsum(n[:-1])]), n)
        yield np.repeat(left[at:end], n), right[start + np.arange(n.sum())]
        at = end


def count_pairs(group: np.ndarray, item: np.ndarray, block: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(a, b, common)`` with a < b for the distinct entries ``(group, item)``, for some items a at a time."""
    order = np.lexsort([item, group])
    group, (items, item) = group[order], np.unique(item[order], return_inverse=True)
    many = np.searchsorted(group, group, "right") - np.arange(len(group)) - 1  # the greater items of the same group follow
    entries = np.argsort(item, kind="stable")
    bounds = np.searchsorted(item[entries], np.arange(len(items) + 1))
    met = np.concatenate([[0], np.cumsum(many[entries])])[bounds]
    at = 0
    while at < len(items):
        end = min(len(items), max(at + 1, at + block * block // len(items), int(np.searchsorted(met, met[at] + MEETINGS, "right")) - 1))
        left = entries[bounds[at]:bounds[end]]
        pairs = ((a - at) * len(items) + b for a, b in _meetings(item[left], left + 1, many[left], item))
        if met[end] - met[at] <= MEETINGS:
            found, common = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]), return_counts=True)
        else:
            counts = np.zeros((end - at) * len(items), np.int64)
            for some in pairs:
                counts += np.bincount(some, minlength=len(counts))
            found = np.flatnonzero(counts)
            common = counts[found]
        yield items[found // len(items) + at], items[found % len(items)], common
        at = end


def common_groups(entries: DataFrame, group: str, item: str) -> DataFrame:
    """``(a, b, common)`` for all items a < b that are in ``common`` groups together.

    ``entries`` has whole numbers, none of them null, and each pair of group and item once. A group is held whole by one task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def counted(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            for columns in count_pairs(rows[0], rows[1]):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "common"])

        for batch in batches:
            held.append(np.stack([np.asarray(batch.column(0)), np.asarray(batch.column(1))]))
            total += len(batch)
            if total >= ENTRIES:  # all but the last group, which may go on
                rows = np.concatenate(held, axis=1)
                ended = rows[0] != rows[0, -1]
                if ended.any():
                    yield from counted(rows[:, ended])
                held, total = [rows[:, ~ended]], int((~ended).sum())
        if total:
            yield from counted(np.concatenate(held, axis=1))

    rows = entries.select(F.col(group).cast("long").alias("group"), F.col(item).cast("long").alias("item"))
    counts = rows.repartition("group").sortWithinPartitions("group").mapInArrow(count, "a long, b long, common long")
    return counts.groupBy("a", "b").agg(F.sum("common").alias("common"))
