"""Interval operators on integer address ranges.

``disjoint_segments`` cuts possibly overlapping, prioritised ranges into disjoint segments,
each owned by the highest-priority range covering it. ``lookup_segment`` finds the segment
that contains a point, for many points at once.

Segments are computed per address block: every range is clipped to the blocks it overlaps
(``explode(sequence(...))``), each block is swept on its own in a grouped pandas function, and
pieces cut at block edges are stitched back together from the few pieces that touch an edge.
No task ever holds more than one block's ranges, and no pairs of ranges are formed.
"""

from __future__ import annotations

import heapq
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import bounded_broadcast
from tablewright.session import materialize

SEGMENT_SCHEMA = "block long, seg_start long, seg_end long, range_id long"

# The block sweep runs in Python workers. Shipping this module's functions by value with each
# task means executors need only pandas and numpy, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sweep_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """Disjoint segments of one block's clipped ranges; the highest priority wins."""
    block = int(pdf["block"].iloc[0])
    starts = pdf["lo"].to_numpy(np.int64)
    ends = pdf["hi"].to_numpy(np.int64)
    prio = list(zip(pdf["p1"].to_numpy(np.int64), pdf["p2"].to_numpy(np.int64)))
    ids = pdf["range_id"].to_numpy(np.int64)
    points = np.unique(np.concatenate([starts, ends + 1]))
    order = np.argsort(starts, kind="stable")
    heap: list = []
    out_start, out_end, out_id = [], [], []
    j = 0
    for i in range(len(points) - 1):
        p, q = int(points[i]), int(points[i + 1]) - 1
        while j < len(order) and starts[order[j]] <= p:
            k = order[j]
            heapq.heappush(heap, (-prio[k][0], -prio[k][1], int(ends[k]), int(ids[k])))
            j += 1
        while heap and heap[0][2] < p:
            heapq.heappop(heap)
        if not heap:
            continue
        rid = heap[0][3]
        if out_id and out_id[-1] == rid and out_end[-1] == p - 1:
            out_end[-1] = q
        else:
            out_start.append(p)
            out_end.append(q)
            out_id.append(rid)
    return pd.DataFrame({"block": block, "seg_start": out_start, "seg_end": out_end, "range_id": out_id},
                        columns=["block", "seg_start", "seg_end", "range_id"]).astype("int64")


def disjoint_segments(ranges: DataFrame, lo: str, hi: str, range_id: str, priority: tuple[str, str],
                      block_bits: int = 26) -> DataFrame:
    """Cut ``ranges`` into disjoint maximal segments ``(seg_start, seg_end, range_id)``.

    At every covered point the winning range is the one with the largest ``priority`` pair;
    ``range_id`` must be unique. ``block_bits`` sets the block size (2**block_bits addresses).
    """
    size = 1 << block_bits
    clipped = (ranges.select(F.col(lo).alias("lo0"), F.col(hi).alias("hi0"), F.col(range_id).alias("range_id"),
                             F.col(priority[0]).cast("long").alias("p1"), F.col(priority[1]).cast("long").alias("p2"))
               .withColumn("block", F.explode(F.sequence(F.shiftright("lo0", block_bits), F.shiftright("hi0", block_bits))))
               .select("block", "range_id", "p1", "p2",
                       F.greatest(F.col("lo0"), F.col("block") * size).alias("lo"),
                       F.least(F.col("hi0"), F.col("block") * size + size - 1).alias("hi")))
    # A block holding one clipped range is that range; only blocks with several ranges, where
    # overlaps can occur, are swept in pandas.
    counted = clipped.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy("block")))
    single = counted.where(F.col("_k") == 1).select(
        "block", F.col("lo").alias("seg_start"), F.col("hi").alias("seg_end"), "range_id")
    swept = (counted.where(F.col("_k") > 1).drop("_k")
             .groupBy("block").applyInPandas(_sweep_block, SEGMENT_SCHEMA))
    pieces = materialize(single.unionByName(swept))
    # A piece that starts at its block's first address may continue the previous block's last
    # piece. Only such edge pieces take part in stitching: at most two per block.
    edge = (pieces.where((F.col("seg_start") == F.col("block") * size) | (F.col("seg_end") == F.col("block") * size + size - 1))
            .select("seg_start", "seg_end", "range_id"))
    w = Window.orderBy("seg_start")
    chained = (edge.withColumn("_prev_end", F.lag("seg_end").over(w))
               .withColumn("_prev_id", F.lag("range_id").over(w))
               .withColumn("_new", ~F.coalesce((F.col("_prev_end") == F.col("seg_start") - 1)
                                               & (F.col("_prev_id") == F.col("range_id")), F.lit(False)))
               .withColumn("_chain", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    stitched = chained.groupBy("_chain").agg(F.min("seg_start").alias("seg_start"), F.max("seg_end").alias("seg_end"),
                                             F.first("range_id").alias("range_id")).drop("_chain")
    inner = pieces.where((F.col("seg_start") != F.col("block") * size) & (F.col("seg_end") != F.col("block") * size + size - 1))
    return inner.select("seg_start", "seg_end", "range_id").unionByName(stitched)


def lookup_segment(points: DataFrame, point: str, segments: DataFrame, seg_start: str, seg_end: str,
                   bucket_bits: int = 16, max_broadcast_rows: int = 4_000_000) -> DataFrame:
    """Left-join each row of ``points`` to the disjoint segment containing ``point``.

    Segments are expanded to the ``2**bucket_bits``-address buckets they touch; because they are
    disjoint the expansion has at most ``segments + 2**(32 - bucket_bits)`` rows, a proven bound
    that lets it be broadcast. Each point then probes only its own bucket (an equi-join on
    the bucket plus a range test), so the points are never shuffled, hot addresses included.
    Every input row appears exactly once.
    """
    seg_cols = [c for c in segments.columns]
    expanded = segments.withColumn("_bucket", F.explode(F.sequence(F.shiftright(seg_start, bucket_bits),
                                                                   F.shiftright(seg_end, bucket_bits))))
    probe = points.withColumn("_bucket", F.shiftright(F.col(point), bucket_bits))
    cond = (probe["_bucket"] == expanded["_bucket"]) & F.col(point).between(expanded[seg_start], expanded[seg_end])
    joined = probe.join(bounded_broadcast(expanded, max_broadcast_rows), cond, "left")
    return joined.select(*[probe[c] for c in points.columns], *[expanded[c] for c in seg_cols])
