"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, root)`` for every id in ``links``, where root is the smallest id reachable.

    In each pass every id moves to the smallest id next to it, and on to where that one moved;
    links are then drawn between the new places, and the next pass sees only links that still
    join two of them. Minima are taken by partial aggregation, so an id with very many links
    is no burden to one task. Links with a null end are ignored. ``scratch`` holds the passes, which
    the result reads.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    left, passes = links, []
    while True:
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("root"))
        onward = moved.select(F.col("id").alias("root"), F.col("root").alias("_next"))
        places = scratch.keep(moved.join(onward, "root").select("id", F.col("_next").alias("root")))
        passes.append(places)
        left = scratch.keep(left.join(places.select(F.col("id").alias("a"), F.col("root").alias("_a")), "a")
                           .join(places.select(F.col("id").alias("b"), F.col("root").alias("_b")), "b")
                           .where("_a != _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct())
        if left.isEmpty():
            break
    roots = passes[0]
    for later in passes[1:]:
        later = later.select(F.col("id").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(later, "root", "left").select("id", F.coalesce("_next", "root").alias("root"))
    return roots
