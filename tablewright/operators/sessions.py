"""Gap-based sessions with bounded window partitions.

A session of a key is a maximal run of its events in which each event follows the previous
one by at most ``gap_seconds``. The usual plan, ``lag`` and a running sum over a window per
key, sorts every event of a key in one task, which fails when one key (a busy client address)
holds a large share of the data. Here windows are partitioned by ``(key, time bucket)``
instead, with buckets at least as long as the gap:

1. the caller pre-aggregates events to distinct ``(key, second, ...)`` rows, so a bucket holds
   at most ``bucket_seconds`` distinct seconds per key whatever the data volume;
2. each bucket's last second is copied into the next bucket as a *ghost* row, so ``lag``
   inside a bucket also sees the previous bucket's last event. An earlier bucket never
   matters: its events are more than a bucket, hence more than the gap, away;
3. a row starts a session when it has no previous event or the gap exceeds ``gap_seconds``,
   and its session start is the latest start at or before it within the bucket;
4. rows before a bucket's first start continue a session begun in an earlier bucket: its
   start is the latest start over earlier buckets, from a window over one row per key and
   bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import materialize


def assign_sessions(rows: DataFrame, key: str, ts: str, gap_seconds: int,
                    bucket_seconds: int = 86400) -> DataFrame:
    """Add ``session_start`` (same unit as ``ts``) to every row of ``rows``."""
    if bucket_seconds < gap_seconds:
        raise ValueError("bucket_seconds must be at least gap_seconds")
    b = "_bucket"
    staged = rows.withColumn(b, F.floor(F.col(ts) / bucket_seconds)).withColumn("_ghost", F.lit(False))
    ghosts = (staged.groupBy(key, b).agg(F.max(ts).alias(ts))
              .select(key, ts, (F.col(b) + 1).alias(b), F.lit(True).alias("_ghost")))
    combined = staged.unionByName(ghosts, allowMissingColumns=True)
    w = Window.partitionBy(key, b).orderBy(F.col(ts), F.col("_ghost").desc())
    prev = F.lag(ts).over(w)
    starts = prev.isNull() | ((F.col(ts) - prev) > gap_seconds)
    flagged = (combined.withColumn("_start", F.when(starts & ~F.col("_ghost"), F.col(ts)))
               .withColumn("_local_start", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .where(~F.col("_ghost")))
    flagged = materialize(flagged)
    carry = (flagged.groupBy(key, b).agg(F.max("_start").alias("_bucket_start"))
             .withColumn("_carry", F.max("_bucket_start").over(
                 Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1))))
    return (flagged.join(carry.select(key, b, "_carry"), [key, b])
            .withColumn("session_start", F.coalesce(F.col("_local_start"), F.col("_carry")))
            .drop(b, "_ghost", "_start", "_local_start", "_carry"))
