"""Running aggregates over a key's ordered periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_totals(df: DataFrame, key: str, period: str, value: str, out: str) -> DataFrame:
    """Sum of ``value`` per ``(key, period)``, ignoring nulls; periods with only nulls drop out."""
    return df.where(F.col(value).isNotNull()).groupBy(key, period).agg(F.sum(value).alias(out))


def running(df: DataFrame, key: str, order: str, value: str, aggs: dict[str, str]) -> DataFrame:
    """Add running aggregates of ``value`` over each key's rows up to and including this one.

    Rows are ordered by ``order`` ascending with nulls (an unknown period) last.

    ``aggs`` maps an output name to ``"sum"`` or ``"max"``. The window runs on per-period
    totals, so a key holds one row per period.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fns = {"sum": F.sum, "max": F.max, "min": F.min}
    for name, fn in aggs.items():
        df = df.withColumn(name, fns[fn](value).over(w))
    return df


def known_before(events: DataFrame, key: str, time: str, value: str, bucket: int = 86400) -> DataFrame:
    """``(key, time, known, mean)``: the number and mean of the values that ``key`` had strictly before ``time``.

    One row for each time at which the key has an event. Events are added up per time and per bucket of times first. Windows run over
    the times inside one bucket, and over the buckets of a key, so no task sorts all events of a busy key.
    """
    bucket_of, totals = F.floor(F.col(time) / bucket).alias("_bucket"), (F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    times = events.groupBy(key, time).agg(*totals).select("*", bucket_of)
    before = lambda window, name: F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = events.groupBy(key, bucket_of).agg(*totals)  # not from the times, which would be shuffled a second time for it
    earlier, inside = Window.partitionBy(key).orderBy("_bucket"), Window.partitionBy(key, "_bucket").orderBy(time)
    buckets = buckets.select(key, "_bucket", before(earlier, "_n").alias("_n0"), before(earlier, "_sum").alias("_sum0"))
    known = F.col("_n0") + before(inside, "_n")
    return times.join(buckets, [key, "_bucket"]).select(key, time, known.alias("known"), F.try_divide(F.col("_sum0") + before(inside, "_sum"), known).alias("mean"))
