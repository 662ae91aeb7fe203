"""Adjacent transitions within ordered groups, computed on distinct rows with multiplicities.

Each row is paired with the row before it in its group. Identical rows sit next to each other
in the order, so instead of windowing over every copy, the rows are reduced to distinct
``(group, order..., state)`` rows with a copy count ``n``. A distinct row then yields:

* one transition from the previous distinct row, when that row's state is not null;
* ``n - 1`` transitions from itself to itself (copy after copy), when its state is not null.

Aggregates over transitions use these weights directly; only the row-level output expands
them, after the window, with ``explode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def weighted_transitions(rows: DataFrame, group: str, order: Sequence[Column], state: str, time: str) -> DataFrame:
    """``(group, from_state, to_state, from_time, to_time, weight)`` with the copy weights."""
    distinct = rows.groupBy(group, time, state).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(*order)
    staged = (distinct.withColumn("_prev_state", F.lag(state).over(w))
              .withColumn("_prev_time", F.lag(time).over(w))
              .withColumn("_has_prev", F.lag(F.lit(1)).over(w).isNotNull()))
    from_prev = staged.where(F.col("_has_prev") & F.col("_prev_state").isNotNull()).select(
        group, F.col("_prev_state").alias("from_type"), F.col(state).alias("to_type"),
        F.col("_prev_time").alias("from_time"), F.col(time).alias("to_time"), F.lit(1).cast("long").alias("weight"))
    self_pairs = staged.where((F.col("_n") > 1) & F.col(state).isNotNull()).select(
        group, F.col(state).alias("from_type"), F.col(state).alias("to_type"),
        F.col(time).alias("from_time"), F.col(time).alias("to_time"), (F.col("_n") - 1).alias("weight"))
    return from_prev.unionByName(self_pairs)


def expand(weighted: DataFrame) -> DataFrame:
    """One row per transition."""
    return weighted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("weight").cast("int")))).drop(
        "_copy", "weight")
