"""Joins against dimension tables with a checked broadcast.

A dimension (the movie catalogue, the IP segments) is broadcast only after its row count has
been measured and found within ``max_rows``; beyond that bound the join stays a shuffle join,
which adaptive execution may still turn into a broadcast from run-time sizes. Broadcasting
the dimension keeps a fact table with hot keys from being shuffled at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    return fact.join(bounded_broadcast(dim, max_rows), on, how)
