"""Column expressions built from Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_fields_once(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Add ``fields`` to ``df``, each evaluated exactly once per row.

    Catalyst substitutes projected expressions into every later filter and projection that
    uses them, so an expensive parse referenced by several of them would run several times
    per row. Evaluating the fields inside a generator (``inline`` of a one-element array of
    structs) makes them real columns: a filter on them stays above the generator and reads
    the computed values. Exactly one output row is produced per input row.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in fields.items()]))
    return df.select("*", F.inline(packed))
