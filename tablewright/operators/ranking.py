"""Ranking within groups: the best row, top k with rank and gap, and side-by-side rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_per_group(df: DataFrame, group: str, score: str, tie: str, keep: Sequence[str]) -> DataFrame:
    """One row per group: the highest ``score``, ties going to the smallest ``tie``.

    ``min_by`` over ``struct(-score, tie)`` is a single hash aggregation with partial
    aggregation, so each task reduces every group to one candidate before the shuffle,
    however large the group.
    """
    order = F.struct((-F.col(score)).alias("s"), F.col(tie).alias("t"))
    picked = df.where(F.col(score).isNotNull()).groupBy(group).agg(
        F.min_by(F.struct(*[F.col(c) for c in keep]), order).alias("_best"))
    return picked.select(group, *[F.col(f"_best.{c}").alias(c) for c in keep if c != group])


def top_k_with_gap(df: DataFrame, group: str, score: str, tie: str, k: int, ties: str = "row_number") -> DataFrame:
    """The first ``k`` rows of each group by ``score`` descending, then ``tie`` ascending, with
    ``row_no``, ``score_rank`` (1 + rows with a strictly higher score) and ``gap`` (score minus
    the previous kept score; the first row's own score).

    ``ties`` says what counts up to ``k``: rows (``row_number``), places that equal scores share (``rank``: a tie
    for the last place keeps all its rows), or distinct scores (``dense_rank``).

    The cut is a filter on a ranking, which Spark plans as a ``WindowGroupLimit`` that keeps
    ``k`` places per group inside each task before the shuffle. Rank and gap are computed after
    the cut on the kept rows: every row with a higher score than a kept row is
    itself kept, so the rank is unchanged by the cut.
    """
    places = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}
    if ties not in places:
        raise ValueError(f"ties must be one of {', '.join(places)}")
    row_w = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(tie).asc())
    if ties != "row_number":
        shared = Window.partitionBy(group).orderBy(F.col(score).desc())
        df = df.withColumn("_place", places[ties]().over(shared)).where(F.col("_place") <= k).drop("_place")
    kept = df.withColumn("row_no", F.row_number().over(row_w))
    if ties == "row_number":
        kept = kept.where(F.col("row_no") <= k)
    w = Window.partitionBy(group).orderBy("row_no")
    rank_w = Window.partitionBy(group).orderBy(F.col(score).desc())
    return (kept.withColumn("score_rank", F.rank().over(rank_w))
            .withColumn("gap", F.col(score) - F.coalesce(F.lag(score).over(w), F.lit(0))))


def rank_variants(df: DataFrame, group: str, score: str, tie: str) -> DataFrame:
    """``row_no`` (ties by ``tie``), ``score_rank`` (1, 1, 3) and ``dense_rank`` (1, 1, 2).

    The ranks depend only on how many rows of the group score higher, so they come from a
    histogram of ``(group, score)`` counts: a window over one row per distinct score of a group,
    bounded by the score domain however large the group. ``row_no`` adds the position among
    equal scores, a window partitioned by ``(group, score)``, so even a group holding a large
    share of all rows is numbered by many tasks instead of one.
    """
    hist = df.groupBy(group, score).agg(F.count(F.lit(1)).alias("_n"))
    by_score = Window.partitionBy(group).orderBy(F.col(score).desc())
    ranked_scores = (hist.withColumn("_above", F.coalesce(F.sum("_n").over(
        by_score.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("dense_rank", F.row_number().over(by_score))
        .select(group, score, "_above", "dense_rank"))
    within = Window.partitionBy(group, score).orderBy(F.col(tie).asc())
    return (df.join(ranked_scores, [group, score])
            .withColumn("row_no", (F.col("_above") + F.row_number().over(within)).cast("int"))
            .withColumn("score_rank", (F.col("_above") + 1).cast("int"))
            .withColumn("dense_rank", F.col("dense_rank").cast("int"))
            .drop("_above"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """First ``k`` rows of each group in ``order``, numbered 1..k (a ``WindowGroupLimit`` plan)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def first_rows(df: DataFrame, order: Sequence[str], n: int, descending: bool = False) -> DataFrame:
    """The first ``n`` rows of ``df`` ordered by the numeric columns ``order``, none of them null."""
    direction = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    return rows_to_sort(df, order, n, descending).orderBy(*direction).limit(n)


def rows_to_sort(df: DataFrame, order: Sequence[str], n: int, descending: bool = False) -> DataFrame:
    """Rows that include the first ``n`` in order, and at most as many again, found in one pass and read in another.

    A plain sort with a limit sends ``n`` rows from every task to a single one.
    """
    return df.where(among_first(df, order, n, descending))


def among_first(df: DataFrame, order: Sequence[str], n: int, descending: bool = False, counts: DataFrame | None = None) -> Column:
    """The condition behind :func:`rows_to_sort`.

    The rows are counted by their value in the first column (``counts``, where the caller has them), which tells
    where the ``n``-th row lies. Where too many rows share that value, the next column decides among them, in one more
    pass. Only rows equal in every column can exceed the bound.
    """
    kept, tied = F.lit(False), F.lit(True)
    for name in order:
        cut = _cut(df.where(tied).groupBy(name).count() if counts is None else counts, name, n, descending)
        if cut is None:
            break
        value, before, few = cut
        column = F.col(name)
        inside = column > F.lit(value) if descending else column < F.lit(value)
        kept, tied, counts = kept | (tied & inside), tied & (column == F.lit(value)), None
        if few:
            break
        n -= before
    return kept | tied


def _cut(counts: DataFrame, name: str, n: int, descending: bool) -> tuple | None:
    """``(value, before, few)``: the value of the ``n``-th row, the rows that come before that value, and whether at most
    ``2 * n`` rows reach it. None if there are fewer than ``n`` rows. Every value has a row, so the first ``n`` suffice."""
    before = 0
    for value, rows in counts.orderBy(F.col(name).desc() if descending else F.col(name).asc()).limit(n).collect():
        if before + rows >= n:
            return value, before, before + rows <= 2 * n
        before += rows
    return None
