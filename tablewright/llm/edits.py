"""Long arrays of spans, and texts with many cuts, handled in time that grows in step with their size.

Spark's array functions copy what they have gathered for each element added, and count characters
from the start of a text. Taken in blocks, both stay cheap however many spans a text has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_blocks(items: Column, root: int) -> Column:
    """An array cut into arrays of about the ``root``-th root of its length; none for an empty or null one."""
    def cut(items: Column) -> Column:
        size = F.ceil(F.pow(F.size(items), F.lit(1 / root))).cast("int")
        last = F.floor((F.size(items) - 1) / size).cast("int")
        return computed_once(size, lambda size: F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * size + 1, size)))

    return computed_once(items, lambda items: F.when(F.size(items) > 0, cut(items)).otherwise(F.slice(F.array(items), 1, 0)))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def greatest(numbers: Column) -> Column:
    return F.coalesce(F.array_max(numbers), F.lit(0).cast("long"))


def up_to_each(numbers: Column, combine: Callable[[Column], Column]) -> Column:
    """For each of the bigint ``numbers``, what ``combine`` (``total`` or ``greatest``) makes of those before it."""
    def inside(before: Column, block: Column) -> Column:
        return F.transform(block, lambda _, i: combine(F.array(before, combine(F.slice(block, F.lit(1), i)))))

    def join(blocks: Column) -> Column:
        return computed_once(F.transform(blocks, combine), lambda each: F.flatten(F.transform(
            blocks, lambda block, i: computed_once(combine(F.slice(each, F.lit(1), i)), lambda before: inside(before, block)))))

    return computed_once(in_blocks(numbers, 3), join)


def replace_spans(text: Column, spans: Column, mark: str = "") -> Column:
    """``text`` with ``mark`` in place of every span, an array of structs with ``start`` and ``end`` in code
    points, by start. A span that begins inside an earlier one adds no mark of its own."""
    def kept(block: Column) -> Column:
        """The text before each span of a block, cut from the part of the text where the block lies."""
        first = block[0]["at"]
        part = F.substring(text, (first + 1).cast("int"), F.greatest(F.element_at(block, -1)["start"] - first, F.lit(0)).cast("int"))
        piece = lambda part, x: F.concat(F.substring(part, (x["at"] - first + 1).cast("int"), (x["start"] - x["at"]).cast("int")), F.lit(mark))
        return computed_once(part, lambda part: F.array_join(F.transform(block, lambda x: F.when(x["start"] >= x["at"], piece(part, x)).otherwise("")), ""))

    def replace(spans: Column) -> Column:
        placed = F.zip_with(spans, up_to_each(spans["end"], greatest), lambda x, at: F.struct(at.alias("at"), x["start"].alias("start")))
        rest = F.substring(text, (greatest(spans["end"]) + 1).cast("int"), F.lit(2**31 - 1))
        return F.concat(F.array_join(F.transform(in_blocks(placed, 2), kept), ""), rest)

    return computed_once(spans, replace)
