"""Fingerprints of texts from closed syncmers.

A window of ``WINDOW`` words is an anchor if its smallest word hash stands at either edge. That
depends on the window alone, so an edit changes only anchors that touch it, and equal passages
have equal anchors wherever they stand. A fingerprint lists all anchors of a text with their
places. Two texts are compared by the anchors that both have, and by how far each has moved, which
shows passages that both contain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.llm.edits import computed_once as _with

#: Words of an anchor.
WINDOW = 4


def anchors(text: Column) -> Column:
    """Closed syncmers of a text: array of ``(hash, at)`` in text order, ``at`` being the place of
    the first word.

    Words are set apart by single spaces. A text in which no window is an anchor, as in some short
    ones, is one anchor as a whole; a null or empty text has none.
    """
    def select(words: Column) -> Column:
        word = lambda at, k: F.get(words, at + k)
        closed = lambda at: (F.least(word(at, 0), word(at, WINDOW - 1)) <= F.least(*(word(at, k) for k in range(1, WINDOW - 1))))
        starts = F.filter(F.sequence(F.lit(0), F.size(words) - WINDOW), closed)
        several = F.transform(starts, lambda at: F.struct(F.hash(*(word(at, k) for k in range(WINDOW))).alias("hash"), at.alias("at")))
        whole = F.array(F.struct(F.hash(words).alias("hash"), F.lit(0).alias("at")))
        return _with(F.when(F.size(words) >= WINDOW, several), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))

    hashes = F.transform(F.split(text, " "), lambda word: F.xxhash64(word))
    return F.when(F.length(text) > 0, _with(hashes, select)).otherwise(F.array().cast("array<struct<hash: int, at: int>>"))


def overlap(a: Column, b: Column) -> Column:
    """What two texts have in common, from the ``anchors`` of both: struct of ``likeness``, the share of all
    distinct anchors that are in both (1 if there are none), and ``passage``, the most anchors in both that
    have moved by the same number of words.

    An anchor that a text repeats stands at its first place.
    """
    # An anchor as one number: hash, text, place. Sorted, the places of a hash in both texts are neighbours.
    packed = lambda found, side: F.transform(found, lambda x: F.shiftleft(x["hash"].cast("long"), 32) + x["at"] + F.lit(side << 31))
    place = lambda x: x.bitwiseAND(F.lit((1 << 31) - 1))
    changes = lambda values, key: F.filter(values, lambda x, i: (i == 0) | (key(x) != key(F.get(values, i - 1))))

    def compare(firsts: Column) -> Column:
        def moved(x: Column, i: Column) -> Column:
            after = F.get(firsts, i + 1)
            return F.when(F.shiftright(x, 32) == F.shiftright(after, 32), place(after) - place(x))

        return _with(F.sort_array(F.array_compact(F.transform(firsts, moved))), lambda moves: F.struct(
            F.when(F.size(firsts) == 0, 1.0).otherwise(F.size(moves) / (F.size(firsts) - F.size(moves))).alias("likeness"),
            longest(moves).alias("passage")))

    def longest(moves: Column) -> Column:
        starts = F.filter(F.transform(moves, lambda x, i: F.when((i == 0) | (x != F.get(moves, i - 1)), i)), lambda i: i.isNotNull())
        lengths = _with(starts, lambda s: F.transform(s, lambda at, i: F.coalesce(F.get(s, i + 1), F.size(moves)) - at))
        return F.coalesce(F.array_max(lengths), F.lit(0))

    both = F.sort_array(F.concat(packed(a, 0), packed(b, 1)))
    return _with(_with(both, lambda values: changes(values, lambda x: F.shiftright(x, 31))), compare)


def as_text(found: Column) -> Column:
    """``anchors`` as a string: for each, one digit for the words since the last (at most ``WINDOW``), and eight
    hexadecimal digits of its hash."""
    step = lambda x, i: (x["at"] - F.when(i > 0, F.get(found, i - 1)["at"]).otherwise(0)).cast("string")
    return F.array_join(F.transform(found, lambda x, i: F.concat(step(x, i), F.lpad(F.hex(x["hash"].cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")
