"""Hashed words of whole texts, computed column-wise on Arrow buffers.

A text column arrives in a task as one byte buffer. Words are found and hashed with array
operations over that buffer, so no Python object is made for a word. Texts are taken in pieces
of about ``PIECE_BYTES`` (a longer text is one piece), which bounds the memory of a task.

Hashes have 64 bits: among the words or word windows of one pair of texts a collision is
practically impossible, and they are the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240311).integers(1, 1 << 63, 256, dtype=np.uint64)


def _fold_ascii_case() -> np.ndarray:
    codes = _BYTE_CODES.copy()
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_FOLDED_CODES = _fold_ascii_case()


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """Table of the bytes inside any of the inclusive ``spans``."""
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low:high + 1] = True
    return table


#: Everything but ASCII white space.
NON_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits and every non-ASCII character.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class Words(NamedTuple):
    """Words of the texts ``first_row .. first_row + len(bounds) - 2`` of a column.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of text i; ``starts`` and ``ends`` are
    their byte positions inside the piece, and ``text_starts`` those of the texts.
    """
    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    data: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64)


def words_of(column: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """Hash the words (longest runs of ``word_bytes``, ASCII case ignored) of every text."""
    if not len(column):
        return
    data, offsets = text_buffer(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        yield _words(data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row], row, word_bytes)
        row = last


def _words(data: np.ndarray, text_starts: np.ndarray, first_row: int, word_bytes: np.ndarray) -> Words:
    inside = word_bytes[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = False
    before[1:] = inside
    after = np.append(inside, False)
    cuts = text_starts[:-1][text_starts[:-1] < len(data)]
    starts_mask = inside & ~before[:-1]
    starts_mask[cuts] = inside[cuts]
    ends_mask = inside & ~after[1:]
    ends_mask[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
    starts, ends = np.flatnonzero(starts_mask), np.flatnonzero(ends_mask) + 1
    up, down = _powers(_ODD, len(data)), _powers(pow(_ODD, -1, 1 << 64), len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_FOLDED_CODES[data] * up, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(first_row, hashes, np.searchsorted(starts, text_starts), starts, ends, text_starts, data)


def windows_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, by first word (across text bounds as well)."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= np.uint64(_ODD)
        out += hashes[i:n + i]
    return mix(out)
