"""Tables of bits that tell which values surely do not occur elsewhere, of one size for any number of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a table.
FILTER_BITS = 1 << 25


def bit_table(slots: DataFrame) -> np.ndarray:
    """One bit for each number from 0 to ``FILTER_BITS`` in the column ``slot``: 4 MB, however many rows."""
    rows = (slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    table = np.zeros((FILTER_BITS // 32768 + 2, 4096), np.uint8)
    for row in rows:
        table[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return table.reshape(-1)


def has_bit(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether the bit of each slot is set; Spark's bitmaps keep number 0 apart from the others."""
    place = np.where(slots == 0, 0, slots + 32767)
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
