"""A bitmap of 64-bit keys, small enough for every task, that tells which keys are not in a large table.

A key whose bit is not set is not in the table.  Others may share their bit with one that is, so
the bitmap only spares work; its size is fixed, and in a table that outgrows it fewer keys are told apart.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDRESS_BITS = 27


def key_bitmap(keys: DataFrame, address_bits: int = ADDRESS_BITS) -> np.ndarray:
    """The bitmap of the only column of ``keys``, addressed by the highest bits."""
    bits = keys.select(F.shiftrightunsigned(keys.columns[0], 64 - address_bits).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << address_bits - 6, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``keys`` have their bit set."""
    bit = keys >> np.uint64(65 - (64 * len(bitmap)).bit_length())
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
