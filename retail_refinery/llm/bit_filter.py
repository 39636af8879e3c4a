"""A set of numbers as bits, small enough for every task to hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each number of the set, and the largest filter (64 MB). Beyond 17 million numbers a
#: filter lets more others pass.
BITS_EACH, MOST_BITS = 32, 1 << 29


class BitFilter:
    """Says of a number that it may be in the set, or that it surely isn't.

    Numbers share a bit if their lowest bits are equal, so these should be spread evenly.
    """

    def __init__(self, bits: np.ndarray) -> None:
        """``bits``: eight to a byte, lowest first; a power of two of them."""
        self.bits = bits

    @classmethod
    def of(cls, numbers: DataFrame) -> BitFilter:
        """``numbers``: one column of longs. The bits are set in Spark; only they reach the driver."""
        size = min(max(1 << (BITS_EACH * numbers.count()).bit_length(), 1 << 15), MOST_BITS)
        bit = F.col(numbers.columns[0]).bitwiseAND(size - 1) + 1
        pages = numbers.groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        bits = np.zeros((size >> 15, 1 << 12), np.uint8)
        for page, found in pages.toLocalIterator():
            bits[page - 1] = np.frombuffer(found, np.uint8)
        return cls(bits.ravel())

    def may_have(self, numbers: np.ndarray) -> np.ndarray:
        bit = numbers.astype(np.int64) & (8 * len(self.bits) - 1)
        return ((self.bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(bool)
