"""A table of bits that tells tasks which words matter, whatever their number."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_of(word: bytes) -> int:
    """The signed 64-bit number that ``xxhash64`` gives a string."""
    key = xxhash.xxh64_intdigest(word, 42)
    return key - (1 << 64) if key >> 63 else key


class BitTable:
    """Holds a set of 64-bit keys, with ``per_key`` bits for each and ``max_bits`` in all.

    A key that isn't in the set passes when its bit is taken, so users check what
    passes; the fuller the table, the more there is to check.
    """

    def __init__(self, keys: DataFrame, key: Column, per_key: int = 32, max_bits: int = 1 << 27):
        self.bits = min(max_bits, 1 << max(15, (per_key * keys.count()).bit_length()))
        place = F.pmod(key, F.lit(self.bits)) + 1
        blocks = keys.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        self.table = bytearray(self.bits // 8)
        for row in blocks.collect():  # 4 KB each, max_bits in all
            self.table[(row["block"] - 1) * 4096 : row["block"] * 4096] = row["bits"]

    def __contains__(self, key: int) -> bool:
        place = key % self.bits
        return bool(self.table[place >> 3] >> (place & 7) & 1)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """For each of ``keys`` whether it is in the set."""
        places = keys % self.bits
        return (np.frombuffer(self.table, np.uint8)[places >> 3] >> (places & 7) & 1).astype(bool)
