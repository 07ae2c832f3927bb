"""A bitmap that tells tasks which keys may be in a table, so that rows which can't match a later join
are dropped before the shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 27  # 16 MB


class KeyFilter:
    """Built from the column `key` (long) of a table. It grows with the number of keys up to 16 MB; beyond
    that it lets more other keys pass, but never holds back one of the table. One in `slots` of the other keys passes;
    filters on different bits of the keys (`skip_bits`) can be combined to let fewer pass."""

    def __init__(self, keys: DataFrame, slots: int = 16, skip_bits: int = 0):
        count = keys.count()
        self.bits = min(MAX_BITS, max(12, (slots * count).bit_length()))
        self.skip_bits = skip_bits
        keys = keys.select(F.shiftright("key", skip_bits).alias("key"))
        slot = F.col("key").bitwiseAND((1 << self.bits) - 1)
        bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
        words = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.words = np.zeros(1 << (self.bits - 6), np.int64)
        self.words[np.asarray(words["word"], np.int64)] = np.asarray(words["bits"], np.int64)

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> self.skip_bits) & ((1 << self.bits) - 1)
        return (self.words[slot >> 6] >> (slot & 63)) & 1 == 1
