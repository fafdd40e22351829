"""A bounded filter of keys that is shipped with the tasks, to leave rows without a partner where they lie.

The filter is a bitmap over 64-bit hashes. It says "no" only for keys that are
not in the set; rows it lets through still need the exact join behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
FEWEST_SLOTS, MOST_SLOTS = 1 << 10, 1 << 20  # 64-bit slots: 8 kB to 8 MB


class KeyFilter:
    """Bitmap of the hashes in column ``key`` of ``keys``, whose number of rows is ``n_keys``."""

    def __init__(self, keys: DataFrame, key: str, n_keys: int):
        wanted = min(MOST_SLOTS, max(FEWEST_SLOTS, n_keys * BITS_PER_KEY // 64))
        self.slots = 1 << (wanted - 1).bit_length()
        used = keys.select(self._slot(F.col(key)).alias("slot"), self._bit(F.col(key)).alias("bits"))
        unused = keys.sparkSession.range(self.slots).select(F.col("id").alias("slot"), F.lit(0).cast("long").alias("bits"))
        slots = used.unionByName(unused).groupBy("slot").agg(F.bit_or("bits").alias("bits"))
        self.bitmap = slots.agg(F.array_sort(F.collect_list(F.struct("slot", "bits"))).alias("all")).select("all.bits").scalar()

    def _slot(self, key: Column) -> Column:
        return F.shiftright(key.bitwiseAND(self.slots * 64 - 1), 6)

    def _bit(self, key: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int"))

    def may_hold(self, key: Column) -> Column:
        """False only where ``key`` is certainly not among the keys."""
        return F.get(self.bitmap, self._slot(key).cast("int")).bitwiseAND(self._bit(key)) != 0
