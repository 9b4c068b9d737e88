"""Bit-sliced Bloom filters for testing every n-gram in a corpus against multiple sets."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Filters are broadcast, so their size is capped. The false positive rate rises as they saturate.
MAX_FILTER_BYTES = 64 << 20

# Row `b` holds the bits of byte `b`, least significant first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


class SlicedBloom(NamedTuple):
    """A bit-sliced Bloom filter in which set `s` uses bit `s % 8` of `table[s // 8, slot]`.

    All sets share the same slots, so one lookup tests a key against eight sets at once.
    """

    table: np.ndarray
    probes: int

    @classmethod
    def build(
        cls, members_df: DataFrame, sets: int, slots: int, probes: int
    ) -> "SlicedBloom":
        """Build a filter from rows with a 64-bit hash `key` and a set index `member_of`."""
        num_planes = max(1, math.ceil(sets / 8))
        slots = 1 << min(
            slots.bit_length(), (MAX_FILTER_BYTES // num_planes).bit_length() - 1
        )
        slots = max(slots, 1_024)
        slot_expr = f"((key & 4294967295) + probe * (shiftrightunsigned(key, 32) | 1)) & {slots - 1}"
        bits_df = members_df.withColumn(
            "probe", F.explode(F.lit(list(range(probes))))
        ).selectExpr(
            f"8 * (member_of DIV 8 * {slots} + ({slot_expr})) + member_of % 8 AS bit"
        )
        bits_by_word = bits_df.groupBy(F.expr("bit DIV 64").alias("index"))
        nonzero_words = bits_by_word.agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word")
        ).toArrow()
        table = np.zeros(num_planes * slots // 8, "<i8")
        table[nonzero_words["index"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(table.view(np.uint8).reshape(num_planes, slots), probes)

    def masks(self, keys: np.ndarray) -> np.ndarray:
        """Return bitmasks of the sets that may contain each key, in the same layout as `table`."""
        masks = self.table.take(self._slots(keys, 0), axis=1)
        for probe in range(1, self.probes):
            masks &= self.table.take(self._slots(keys, probe), axis=1)
        return masks

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be present in a single-set filter."""
        candidates = np.flatnonzero(self.table[0, self._slots(keys, 0)])
        for probe in range(1, self.probes):
            candidates = candidates[
                self.table[0, self._slots(keys[candidates], probe)] > 0
            ]
        return candidates

    def false_positive_rates(self) -> np.ndarray:
        """Estimate each set's false positive rate from its fill ratio."""
        bit_counts = [np.bincount(plane, minlength=256) @ BITS for plane in self.table]
        return (np.concatenate(bit_counts) / self.table.shape[1]) ** self.probes

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        probe_hashes = keys + probe * (keys >> 32 | 1) if probe else keys
        return (probe_hashes & self.table.shape[1] - 1).view(np.int64)
