"""A keyed permutation of an index range of any size, without a lookup table or a sort.

A Feistel network permutes integers of an even bit width. It is reapplied to out-of-range outputs
until they fall back in range (cycle-walking; Black and Rogaway, 2002).
"""

from collections.abc import Callable
from hashlib import blake2b
from typing import NamedTuple

import numpy as np

from clinlake.llm.arrays import mix64

_ROUNDS = 6


class FeistelPermutation(NamedTuple):
    """A permutation of the integers from 0 to `size - 1`, determined by `seed`."""

    size: int
    seed: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._network(self._keys()))

    def backward(self, slots: np.ndarray) -> np.ndarray:
        """Invert `forward`, returning the indices that map to these slots."""
        return self._walk(slots, self._network(self._keys()[::-1]))

    def _keys(self) -> np.ndarray:
        digest = blake2b(str(self.seed).encode(), digest_size=8 * _ROUNDS).digest()
        return np.frombuffer(digest, "<u8")

    def _network(self, round_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1

        def permute(values: np.ndarray) -> np.ndarray:
            left, right = values >> half_bits, values & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            return right << half_bits | left

        return permute

    def _walk(self, indices: np.ndarray, permute) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
