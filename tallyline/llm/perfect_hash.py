"""A minimal perfect hash over 64-bit keys, built and searched with numpy.

Keys that fall alone into a slot of the first bit array keep it; the others go on
to the next, smaller array with another hash. A key's number is the count of set
bits before its own, so n keys take the numbers 0 to n-1.
"""

from __future__ import annotations

import numpy as np

SLOTS_PER_KEY = 2
MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Another well-spread 64-bit hash of the keys for each seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * MIX[0] & (1 << 64) - 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX[1])
        x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX[2])
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        """sizes: slots of each level; bits: the levels' slots as bytes of 0 or 1, end to end."""
        self.sizes, self.bits = sizes, bits
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """keys: distinct 64-bit integers."""
        sizes, levels, left = [], [], keys
        while len(left):
            size = max(8, SLOTS_PER_KEY * len(left))
            slot = (mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(slot, minlength=size) == 1
            sizes.append(size)
            levels.append(alone.astype(np.uint8))
            left = left[~alone[slot]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, np.uint8))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; a key that was not built in gets any number, or -1."""
        found = np.full(len(keys), -1, np.int64)
        open_at = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            slot = self.starts[level] + (mixed(keys[open_at], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[slot] == 1
            found[open_at[hit]] = self.before[slot[hit]]
            open_at = open_at[~hit]
        return found
