"""Minimal perfect hashing of fixed key sets with NumPy.

Keys are pairs of 64-bit hashes. Level by level, every key that is alone at its
place in a bit table keeps that place, and the others move on to the next,
smaller table. The rank of a key's bit among all bits is its slot, so ``n`` keys
fill the slots ``0..n-1``. Keys outside the set get ``-1`` or a foreign slot;
whoever needs certainty compares what the slot holds.
"""

from __future__ import annotations

import numpy as np

#: Places per remaining key on each level; more make lookups shorter and tables larger.
PLACES_PER_KEY = 2


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Pseudo-random places below ``size`` for each (high, low) pair, different on each level."""
    mixed = (keys[:, 0] + np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % 2**64)) ^ (keys[:, 1] * np.uint64(2 * level + 3))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


class PerfectHash:
    """Slots for a set of distinct keys, an ``(n, 2)`` array of ``uint64``."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = []
        below = 0
        for bits in levels:
            self.ranks.append(below + np.cumsum(bits) - 1)
            below += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            size = max(PLACES_PER_KEY * len(keys), 8)
            places = _places(keys, len(levels), size)
            counts = np.bincount(places, minlength=size)
            levels.append(counts == 1)
            keys = keys[counts[places] > 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            places = _places(keys[left], level, len(bits))
            here = bits[places]
            found[left[here]] = self.ranks[level][places[here]]
            left = left[~here]
        return found

    def tables(self) -> list[bytes]:
        """The bit tables, one byte string per level; see :meth:`from_tables`."""
        return [np.uint32(len(bits)).tobytes() + np.packbits(bits).tobytes() for bits in self.levels]

    @classmethod
    def from_tables(cls, tables: list[bytes]) -> PerfectHash:
        return cls(
            [np.unpackbits(np.frombuffer(t, np.uint8, offset=4), count=int(np.frombuffer(t, np.uint32, 1)[0])).astype(bool) for t in tables]
        )
