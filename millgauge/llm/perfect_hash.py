"""A minimal perfect hash function with key verification (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

import numpy as np

from millgauge.llm.batches import sizes_to_offsets
from millgauge.llm.words import mix64

_BITS_PER_KEY = 2
_ONE = np.uint64(1)


class PerfectHash:
    """Maps ``n`` distinct 64-bit keys to the slots 0 to ``n - 1``; ``keys`` stores them in slot order.

    Each level hashes keys into a bit array. Collision-free keys set their bit, and colliding keys move on to the next,
    smaller level. A key's slot is the rank of its bit: the number of set bits before it.
    """

    def __init__(self, keys: np.ndarray):
        keys = pending = np.unique(np.asarray(keys, np.int64))
        self._levels = []
        while len(pending):
            num_bits = 64 * (1 + _BITS_PER_KEY * len(pending) // 64)
            positions = _hash_to_positions(pending, len(self._levels), num_bits)
            has_single_key = np.bincount(positions, minlength=num_bits) == 1
            bits = np.packbits(has_single_key, bitorder="little").view("<u8")
            self._levels.append(
                (
                    bits,
                    len(keys) - len(pending) + sizes_to_offsets(np.bitwise_count(bits)),
                )
            )
            pending = pending[~has_single_key[positions]]
        self.keys = np.empty_like(keys)
        self.keys[self._unverified_slots(keys)] = keys

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 for an unknown key, even if it collides with a known one."""
        slots = self._unverified_slots(keys)
        hits = np.flatnonzero(slots >= 0)
        slots[hits[self.keys[slots[hits]] != keys[hits]]] = -1
        return slots

    def _unverified_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (bits, rank_offsets) in enumerate(self._levels):
            positions = _hash_to_positions(keys[pending], level, 64 * len(bits))
            word = bits[positions >> 6]
            mask = _ONE << (positions & 63).view(np.uint64)
            is_set = (word & mask) > 0
            slots[pending[is_set]] = (
                rank_offsets[positions >> 6] + np.bitwise_count(word & (mask - _ONE))
            )[is_set]
            pending = pending[~is_set]
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (
        mix64(mix64(keys.view(np.uint64)) + np.uint64(level)) % np.uint64(num_bits)
    ).view(np.int64)
