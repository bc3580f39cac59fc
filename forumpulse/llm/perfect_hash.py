"""A minimal perfect hash function that maps n distinct keys to slots 0 to n - 1 using under four bits per key.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Each level is a bit
array. A key that hashes to a bit without a collision sets that bit; colliding keys move on to the next level. A key's
slot is the rank of its bit, i.e. the number of set bits before it. Each level places about 60% of the remaining keys,
so a lookup takes fewer than two probes on average.
"""

from __future__ import annotations

import numpy as np

from forumpulse.llm.arrays import sizes_to_offsets, run_start_mask
from forumpulse.llm.hashing import mix64

_BITS_PER_KEY = 2
_WORD_BITS = 64


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix64(mix64(keys), level) % np.uint64(num_bits)).view(np.int64)


class PerfectHash:
    """A minimal perfect hash stored as 64-bit ``words``, with the word count of each level in ``level_words``."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray):
        self._level_words = level_words
        self._words = words
        self._set_before = sizes_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for distinct 64-bit keys. The result is independent of key order."""
        if not run_start_mask(np.sort(keys)).all():
            raise ValueError("the keys of a perfect hash function must be distinct")
        levels = []
        while len(keys):
            num_bits = -(-len(keys) * _BITS_PER_KEY // _WORD_BITS) * _WORD_BITS
            positions = _bit_positions(keys, len(levels), num_bits)
            has_one_key = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(has_one_key, bitorder="little").view("<u8"))
            keys = keys[~has_one_key[positions]]
        return cls(
            np.array([len(level) for level in levels], "<i8"),
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        values = np.frombuffer(data, "<i8")
        return cls(values[1 : 1 + values[0]], values[1 + values[0] :].view("<u8"))

    def to_bytes(self) -> bytes:
        """Serialize the level count, per-level word counts and bit arrays as little-endian 64-bit integers."""
        return (
            len(self._level_words).to_bytes(8, "little")
            + self._level_words.tobytes()
            + self._words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. A key outside the original key set returns -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, word_offset in enumerate(sizes_to_offsets(self._level_words)[:-1]):
            if not len(pending):
                break
            word, bit = np.divmod(
                _bit_positions(
                    keys[pending], level, self._level_words[level] * _WORD_BITS
                ),
                _WORD_BITS,
            )
            word += word_offset
            mask = np.uint64(1) << bit.view(np.uint64)
            is_set = self._words[word] & mask != 0
            rank = self._set_before[word] + np.bitwise_count(
                self._words[word] & (mask - 1)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
        return slots
