"""Vectorized 64-bit hashing of byte spans, words and word shingles over batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumpulse.llm.arrays import (
    RaggedArray,
    ragged_arange,
    prefix_mask,
    sizes_to_offsets,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to 64-bit integers. Each seed gives an independent hash function."""
    state = values.view(np.uint64) + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    state ^= state >> 30
    state *= _FIRST_MULTIPLIER
    state ^= state >> 27
    state *= _SECOND_MULTIPLIER
    state ^= state >> 31
    return state


def eight_bytes_from(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the eight-byte window at each offset as one integer, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``data[start:end]`` for each span."""
    windows = eight_bytes_from(data)
    sizes = ends - starts
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.view(np.uint64)

    long_spans = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_spans] - 1) >> 3
    offsets = (ragged_arange(extra_chunks) + 1) << 3
    chunks = windows[np.repeat(starts[long_spans], extra_chunks) + offsets]
    chunks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(sizes[long_spans], extra_chunks) - offsets, 8)
    ]
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(extra_chunks)[:-1],
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, split on ASCII whitespace and with only A-Z lowercased."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        lowercased = RaggedArray.of_bytes(pc.ascii_lower(texts))
        data = np.insert(lowercased.values, lowercased.offsets[1:], ord(" "))
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            starts.searchsorted(lowercased.offsets + np.arange(len(texts) + 1)),
        )

    def hashes(self) -> RaggedArray:
        return RaggedArray(hash_spans(self.data, self.starts, self.ends), self.offsets)


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of ``width`` consecutive words. Shorter texts yield one shingle, or none if without words."""
    sizes = words.sizes
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    rolling_hashes = padded.copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes[:-shift] += padded[shift:]

    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return RaggedArray(
        mix64(rolling_hashes[prefix_mask(counts, sizes + width - 1)]),
        sizes_to_offsets(counts),
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order."""
    return shingles(Words.of(texts).hashes(), width).distinct()
