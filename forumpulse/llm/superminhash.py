"""SuperMinHash signatures (Ertl, 2017) and their LSH band keys.

Standard MinHash draws a set's signature values independently. Here each element assigns ranks 0 to m - 1 to the m
signature slots using its own permutation, giving each slot the candidate value ``rank + fraction``. An element that is
the minimum in one slot is then less likely to be so in another, which reduces variance by up to half for small sets.
"""

from __future__ import annotations

import numpy as np

from forumpulse.llm.arrays import RaggedArray
from forumpulse.llm.hashing import GOLDEN_GAMMA, mix64

_FRACTION_BITS = 48
_UNSET = np.iinfo(np.uint64).max


def signatures(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` values per set. A slot's match probability is the two sets' Jaccard index.

    The Fisher-Yates shuffles are vectorized across elements, one rank per iteration. A set stops early once all its
    slots are filled, because higher ranks cannot lower any value. Large sets stop after the first rank.
    """
    result = np.full((len(sets), size), _UNSET, np.uint64)
    elements = sets.values
    set_ids = sets.spread(np.arange(len(sets)))
    permutations = row_offsets = None
    for rank in range(size):
        hashes = mix64(elements, rank)
        swap_indices = rank + ((hashes >> 32) * np.uint64(size - rank) >> 32).view(
            np.int64
        )
        slots = (
            swap_indices
            if permutations is None
            else permutations[row_offsets + swap_indices]
        )
        candidates = hashes & np.uint64((1 << _FRACTION_BITS) - 1) | np.uint64(
            rank << _FRACTION_BITS
        )
        np.minimum.at(result.ravel(), set_ids * size + slots, candidates)

        active = np.flatnonzero((result.max(axis=1) == _UNSET)[set_ids])
        if not len(active):
            break
        elements = elements[active]
        set_ids = set_ids[active]
        swap_indices = swap_indices[active]
        if permutations is None:
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
            )
            row_offsets = np.arange(len(elements)) * size
        else:
            row_offsets = row_offsets[active]
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
    return result


def band_keys(signature_matrix: np.ndarray, num_bands: int) -> RaggedArray:
    """Hash each LSH band of each signature. Hashes are seeded by band index, so different bands get different keys."""
    num_signatures, size = signature_matrix.shape
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), num_signatures)
    for values in signature_matrix.reshape(
        num_signatures * num_bands, size // num_bands
    ).T:
        keys = mix64(keys * GOLDEN_GAMMA + values)
    return RaggedArray(keys, np.arange(num_signatures + 1) * num_bands)
