"""A size-partitioned MinHash index for finding the small sets contained in a large set.

Based on Zhu et al., "LSH Ensemble: internet-scale domain search" (2016). MinHash estimates Jaccard similarity, which
is low between a short item and a long document that contains it. Sets are therefore partitioned by size. For each pair
of partitions, the containment threshold implies a minimum similarity, which determines the number of signature bins.

Signatures are one-permutation MinHashes with 2^level bins, and each bin is an LSH band. A bin's minimum remains a
minimum when the bin is halved, so the lowest level at which each hash is a minimum encodes signatures of every size.
"""

from __future__ import annotations

import numpy as np

from forumpulse.llm.arrays import RaggedArray, run_start_mask

_HASH_BITS = 64
_PARTITIONS = 32
_FILTER_BITS = 24


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def size_partition(sizes: np.ndarray) -> np.ndarray:
    """Map set sizes to partitions, where partition ``p`` covers ``2 ** (p - 1) <= size < 2 ** p``."""
    return _bit_length(sizes)


def signature_levels(percent: int, miss_rate: float) -> np.ndarray:
    """Return the lowest level that satisfies ``miss_rate`` for each (document partition, item partition) pair.

    The bin minima are a sample without replacement from the union of the two sets. A false negative occurs only if
    that sample contains none of the shared shingles.
    """
    upper_bounds = 2.0 ** np.arange(_PARTITIONS)
    min_overlap = np.ceil(upper_bounds / 2 * percent / 100)
    max_union = upper_bounds[:, None] + upper_bounds * (1 - percent / 100)
    load_factor = max_union[..., None] / 2.0 ** np.arange(_HASH_BITS + 1)
    unsampled_prob = 1 + np.expm1(-load_factor) / load_factor
    meets_miss_rate = unsampled_prob ** min_overlap[:, None] <= miss_rate
    meets_miss_rate[..., -1] = True
    return meets_miss_rate.argmax(axis=-1)


def minimum_from(
    sets: RaggedArray, indices: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the lowest level at which each hash at ``indices`` is the minimum of its bin. Sets must be sorted."""
    common_prefix_bits = _HASH_BITS - _bit_length(
        sets.values[indices] ^ sets.values[indices - 1]
    )
    return np.where(indices == sets.offsets[rows], 0, common_prefix_bits + 1)


class ContainmentIndex:
    """An inverted index of items (sorted hash sets). A match needs at least ``percent`` percent of an item's hashes."""

    def __init__(self, items: RaggedArray, percent: int, miss_rate: float):
        self.items = items
        self._percent = percent
        self._levels = signature_levels(percent, miss_rate)
        self._partitions = size_partition(items.sizes)

        order = np.argsort(items.values)
        rows = items.row_of(order)
        hashes = items.values[order]
        run_starts = np.flatnonzero(run_start_mask(hashes))
        self._hashes = hashes[run_starts]
        self._postings = RaggedArray(
            rows.astype(np.int32), np.append(run_starts, len(hashes))
        )
        self._posting_levels = minimum_from(items, order, rows).astype(np.int8)
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[self._hashes >> _HASH_BITS - _FILTER_BITS] = True

    def candidates(self, docs: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (document row, item row) pairs whose signatures match in at least one bin."""
        indices = np.flatnonzero(
            self._may_hold[(docs.values >> _HASH_BITS - _FILTER_BITS).view(np.int64)]
        )
        entries = np.minimum(
            self._hashes.searchsorted(docs.values[indices]), len(self._hashes) - 1
        )
        is_indexed = self._hashes[entries] == docs.values[indices]
        postings = self._postings.places_of(entries[is_indexed])

        indices = postings.spread(indices[is_indexed])
        doc_rows = docs.row_of(indices)
        item_rows = self._postings.values[postings.values]
        min_levels = np.maximum(
            minimum_from(docs, indices, doc_rows), self._posting_levels[postings.values]
        )
        in_both = (
            min_levels
            <= self._levels[
                size_partition(docs.sizes)[doc_rows], self._partitions[item_rows]
            ]
        )
        pair_keys = np.sort(doc_rows[in_both] * len(self.items) + item_rows[in_both])
        return np.divmod(pair_keys[run_start_mask(pair_keys)], max(len(self.items), 1))

    def search(self, docs: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify candidates against the full sets and return each match's document row, item row and overlap size."""
        doc_rows, item_rows = self.candidates(docs)
        overlap = np.zeros(len(doc_rows), np.int64)
        for pairs in np.split(
            np.arange(len(doc_rows)), np.flatnonzero(run_start_mask(doc_rows))
        )[1:]:
            doc = docs[doc_rows[pairs[0]]]
            indices = self.items.places_of(item_rows[pairs])
            item_hashes = self.items.values[indices.values]
            overlap[pairs] = indices.reduce(
                doc.take(doc.searchsorted(item_hashes), mode="clip") == item_hashes
            )
        item_sizes = self.items.offsets[item_rows + 1] - self.items.offsets[item_rows]
        is_contained = 100 * overlap >= self._percent * item_sizes
        return doc_rows[is_contained], item_rows[is_contained], overlap[is_contained]
