"""Prefilter a corpus to the candidate regions that may share a substring of a given length with another document.

Most of a corpus is unique, so sorting all its suffixes would be wasteful. Winnowing fingerprints each string of that
length with a k-gram selected by content alone. If no other document has the fingerprint, none contains the string.
The regions therefore cover every occurrence of every shared string, along with some false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forumpulse.llm.arrays import (
    Batches,
    RaggedArray,
    ragged_arange,
    merge_spans,
    sliced,
    run_start_mask,
)
from forumpulse.llm.corpus import group_by_partition_id
from forumpulse.llm.hashing import GOLDEN_GAMMA, eight_bytes_from, hash_spans, mix64

_SLICE_BYTES = 4 << 20
_CHUNK_BYTES = 128 << 10
_MAX_REGION_BYTES = 64 << 10
_FINGERPRINTS_SCHEMA = (
    "bucket int, hashes array<int>, doc_ids array<bigint>, starts array<int>"
)
_FIELDS = ("hashes", "doc_ids", "starts")
_REGIONS_SCHEMA = "doc_id bigint, start bigint, size bigint, content bigint"


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints each ``length``-byte string with the minimum-hash k-gram of its ``window`` k-grams (k = ``gram``)."""

    length: int

    @property
    def gram(self) -> int:
        return -(-self.length * 2 // 3)

    @property
    def window(self) -> int:
        return self.length - self.gram + 1

    def of(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the selected k-grams, including all ties for a window's minimum."""
        starts = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for chunk_start in range(0, len(data) - self.length + 1, _CHUNK_BYTES):
            chunk = data[chunk_start : chunk_start + _CHUNK_BYTES + self.length - 1]
            prefixes = eight_bytes_from(chunk)[: len(chunk) - self.gram + 1] << 8 * max(
                8 - self.gram, 0
            )
            prefix_hashes = (prefixes * GOLDEN_GAMMA >> 32).astype(np.uint32)
            window_minima = np.pad(
                self._sliding(np.minimum, prefix_hashes), self.window - 1
            )
            selected = np.flatnonzero(
                prefix_hashes == self._sliding(np.maximum, window_minima)
            )
            starts.append(chunk_start + selected)
            hashes.append(hash_spans(chunk, selected, selected + self.gram))
        return np.concatenate(starts), np.concatenate(hashes)

    def _sliding(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        width = 1
        while (step := min(width, self.window - width)) > 0:
            values = reducer(values[:-step], values[step:])
            width = width + step
        return values


def find_shared_regions(
    texts: DataFrame, total_bytes: int, length: int, entries_per_task: int
) -> DataFrame:
    """Return each region's ``doc_id``, ``start``, ``size`` and a ``content`` hash that similar regions often share."""
    selection = Winnowing(length)
    buckets = 2 * total_bytes // (selection.window + 1) // entries_per_task + 1
    # An entry's bucket depends on its batch, so sort to keep batches deterministic across task retries.
    fingerprints = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(_partition_fingerprints, selection, buckets), _FINGERPRINTS_SCHEMA
    )
    hits = group_by_partition_id(fingerprints, "bucket", buckets).applyInArrow(
        lambda rows: _match_fingerprints(buckets, rows), _FINGERPRINTS_SCHEMA
    )
    return group_by_partition_id(hits, "bucket", buckets).applyInArrow(
        lambda rows: _expand_hits_to_regions(selection, rows), _REGIONS_SCHEMA
    )


def _pack_buckets(
    buckets: np.ndarray, entry_indices: np.ndarray, fields: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Group entries into one row per bucket, with a list column for each of :data:`_FIELDS`."""
    sorted_keys = np.sort(buckets.view(np.int64) << 32 | entry_indices)
    buckets, entry_indices = sorted_keys >> 32, sorted_keys & 0xFFFFFFFF
    offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(sorted_keys))
    columns = [
        RaggedArray(values[entry_indices], offsets).to_lists() for values in fields
    ]
    return pa.record_batch(
        [buckets[offsets[:-1]].astype(np.int32), *columns], ["bucket", *_FIELDS]
    )


def _unpack_bucket(bucket: pa.Table) -> list[np.ndarray]:
    return [RaggedArray.of_lists(bucket[name]).values for name in _FIELDS]


def _find_shared_hashes(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of entries whose hash occurs in multiple documents, and one representative index per such hash."""
    order = np.argsort(hashes)
    groups = RaggedArray(
        doc_ids[order],
        np.append(np.flatnonzero(run_start_mask(hashes[order])), len(order)),
    )
    has_multiple_docs = groups.reduce(groups.values, np.minimum) < groups.reduce(
        groups.values, np.maximum
    )
    is_shared = np.zeros(len(hashes), bool)
    is_shared[order[groups.spread(has_multiple_docs)]] = True
    return is_shared, order[groups.offsets[:-1][has_multiple_docs]]


def _partition_fingerprints(
    selection: Winnowing, buckets: int, batches: Batches
) -> Batches:
    """Compute fingerprints and hash-partition them into buckets, salting hot keys to avoid skew.

    A fingerprint found in multiple documents of a batch is detected as shared in any bucket, so its entries get a
    per-batch salt. One representative also goes to the unsalted bucket to match entries from other batches.
    """
    for batch in sliced(batches, limit=_SLICE_BYTES):
        data = RaggedArray.of_bytes(batch["text"])
        starts, hashes = selection.of(data.values)
        rows = data.row_of(starts)
        in_bounds = starts + selection.gram <= data.offsets[rows + 1]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds]
        rows = rows[in_bounds]
        doc_ids = batch["doc_id"].to_numpy()[rows]

        is_shared, representatives = _find_shared_hashes(hashes, doc_ids)
        keys = hashes >> 32
        bucket_ids = np.append(
            keys + is_shared * (mix64(doc_ids[:1]) >> 32), keys[representatives]
        ) % np.uint64(buckets)
        fields = [
            hashes.astype(np.int32),
            doc_ids,
            (starts - data.offsets[rows]).astype(np.int32),
        ]
        yield _pack_buckets(
            bucket_ids, np.append(np.arange(len(hashes)), representatives), fields
        )


def _match_fingerprints(buckets: int, fingerprints: pa.Table) -> pa.Table:
    """Keep the fingerprints shared across documents and re-bucket them by ``doc_id``."""
    hashes, doc_ids, _ = fields = _unpack_bucket(fingerprints)
    shared_indices = np.flatnonzero(_find_shared_hashes(hashes, doc_ids)[0])
    return pa.table(
        _pack_buckets(
            mix64(doc_ids[shared_indices]) % np.uint64(buckets), shared_indices, fields
        )
    )


def _expand_hits_to_regions(selection: Winnowing, hits: pa.Table) -> pa.Table:
    """Merge the windows around each hit into regions. Long regions are split with overlap so no match is lost."""
    hashes, doc_ids, positions = _unpack_bucket(hits)
    order = np.lexsort([positions, doc_ids])
    hashes, doc_ids, positions = (
        values[order].astype(np.int64) for values in (hashes, doc_ids, positions)
    )
    starts = np.maximum(positions - selection.window + 1, 0)
    first_indices, ends = merge_spans(
        np.cumsum(run_start_mask(doc_ids)), starts, positions + selection.length
    )
    min_hashes = np.minimum.reduceat(hashes, first_indices)

    chunk_counts = (
        ends - starts[first_indices] - selection.length
    ) // _MAX_REGION_BYTES + 1
    region_ids = np.repeat(np.arange(len(first_indices)), chunk_counts)
    chunk_indices = ragged_arange(chunk_counts)
    start = starts[first_indices][region_ids] + chunk_indices * _MAX_REGION_BYTES
    size = np.minimum(
        ends[region_ids] - start, _MAX_REGION_BYTES + selection.length - 1
    )
    content_hash = min_hashes[region_ids] + chunk_indices
    return pa.table(
        {
            "doc_id": doc_ids[first_indices][region_ids],
            "start": start,
            "size": size,
            "content": content_hash,
        }
    )
