"""Per-task logic for one prefix doubling step; :mod:`forumpulse.llm.prefix_doubling` handles the shuffles.

A *block* is a row holding the ranks of all positions in a set of text regions. Rank 0 marks an inactive position,
whose prefix is unique or extends past its region. A *bucket* is a range partition of the sorted rank pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forumpulse.llm.arrays import (
    Batches,
    RaggedArray,
    prefix_mask,
    merge_spans,
    sizes_to_offsets,
    run_start_mask,
)
from forumpulse.llm.hashing import eight_bytes_from

PAIR_DTYPE = np.dtype([("left", "i8"), ("right", "i8")])
BLOCKS_SCHEMA = """block int, doc_ids array<bigint>, starts array<bigint>, sizes array<bigint>, ranks binary,
    sample array<struct<left: bigint, right: bigint>>"""
REQUESTS_SCHEMA = "bucket int, block int, lefts binary, rights binary, notes binary"
REPLIES_SCHEMA = "block int, bucket int, answers binary"
SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint"

# Prefixes of up to this many bytes are read as integers and used directly as initial ranks.
_INITIAL_RANK_BYTES = 7


def _pack(values: np.ndarray, width: int, offsets: np.ndarray) -> pa.Array:
    """Pack the low ``width`` bytes of each value into binary rows split at ``offsets``."""
    low_bytes = np.ndarray(len(values), f"V{width}", values.astype("<i8"), strides=(8,))
    return RaggedArray(low_bytes, offsets).to_bytes()


def _unpack(column: pa.ChunkedArray, width: int) -> np.ndarray:
    data = RaggedArray.of_bytes(column.combine_chunks()).values
    return (eight_bytes_from(data)[:-1:width] & np.uint64((1 << 8 * width) - 1)).view(
        np.int64
    )


def sort_pairs(left_ranks: np.ndarray, right_ranks: np.ndarray) -> RaggedArray:
    """Return the pairs' indices, grouped into one row per distinct pair in ascending pair order.

    This radix sort packs each digit and its index into one integer, because NumPy's sort is much faster than argsort.
    """
    order = indices = np.arange(len(left_ranks))
    index_bits = len(indices).bit_length()
    for values in (right_ranks, left_ranks):
        for shift in range(0, int(values.max(initial=0)).bit_length(), 64 - index_bits):
            keys = values[order] >> shift << index_bits | indices
            keys.view(np.uint64).sort()
            order = order[keys & (1 << index_bits) - 1]
    is_first = run_start_mask(left_ranks[order]) | run_start_mask(right_ranks[order])
    return RaggedArray(order, np.append(np.flatnonzero(is_first), len(order)))


def _scatter_group_values(groups: RaggedArray, group_values: np.ndarray) -> np.ndarray:
    values = np.empty(len(groups.values), np.int64)
    values[groups.values] = groups.spread(group_values)
    return values


def _unpack_regions(block: pa.Table) -> list[np.ndarray]:
    return [
        RaggedArray.of_lists(block[name]).values
        for name in ("doc_ids", "starts", "sizes")
    ]


@dataclass(frozen=True)
class DoublingStep:
    """One prefix doubling step, which pairs the ``width``-byte ranks of ``depth``-byte prefixes to rank longer ones.

    ``length`` is the target prefix length in bytes. One in ``sample_gap`` pairs is sampled to choose bucket bounds.
    """

    length: int
    depth: int
    width: int
    sample_gap: int
    reads_text: bool = False

    @classmethod
    def first(cls, length: int, sample_gap: int) -> DoublingStep:
        depth = min(_INITIAL_RANK_BYTES, -(-length // 2))
        return cls(length, depth, depth, sample_gap, reads_text=True)

    @property
    def offset(self) -> int:
        return min(self.depth, self.length - self.depth)

    @property
    def is_last(self) -> bool:
        return self.depth + self.offset == self.length

    def following(self, largest_rank: int) -> DoublingStep:
        return DoublingStep(
            self.length,
            self.depth + self.offset,
            -(-largest_rank.bit_length() // 8),
            self.sample_gap,
        )

    def first_block(self, regions: pa.Table) -> pa.Table:
        """Build the initial block from rows of ``block``, ``doc_id``, ``start`` and ``text``, ordered by ``place``."""
        regions = regions.sort_by("place")
        text = RaggedArray.of_bytes(regions["text"].combine_chunks())
        columns = {
            "doc_ids": regions["doc_id"].to_numpy(),
            "starts": regions["start"].to_numpy(),
            "sizes": text.sizes,
        }
        block = pa.table(
            {
                "block": regions["block"][:1],
                **{name: [values] for name, values in columns.items()},
            }
        )
        return self._with_ranks(block, pa.array([text.values.tobytes()]))

    def requests(self, bounds: np.ndarray, blocks: Batches) -> Batches:
        """Yield each block's rank pairs, deduplicated within the block and range-partitioned by the bucket bounds."""
        for batch in blocks:
            for row in range(len(batch)):
                yield self._requests_of(pa.table(batch[row : row + 1]), bounds)

    def rank(
        self, next_step: DoublingStep, ranks_per_bucket: int, requests: pa.Table
    ) -> pa.Table:
        """Sort a bucket and return each pair's new rank, or 0 if the pair occurs only once in the corpus."""
        groups = self._sorted(requests)
        is_repeated = (
            groups.reduce(1 + _unpack(requests["notes"], 1)[groups.values]) > 1
        )
        if np.count_nonzero(is_repeated) > ranks_per_bucket:
            raise OverflowError(
                f"a bucket needs more than its {ranks_per_bucket} ranks"
            )
        ranks = (
            requests["bucket"][0].as_py() * ranks_per_bucket + np.cumsum(is_repeated)
        ) * is_repeated
        return self._replies(
            requests, _scatter_group_values(groups, ranks), next_step.width
        )

    def reranked(
        self, next_step: DoublingStep, block: pa.Table, replies: pa.Table
    ) -> pa.Table:
        """Return the block with its ranks replaced by those in the buckets' replies."""
        positions, new_ranks = self._answers(block, replies, next_step.width)
        ranks = np.zeros(_unpack_regions(block)[2].sum(), np.int64)
        ranks[positions] = new_ranks
        packed = _pack(ranks, next_step.width, np.array([0, len(ranks)]))
        return next_step._with_ranks(block.drop_columns("ranks"), packed)

    def find_first_documents(self, requests: pa.Table) -> pa.Table:
        """Sort a bucket in the final step and return the minimum ``doc_id`` for each pair."""
        groups = self._sorted(requests)
        min_doc_ids = groups.reduce(
            _unpack(requests["notes"], 8)[groups.values], np.minimum
        )
        return self._replies(requests, _scatter_group_values(groups, min_doc_ids), 8)

    def later_spans(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Return the spans of the block covered by substrings that also occur in an earlier document."""
        doc_ids, region_starts, sizes = _unpack_regions(block)
        positions, min_doc_ids = self._answers(block, replies, 8)
        region_ids = np.repeat(np.arange(len(sizes)), sizes)[positions]
        is_duplicate = min_doc_ids < doc_ids[region_ids]
        region_ids = region_ids[is_duplicate]
        starts = (
            positions[is_duplicate]
            + (region_starts - sizes_to_offsets(sizes)[:-1])[region_ids]
        )
        first_indices, ends = merge_spans(region_ids, starts, starts + self.length)
        return pa.table(
            {
                "doc_id": doc_ids[region_ids[first_indices]],
                "start": starts[first_indices],
                "end": ends,
            }
        )

    def _ranks(self, block: pa.Table) -> np.ndarray:
        if not self.reads_text:
            return _unpack(block["ranks"], self.width)
        # Add 1 to reserve rank 0. This cannot overflow the width, because UTF-8 never contains byte 255.
        text = RaggedArray.of_bytes(block["ranks"].combine_chunks()).values
        return (eight_bytes_from(text, ">u8")[:-1] >> 64 - 8 * self.depth).astype(
            np.int64
        ) + 1

    def _pairs(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions that remain active, their ranks, and the ranks :attr:`offset` positions ahead."""
        ranks = self._ranks(block)
        sizes = _unpack_regions(block)[2]
        in_bounds = prefix_mask(
            np.maximum(sizes - self.depth - self.offset + 1, 0), sizes
        )
        is_active = ranks > 0
        positions = np.flatnonzero(
            in_bounds & is_active & np.roll(is_active, -self.offset)
        )
        return positions, ranks[positions], ranks[positions + self.offset]

    def _with_ranks(self, block: pa.Table, ranks: pa.Array) -> pa.Table:
        block = block.append_column("ranks", ranks)
        _, left_ranks, right_ranks = self._pairs(block)
        rng = np.random.default_rng(block["block"][0].as_py())
        sample_indices = rng.choice(
            len(left_ranks), -(-len(left_ranks) // self.sample_gap), replace=False
        )
        sample = pa.StructArray.from_arrays(
            [left_ranks[sample_indices], right_ranks[sample_indices]], PAIR_DTYPE.names
        )
        return block.append_column(
            "sample", pa.ListArray.from_arrays([0, len(sample_indices)], sample)
        )

    def _requests_of(self, block: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        """Build a block's requests. ``notes`` flags its repeated pairs or, in the last step, holds their min doc id."""
        positions, left_ranks, right_ranks = self._pairs(block)
        groups = sort_pairs(left_ranks, right_ranks)
        first_indices = groups.values[groups.offsets[:-1]]
        pairs = np.rec.fromarrays(
            [left_ranks[first_indices], right_ranks[first_indices]], PAIR_DTYPE
        )
        offsets = np.concatenate([[0], pairs.searchsorted(bounds), [len(pairs)]])
        buckets = np.flatnonzero(np.diff(offsets))
        offsets = np.append(offsets[buckets], len(pairs))

        if self.is_last:
            doc_ids, _, sizes = _unpack_regions(block)
            metadata = _pack(
                groups.reduce(
                    np.repeat(doc_ids, sizes)[positions[groups.values]], np.minimum
                ),
                8,
                offsets,
            )
        else:
            metadata = _pack(groups.sizes > 1, 1, offsets)
        return pa.record_batch(
            {
                "bucket": buckets.astype(np.int32),
                "block": pa.repeat(block["block"][0], len(buckets)),
                "lefts": _pack(pairs["left"], self.width, offsets),
                "rights": _pack(pairs["right"], self.width, offsets),
                "notes": metadata,
            }
        )

    def _sorted(self, requests: pa.Table) -> RaggedArray:
        return sort_pairs(
            _unpack(requests["lefts"], self.width),
            _unpack(requests["rights"], self.width),
        )

    def _replies(self, requests: pa.Table, values: np.ndarray, width: int) -> pa.Table:
        offsets = (
            RaggedArray.of_bytes(requests["lefts"].combine_chunks()).offsets
            // self.width
        )
        return requests.select(["block", "bucket"]).append_column(
            "answers", _pack(values, width, offsets)
        )

    def _answers(
        self, block: pa.Table, replies: pa.Table, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map replies back to positions. Requests omit positions, so re-sort the pairs to recover the request order."""
        positions, left_ranks, right_ranks = self._pairs(block)
        return positions, _scatter_group_values(
            sort_pairs(left_ranks, right_ranks),
            _unpack(replies.sort_by("bucket")["answers"], width),
        )
