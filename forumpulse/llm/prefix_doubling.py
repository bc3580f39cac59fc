"""Sort text suffixes up to a fixed depth using distributed prefix doubling (Manber and Myers, 1993).

Each step pairs a position's rank with the rank at a later offset, range-partitions and sorts the pairs, and reranks
them. This doubles the sorted prefix length, up to the depth: 7, 14, 28 and then 50 bytes. A position is dropped once
its prefix is unique. Iteration stops at the target depth or when no positions remain.

Positions are shuffled as packed arrays, because one Spark row per position would take several times the space. Every
step is deterministic and reads from a materialized table, so any task can be retried safely.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forumpulse.llm.corpus import group_by_partition_id, store
from forumpulse.llm.rank_blocks import (
    BLOCKS_SCHEMA,
    PAIR_DTYPE,
    REPLIES_SCHEMA,
    REQUESTS_SCHEMA,
    SPANS_SCHEMA,
    DoublingStep,
)
from forumpulse.operators.scans import with_row_index
from forumpulse.scratch import short_lived
from forumpulse.session import overridden

_SAMPLES_PER_BUCKET = 64
# Each bucket reserves ranks for this multiple of its expected size; the sample size above keeps it well below that.
_RANK_HEADROOM = 8
# Limit rows per file: each block is a multi-megabyte row, and Parquet readers and writers buffer many rows at once.
_BLOCK_FILE_SETTINGS = {"spark.sql.files.maxRecordsPerFile": "4"}


def find_duplicate_spans(
    regions: DataFrame, num_blocks: int, length: int, pairs_per_task: int
) -> DataFrame:
    """Find the spans covered by ``length``-byte substrings that also occur in a document with a lower ``doc_id``.

    Each row of ``regions`` holds the UTF-8 ``text`` of a ``doc_id`` from offset ``start``, its ``block`` number and its
    ``place`` within that block. Matches never cross region boundaries. The result is materialized and has the columns
    ``doc_id``, ``start`` and ``end``.
    """
    spark = regions.sparkSession
    step = DoublingStep.first(
        length, sample_gap=-(-pairs_per_task // _SAMPLES_PER_BUCKET)
    )
    initial = group_by_partition_id(regions, "block", num_blocks).applyInArrow(
        lambda rows: step.first_block(rows), BLOCKS_SCHEMA
    )
    with overridden(spark, _BLOCK_FILE_SETTINGS):
        state = store(initial)

    while (bounds := _bucket_bounds(state)) is not None:
        if step.is_last:
            return store(
                _exchange(
                    state,
                    num_blocks,
                    step,
                    bounds,
                    step.find_first_documents,
                    step.later_spans,
                ),
                [state],
            )
        ranks_per_bucket = _RANK_HEADROOM * _SAMPLES_PER_BUCKET * step.sample_gap
        next_step = step.following(largest_rank=(len(bounds) + 1) * ranks_per_bucket)
        rank_bucket = partial(step.rank, next_step, ranks_per_bucket)
        update_ranks = partial(step.reranked, next_step)
        with overridden(spark, _BLOCK_FILE_SETTINGS):
            state, step = (
                store(
                    _exchange(
                        state, num_blocks, step, bounds, rank_bucket, update_ranks
                    ),
                    [state],
                ),
                next_step,
            )
    return store(spark.createDataFrame([], SPANS_SCHEMA), [state])


def _bucket_bounds(state: DataFrame) -> np.ndarray | None:
    """Return the lower-bound rank pair of each bucket after the first, or None if no positions remain."""
    with short_lived():
        sample = with_row_index(
            state.selectExpr("inline(sample)"), "place", PAIR_DTYPE.names
        )
        bucket_starts = sample.where(f"place % {_SAMPLES_PER_BUCKET} = 0").toArrow()
    pairs = np.unique(
        np.rec.fromarrays(
            [bucket_starts[name].to_numpy() for name in PAIR_DTYPE.names], PAIR_DTYPE
        )
    )
    return pairs[1:] if len(pairs) else None


def _exchange(
    state: DataFrame,
    num_blocks: int,
    step: DoublingStep,
    bounds: np.ndarray,
    process_bucket: Callable[[pa.Table], pa.Table],
    apply_replies: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Shuffle rank pairs into buckets, run ``process_bucket`` per bucket, then run ``apply_replies`` per block."""
    requests = state.drop("sample").mapInArrow(
        partial(step.requests, bounds), REQUESTS_SCHEMA
    )
    replies = group_by_partition_id(requests, "bucket", len(bounds) + 1).applyInArrow(
        lambda rows: process_bucket(rows), REPLIES_SCHEMA
    )
    cogrouped = group_by_partition_id(
        state.drop("sample"), "block", num_blocks
    ).cogroup(group_by_partition_id(replies, "block", num_blocks))
    return cogrouped.applyInArrow(
        lambda block, rows: apply_replies(block, rows),
        SPANS_SCHEMA if step.is_last else BLOCKS_SCHEMA,
    )
