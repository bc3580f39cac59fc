"""Exact substring deduplication across documents using suffix sorting (Lee et al., 2022)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.arrays import (
    Batches,
    RaggedArray,
    merge_spans,
    sizes_to_offsets,
    sliced,
)
from forumpulse.llm.corpus import attach, select_id_and_text, store
from forumpulse.llm.prefix_doubling import find_duplicate_spans
from forumpulse.llm.shared_regions import find_shared_regions
from forumpulse.operators.joins import lookup
from forumpulse.operators.scans import with_preceding_sum

MIN_BYTES = 50
POSITIONS_PER_TASK = 1 << 20

_RESULT_SCHEMA = """doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, span_starts array<bigint>,
    span_ends array<bigint>, kept binary"""


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    positions_per_task: int = POSITIONS_PER_TASK,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` UTF-8 bytes that also occur in a document with a smaller ``doc_id``.

    Returns, per input row, ``doc_id``, ``n_bytes``, ``n_removed``, the ``n_spans`` maximal removed spans with their
    ``span_starts`` and ``span_ends``, and the ``kept`` bytes, which may begin or end mid-character. Matches are found
    in the original text and never cross document boundaries. Repeats within a document are kept, duplicate rows get
    the same result, and rows with a null id are excluded from matching. Spans are keyed by id, so different texts
    must have different ids.

    Suffix sorting covers only the first of each group of identical documents, and only its candidate regions. Neither
    optimization changes the result. Each task holds about ``positions_per_task`` positions, at roughly 100 bytes each.
    """
    if min(min_bytes, positions_per_task) < 1:
        raise ValueError("min_bytes and positions_per_task must be at least 1")
    texts = select_id_and_text(docs).withColumn("text", F.col("text").cast("binary"))
    eligible = texts.where(f"doc_id IS NOT NULL AND length(text) >= {min_bytes}")

    digests = store(
        eligible.selectExpr(
            "doc_id", "unhex(sha2(text, 256)) AS digest", "length(text) AS size"
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = lookup(
        digests, store(groups.where("first < last").drop("last")), ["digest"]
    ).where("doc_id > first")
    duplicates = store(
        duplicates.selectExpr("doc_id", "0L AS start", "bigint(size) AS end")
    )
    unique_docs = attach(eligible, duplicates.select("doc_id"), how="left_anti")

    regions = store(
        find_shared_regions(
            unique_docs, _total_size(digests), min_bytes, positions_per_task
        ),
        [digests],
    )
    num_blocks = _total_size(regions) // positions_per_task + 1
    spans = find_duplicate_spans(
        _partition_into_blocks(eligible, regions, positions_per_task),
        num_blocks,
        min_bytes,
        positions_per_task,
    )

    spans_by_doc = (
        spans.union(duplicates)
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_set((start, end))) AS spans"))
    )
    spans_by_doc = store(
        spans_by_doc.selectExpr("doc_id", "spans.start", "spans.end"),
        [regions, spans, duplicates],
    )
    return attach(texts, spans_by_doc).mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _total_size(df: DataFrame) -> int:
    return df.agg(F.sum("size")).first()[0] or 0


def _partition_into_blocks(
    texts: DataFrame, regions: DataFrame, block_size: int
) -> DataFrame:
    """Partition region bytes into evenly sized blocks, co-locating similar regions so they share rank requests."""
    with_offsets = with_preceding_sum(
        regions, "place", F.col("size"), [], ["content", "doc_id", "start"]
    )
    regions_by_doc = store(
        with_offsets.groupBy("doc_id").agg(
            F.expr("collect_list((start, size, place)) AS regions")
        )
    )
    slice_sql = "transform(regions, r -> struct(r.start, r.place, substring(text, r.start + 1, r.size) AS text))"
    region_texts = attach(texts, regions_by_doc, how="inner").selectExpr(
        "doc_id", f"inline({slice_sql}) AS (start, place, text)"
    )
    return region_texts.withColumn("block", F.expr(f"int(place div {block_size})"))


def _remove_spans(batches: Batches) -> Batches:
    for batch in sliced(batches):
        text = RaggedArray.of_bytes(batch["text"])
        starts = RaggedArray.of_lists(batch["start"])
        rows = starts.spread(np.arange(len(batch)))
        first_indices, ends = merge_spans(
            rows, starts.values, RaggedArray.of_lists(batch["end"]).values
        )
        rows = rows[first_indices]
        starts, ends = np.minimum(
            [starts.values[first_indices], ends], text.sizes[rows]
        )
        spans = RaggedArray(starts, rows.searchsorted(np.arange(len(batch) + 1)))

        bounds = (np.column_stack([starts, ends]) + text.offsets[rows, None]).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0,
            np.diff(bounds, prepend=0, append=len(text.values)),
        )
        n_removed = spans.reduce(ends - starts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": text.sizes,
                "n_removed": n_removed,
                "n_spans": spans.sizes,
                "span_starts": spans.to_lists(),
                "span_ends": RaggedArray(ends, spans.offsets).to_lists(),
                "kept": RaggedArray(
                    text.values[keep_mask], sizes_to_offsets(text.sizes - n_removed)
                ).to_bytes(),
            }
        )
