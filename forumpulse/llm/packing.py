"""Pack tokenized documents into fixed-length training sequences while limiting padding and document splits."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.arrays import (
    Batches,
    RaggedArray,
    ragged_arange,
    replace_column,
    sliced,
)
from forumpulse.llm.corpus import attach, select_id_and_text, store
from forumpulse.llm.packing_plan import PackingOptions, PackingPlan, plan_packing
from forumpulse.llm.tokens import BroadcastTokenizer
from forumpulse.operators.scans import with_row_index

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_ID_BYTES = 4


def pack(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    options: PackingOptions = PackingOptions(),
) -> DataFrame:
    """Return one row per document piece, with its assigned ``sequence_id`` and ``offset``.

    A piece covers ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``. ``ids`` holds the token
    ids as little-endian unsigned 32-bit integers. Every token belongs to exactly one piece, and sequences are numbered
    and filled contiguously.

    Documents are split into chunks of at most one window, and packing is planned from the histogram of chunk lengths.
    Each chunk is placed by its position in a range-partitioned sort, so a very common length does not cause skew.
    All rows are packed, including duplicates and rows with a null id. An empty text yields one piece containing only
    the end-of-text token.
    """

    def encode(batches: Batches) -> Batches:
        for batch, ids in tokenizer.encode(batches):
            yield replace_column(batch, "text", tokens=ids.sizes, ids=ids.to_bytes())

    encoded = select_id_and_text(docs).mapInArrow(
        encode, "doc_id bigint, tokens bigint, ids binary"
    )
    encoded = store(encoded.withColumn("row", F.monotonically_increasing_id()))

    window = options.window
    chunks = encoded.selectExpr(
        "row",
        "doc_id",
        "tokens",
        f"explode(sequence(0L, tokens - 1, {window})) AS start",
    )
    chunks = chunks.selectExpr(
        f"least({window}, tokens - start) AS length", "doc_id", "start", "row"
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        histogram[length] = count
    plan = plan_packing(histogram, options)

    ranked = with_row_index(chunks, "position", chunks.columns)
    positions = ranked.groupBy("row").agg(
        F.expr("sort_array(collect_list((start, position))).position AS positions")
    )
    with_positions = attach(encoded.drop("tokens"), store(positions), "row", "inner")
    return with_positions.mapInArrow(
        partial(_split_into_pieces, plan, tokenizer.dtype), _PIECES_SCHEMA
    )


def sequences(
    pieces: DataFrame, window: int = PackingOptions.window, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids`` padded to the window size.

    ``doc_ids`` and ``lengths`` describe the pieces. A trainer uses the lengths to mask attention and reset position ids.
    """
    sorted_pieces = F.expr(
        "sort_array(collect_list((offset, doc_id, length, ids))) AS pieces"
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, window * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    columns = [
        padded.alias("ids"),
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.length AS lengths"),
    ]
    return (
        pieces.groupBy("sequence_id").agg(sorted_pieces).select("sequence_id", *columns)
    )


def _split_into_pieces(plan: PackingPlan, dtype: str, batches: Batches) -> Batches:
    for batch in sliced(batches, "ids"):
        ids = RaggedArray.of_bytes(batch["ids"], dtype)
        positions = RaggedArray.of_lists(batch["positions"])
        starts = (
            positions.spread(ids.offsets[:-1])
            + ragged_arange(positions.sizes) * plan.window
        )
        addresses = plan.addresses(positions.values)

        # Split any chunk that crosses a sequence boundary; the remainder starts the next sequence.
        capacity = plan.window - addresses % plan.window
        overflowing = np.flatnonzero(np.diff(starts, append=len(ids.values)) > capacity)
        starts = np.insert(starts, overflowing + 1, (starts + capacity)[overflowing])
        addresses = np.insert(
            addresses, overflowing + 1, (addresses + capacity)[overflowing]
        )

        rows = ids.row_of(starts)
        pieces = RaggedArray(
            ids.values.astype("<u4"), np.append(starts, len(ids.values))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts - ids.offsets[rows],
                "length": pieces.sizes,
                "ids": pieces.to_bytes(),
                "doc_tokens": ids.sizes[rows],
                "sequence_id": addresses // plan.window,
                "offset": addresses % plan.window,
            }
        )
