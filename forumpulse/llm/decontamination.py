"""Benchmark decontamination: find documents that contain benchmark items, to keep test data out of training data."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.arrays import Batches, sliced
from forumpulse.llm.containment import ContainmentIndex
from forumpulse.llm.corpus import select_id_and_text, store, exclude_doc_ids
from forumpulse.llm.hashing import shingle_sets
from forumpulse.llm.sharing import CachedBroadcast
from forumpulse.operators.joins import size_in_bytes

_MATCHES_SCHEMA = (
    "doc_id bigint, item_id bigint, item_shingles bigint, shared_shingles bigint"
)


@dataclass(frozen=True)
class ContainmentOptions:
    """Containment search options. A document matches if it has at least ``percent`` percent of an item's shingles.

    ``miss_rate`` bounds the false negative probability per pair. Item text is indexed in blocks of ``block_bytes``,
    and each index, about six times that size, is broadcast to the executors. Each block takes one pass over the corpus.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-9
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.block_bytes) < 1:
            raise ValueError(
                f"percent must be from 1 to 100 and the sizes at least 1, got {self}"
            )


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    options: ContainmentOptions = ContainmentOptions(),
) -> DataFrame:
    """Match documents to the benchmark items (``item_id``, ``text``) they contain, without shuffling the documents.

    Returns ``doc_id``, ``item_id``, ``item_shingles``, the exact ``shared_shingles`` count and ``containment``, the
    fraction of the item's shingles that are shared. Text is split on ASCII whitespace, and only A-Z are lowercased.
    An item shorter than one shingle is too generic to search for within texts, so it only matches documents made up
    of exactly its words. An item with no words matches nothing. Ids are passed through, including nulls. Duplicate
    documents produce duplicate rows, while items are deduplicated.
    """
    texts = select_id_and_text(docs)
    items = store(
        items.selectExpr(
            "CAST(item_id AS bigint) AS item_id", "CAST(text AS string) AS text"
        ).distinct()
    )
    num_blocks = size_in_bytes(items) // options.block_bytes + 1

    def search_block(block_id: int) -> DataFrame:
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        item_shingles = shingle_sets(
            block_items["text"].combine_chunks(), options.shingle_words
        )
        index = ContainmentIndex(item_shingles, options.percent, options.miss_rate)
        shared = CachedBroadcast(
            docs.sparkSession, (index, block_items["item_id"].combine_chunks())
        )
        result = store(
            texts.mapInArrow(
                partial(_search_batches, shared, options.shingle_words), _MATCHES_SCHEMA
            )
        )
        shared.release()
        return result

    matches = reduce(DataFrame.union, map(search_block, range(num_blocks)))
    return matches.withColumn("containment", F.expr("shared_shingles / item_shingles"))


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    options: ContainmentOptions = ContainmentOptions(),
) -> DataFrame:
    """Drop the documents whose id is returned by :func:`find_benchmark_matches`, preserving all columns."""
    return exclude_doc_ids(docs, find_benchmark_matches(docs, items, options))


def _search_batches(
    shared: CachedBroadcast[tuple[ContainmentIndex, pa.Array]],
    shingle_words: int,
    batches: Batches,
) -> Batches:
    index, item_ids = shared.value
    item_sizes = index.items.sizes
    for batch in sliced(batches):
        doc_rows, item_rows, overlap = index.search(
            shingle_sets(batch["text"], shingle_words)
        )
        columns = [
            batch["doc_id"].take(doc_rows),
            item_ids.take(item_rows),
            item_sizes[item_rows],
            overlap,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "item_id", "item_shingles", "shared_shingles"]
        )
