"""Exact word counts for a corpus, and the mapping from words to leaves of the language model's tree.

The most frequent words get dedicated symbols; all others share the symbol of their suffix bucket. Each word is a leaf.
The top-level tree holds the common words and is copied to every task. The remaining words are split into as many
bounded-size shards as the vocabulary needs, attached as subtrees. Each shard has an extra leaf for unknown words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.arrays import Batches, RaggedArray, sizes_to_offsets, sliced
from forumpulse.llm.corpus import store
from forumpulse.llm.hashing import Words, hash_spans, mix64
from forumpulse.llm.maxent import SUFFIX_BUCKETS, SYMBOLS
from forumpulse.llm.word_tree import WordTree

END = 0

_OWN_SYMBOLS = SYMBOLS - SUFFIX_BUCKETS
_ENDING_BYTES = 3
_TOKENS_PER_COUNT = 4 << 20
_LEVELS_PER_DOUBLING = 8
_SHARD_WORDS = 1 << 16


def token_keys(texts: pa.Array) -> RaggedArray:
    """Hash each word to a 64-bit key whose low bits depend only on its suffix, and append :data:`END` to each text."""
    words = Words.of(texts)
    suffix_hashes = hash_spans(
        words.data, np.maximum(words.starts, words.ends - _ENDING_BYTES), words.ends
    )
    keys = (
        words.hashes().values.view(np.int64) & -SUFFIX_BUCKETS
        | suffix_hashes.view(np.int64) & SUFFIX_BUCKETS - 1
    )
    return RaggedArray(
        np.insert(keys, words.offsets[1:], END),
        sizes_to_offsets(np.diff(words.offsets) + 1),
    )


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return a materialized table with the ``count`` of each token ``key`` in the texts."""

    def count_keys(keys: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            [*np.unique(np.concatenate(keys), return_counts=True)], ["key", "count"]
        )

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in sliced(batches):
            buffer.append(token_keys(batch["text"]).values)
            if sum(map(len, buffer)) >= _TOKENS_PER_COUNT:
                yield count_keys(buffer)
                buffer = []
        if buffer:
            yield count_keys(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "key bigint, count bigint"
    )
    return store(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


@dataclass(frozen=True)
class Shard:
    """Rare words whose keys share the same low bits, and their subtree. Leaf 0 is reserved for unknown words."""

    keys: pd.Index
    counts: np.ndarray
    tree: WordTree

    @classmethod
    def of(cls, shard_id: int, keys: np.ndarray, counts: np.ndarray) -> Shard:
        order = np.argsort(keys)
        counts = np.append(0, counts[order])
        salt = int(mix64(np.array([shard_id], np.int64))[0] >> 32)
        return cls(pd.Index(keys[order]), counts, WordTree.of(counts + 1, salt=salt))

    def leaves(self, keys: np.ndarray) -> np.ndarray:
        return self.keys.get_indexer(keys) + 1


@dataclass(frozen=True)
class Vocabulary:
    """Corpus totals, plus the ``common`` keys and their ``counts`` in descending order of frequency.

    The top-level tree has one leaf per common key, followed by one per shard. ``shard_masses`` holds the sum of
    count + 1 over the leaves of each shard.
    """

    tokens: int
    distinct: int
    common: pd.Index
    counts: np.ndarray
    shard_masses: np.ndarray

    @property
    def shards(self) -> int:
        return len(self.shard_masses)

    def encode(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each token's dedicated symbol (or its key if it has none) and its leaf in the top-level tree."""
        keys = token_keys(texts)
        ranks = self.common.get_indexer(keys.values)
        leaves = np.where(
            ranks < 0, len(self.common) + (keys.values & self.shards - 1), ranks
        )
        has_own_symbol = (ranks >= 0) & (ranks < _OWN_SYMBOLS)
        return (
            RaggedArray(
                np.where(has_own_symbol, SUFFIX_BUCKETS + ranks, keys.values),
                keys.offsets,
            ),
            leaves,
        )

    def leaf_masses(self) -> np.ndarray:
        return np.concatenate([self.counts + 1, self.shard_masses])

    def leaf_symbols(self) -> np.ndarray:
        symbols = (
            np.concatenate([self.common, np.arange(self.shards)]) & SUFFIX_BUCKETS - 1
        )
        top_ranks = np.arange(min(len(self.common), _OWN_SYMBOLS))
        symbols[top_ranks] = SUFFIX_BUCKETS + top_ranks
        return symbols


def filter_rare_counts(counts: DataFrame, common_counts: np.ndarray) -> DataFrame:
    """Return the counts of words outside the common vocabulary."""
    return counts.where(
        F.col("count") < int(common_counts.min(initial=np.iinfo(np.int64).max))
    )


def build_vocabulary(counts: DataFrame, most_common: int) -> Vocabulary:
    """Collect the counts that every task needs: up to ``most_common`` keys, and per-shard totals for the rest."""
    level = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    histogram = counts.groupBy(
        level.alias("level"), F.pmod("key", F.lit(SUFFIX_BUCKETS)).alias("ending")
    )
    histogram = (
        histogram.agg(F.count("*").alias("keys"), F.sum("count").alias("tokens"))
        .toArrow()
        .to_pandas()
    )

    cumulative_keys = histogram.groupby("level")["keys"].sum()[::-1].cumsum()
    levels_over_limit = cumulative_keys.index[cumulative_keys > most_common]
    max_rare_level = int(max(levels_over_limit, default=-1))
    common = counts.where(level > max_rare_level).toArrow()
    common = common.sort_by([("count", "descending"), ("key", "ascending")])
    keys = common["key"].to_numpy()
    common_counts = common["count"].to_numpy()

    max_bucket_size = max(
        histogram[histogram["level"] <= max_rare_level].groupby("ending")["keys"].sum(),
        default=0,
    )
    num_shards = SUFFIX_BUCKETS << (int(max_bucket_size) // _SHARD_WORDS).bit_length()
    shard_totals = filter_rare_counts(counts, common_counts).groupBy(
        F.pmod("key", F.lit(num_shards)).alias("shard")
    )
    shard_totals = shard_totals.agg(F.sum(F.col("count") + 1).alias("mass")).toArrow()
    masses = 1 + np.bincount(
        shard_totals["shard"].to_numpy(), shard_totals["mass"].to_numpy(), num_shards
    )
    return Vocabulary(
        int(histogram["tokens"].sum()),
        int(histogram["keys"].sum()),
        pd.Index(keys),
        common_counts,
        masses,
    )
