"""Text tokenization using a pretrained tokenizer file in the ``tokenizers`` format."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forumpulse.llm.arrays import RaggedArray, sizes_to_offsets, sliced
from forumpulse.llm.sharing import CachedBroadcast

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_REMEMBERED_BYTES = 64 << 20
# Mixes varied words with every kind of ASCII whitespace to check that per-word encoding matches full-text encoding.
_PROBE = " It's  12\tcafés,\n\nnot\r\n(one)\vmore\f! "


class CachingEncoder:
    """A tokenizer wrapper with a size-bounded cache of token IDs per word.

    Most words in a corpus are repeats. Caching only works if the tokenizer splits on whitespace and discards it, so
    that a text's IDs are the concatenation of its words' IDs. Other tokenizers bypass the cache and encode full texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._by_word = (
            self._whole(_PROBE) == self._each(_PROBE.split()).flatten().to_pylist()
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of each text, without special tokens."""
        if not self._by_word:
            return RaggedArray.of_lists(
                pa.array(map(self._whole, texts.to_pylist()), self._ids.type)
            )
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return RaggedArray(
            ids.values.to_numpy(),
            ids.offsets.take(word_lists.offsets).to_numpy().astype(np.int64),
        )

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _each(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return RaggedArray(np.array(encoding.ids, np.int32), offsets).to_lists()

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token IDs of distinct words, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[i : i + _WORDS_PER_CALL].to_pylist()
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._each, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)


class BroadcastTokenizer:
    """A tokenizer loaded once and broadcast to the executors. Appends ``end_id`` to each document's token IDs.

    ``path`` defaults to :data:`DEFAULT_TOKENIZER` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ):
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self.dtype = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self.end_id = end_id
        self._encoder = CachedBroadcast(spark, CachingEncoder(tokenizer))

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
        """Yield batches of a few megabytes, each with the token IDs of its ``text`` column. Runs inside a task."""
        for batch in sliced(batches, limit=_SLICE_BYTES):
            ids = self._encoder.value.encode(batch["text"])
            terminated_ids = np.insert(
                ids.values.astype(self.dtype), ids.offsets[1:], self.end_id
            )
            yield batch, RaggedArray(terminated_ids, sizes_to_offsets(ids.sizes + 1))
        pa.default_memory_pool().release_unused()
