import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from forumpulse.llm import plans, tokens
from forumpulse.llm.perfect_hash import PerfectHash
from forumpulse.llm.token_files import TokenReader
from forumpulse.llm.token_store import read_token_store, read_catalog, write_token_store
from forumpulse.llm.tokens import CachingEncoder, BroadcastTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    make_dataframe,
    token_ids,
    tokenizer_path,
    to_sorted_tuples,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 300)
    encoder = CachingEncoder(Tokenizer.from_file(tokenizer_path(name)))
    fragments = st.sampled_from(
        [" ", "\n", "\x0b", "\x1c", "́", "'s", "the", "Σ", "<|endoftext|>"]
    ) | st.characters(codec="utf-8")

    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=4)
    )
    @settings(deadline=None)
    def assert_matches_tokenizer(texts):
        ids = encoder.encode(pa.array(texts))
        assert [ids[i].tolist() for i in range(len(texts))] == [
            token_ids(text, name)[:-1] for text in texts
        ]

    assert_matches_tokenizer()


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_function_is_minimal_and_perfect(count):
    keys = np.arange(count) * 2**40 - 7
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == [*range(count)]
    assert 8 * len(serialized) <= 4 * count + 1024


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([1, 2, 1]))


def test_sample_documents_round_trip_through_token_store(spark, sample_dir):
    texts = sorted(read_sample_texts(sample_dir))
    token_arrays = [np.array(token_ids(text), "<u4") for _, text in texts]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, offset, len(doc_tokens), zlib.crc32(doc_tokens))
        for (doc_id, _), offset, doc_tokens in zip(texts, offsets, token_arrays)
    ]
    assert to_sorted_tuples(
        plans.stored_token_ids(spark, sample_dir).drop("shard", "offset")
    ) == to_sorted_tuples(expected)


def test_reads_edge_case_documents_by_key_and_from_raw_shards(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + [(1000 + 3 * i, generate_text(i, i)) for i in range(60)]
    expected = {doc_id: token_ids(text) for doc_id, text in texts if doc_id is not None}
    write_token_store(
        documents(spark, texts),
        str(tmp_path),
        BroadcastTokenizer(spark),
        shards=3,
        keys_per_part=2,
    )
    # Simulate a partial shard file left by a lost executor.
    (tmp_path / "ids-000000-unfinished.bin").write_bytes(b"\x01")

    reader = TokenReader(tmp_path.as_uri())
    assert {doc_id: reader.get(doc_id).tolist() for doc_id in expected} == expected
    assert not any(reader.get(doc_id) is not None for doc_id in range(2000, 2500))
    stored_tokens = np.concatenate(
        [np.fromfile(tmp_path / name, "<u2") for name in reader.manifest.shard_files]
    )
    assert stored_tokens.tolist() == [
        token for doc_id in sorted(expected) for token in expected[doc_id]
    ]

    keys_df = make_dataframe(
        spark,
        [(doc_id,) for doc_id in (1, 2, 7, 7, 9, 10, None, 1003)],
        "doc_id bigint",
    )
    actual = to_sorted_tuples(
        read_token_store(keys_df, str(tmp_path)).select("doc_id", "ids")
    )
    assert actual == to_sorted_tuples(
        [
            (doc_id, np.array(expected[doc_id], "<u4").tobytes())
            for doc_id in (1, 2, 7, 9, 1003)
        ]
    )


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    store_path = str(tmp_path)
    tokenizer = BroadcastTokenizer(spark, end_id=70_000)
    write_token_store(documents(spark, []), store_path, tokenizer)
    assert read_token_store(read_catalog(spark, store_path), store_path).count() == 0
    assert TokenReader(store_path).get(1) is None
    assert TokenReader(store_path).manifest.dtype == "<u4"
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, []), store_path, tokenizer)
