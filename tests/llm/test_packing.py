from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forumpulse.llm import nnls
from forumpulse.llm.corpus import read_corpus, store
from forumpulse.llm.packing import pack, sequences
from forumpulse.llm.packing_plan import (
    PackingOptions,
    integer_partitions,
    least_squares_patterns,
    plan_packing,
)
from forumpulse.llm.tokens import BroadcastTokenizer
from tests.comparing import collect_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_texts, token_ids


def assert_valid_packing(chunks: list[dict], texts, max_seq_length: int) -> int:
    """Assert that each token is in exactly one chunk and sequences have no gaps. Return the sequence count."""
    actual_tokens = Counter()
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        ids = np.frombuffer(chunk["ids"], "<u4").tolist()
        assert 0 < len(ids) == chunk["length"]
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += len(ids)
        actual_tokens.update(
            (chunk["doc_id"], chunk["doc_tokens"], *indexed_token)
            for indexed_token in enumerate(ids, chunk["start"])
        )
    tokenized_docs = [(doc_id, token_ids(text)) for doc_id, text in texts]
    assert actual_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    assert sorted(sequence_lengths) == [*range(len(sequence_lengths))]
    assert max(sequence_lengths.values()) <= max_seq_length
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    columns = np.array([*integer_partitions(24, 3, 24)])
    target = np.random.default_rng(seed).integers(0, 1000, 25) * (seed > 0)
    weights = np.arange(25.0)
    matrix = np.array([np.bincount(column, minlength=25) for column in columns]).T
    solution = nnls.solve(columns, target, weights)
    gradient = matrix.T @ (weights * (matrix @ solution - target))
    assert solution.min() >= 0 and gradient.min() > -0.01
    assert np.allclose(gradient[solution > 0], 0, atol=1e-6)


def test_integer_partitions_match_brute_force():
    expected = {
        (a, b, 9 - a - b)
        for a in range(10)
        for b in range(a + 1)
        if 0 <= 9 - a - b <= b
    }
    assert sorted(integer_partitions(9, 3, 9)) == sorted(expected)


def test_least_squares_finds_a_perfect_packing_that_greedy_misses():
    remaining_counts = np.bincount([44] * 200 + [28] * 400, minlength=101)
    patterns = [*least_squares_patterns(remaining_counts, PackingOptions(window=100))]
    assert [(pattern.sequences, pattern.contents) for pattern in patterns] == [
        (200, ((44, 1), (28, 2)))
    ]
    assert not remaining_counts.any()


@given(
    st.lists(st.integers(1, 37), max_size=200),
    st.integers(1, 40),
    st.integers(1, 4),
    st.sampled_from([0, 0.1, 1]),
)
@settings(deadline=None)
def test_plan_assigns_non_overlapping_positions_to_chunks(
    lengths, num_classes, depth, max_padding
):
    lengths = np.sort(np.array(lengths, np.int64))
    plan = plan_packing(
        np.bincount(lengths, minlength=38),
        PackingOptions(37, depth, num_classes, max_padding),
    )
    starts = plan.addresses(np.arange(len(lengths)))
    positions = {
        position
        for start, length in zip(starts, lengths)
        for position in range(start, start + length)
    }
    assert len(positions) == lengths.sum()
    assert all(
        position % 37 == 0 or position - 1 in positions for position in positions
    )
    assert max(positions, default=0) * (1 - max_padding) <= lengths.sum()
    assert max_padding < 1 or (starts % 37 + lengths <= 37).all()


def test_sample_documents_are_packed_with_little_padding_and_few_splits(
    spark, sample_dir
):
    texts = read_sample_texts(sample_dir)
    chunks = collect_dicts(
        pack(read_corpus(spark, sample_dir), BroadcastTokenizer(spark))
    )
    doc_lengths = [len(token_ids(text)) for _, text in texts]
    assert (
        assert_valid_packing(chunks, texts, 4096) <= 1.005 * sum(doc_lengths) / 4096 + 1
    )
    assert len(chunks) <= 1.02 * sum(-(-length // 4096) for length in doc_lengths)


def test_packs_edge_case_documents_into_padded_sequences(spark, nothing_is_small):
    texts = (
        EDGE_CASE_TEXTS + [(100 + i, "a " * 32) for i in range(50)] + [(99, "a " * 63)]
    )
    chunks_df = store(
        pack(
            documents(spark, texts),
            BroadcastTokenizer(spark),
            PackingOptions(window=64),
        )
    )
    num_sequences = assert_valid_packing(collect_dicts(chunks_df), texts, 64)

    sequences_by_id = {
        row["sequence_id"]: row
        for row in collect_dicts(sequences(chunks_df, window=64, pad_id=7))
    }
    assert len(sequences_by_id) == num_sequences
    for chunk in collect_dicts(chunks_df):
        assert sequences_by_id[chunk["sequence_id"]]["ids"].startswith(
            chunk["ids"], 4 * chunk["offset"]
        )
    for row in sequences_by_id.values():
        assert np.frombuffer(row["ids"], "<u4")[sum(row["lengths"]) :].tolist() == [
            7
        ] * (64 - sum(row["lengths"]))


def test_empty_input_produces_no_chunks(spark):
    assert pack(documents(spark, []), BroadcastTokenizer(spark)).count() == 0
