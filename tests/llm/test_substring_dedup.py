import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forumpulse.llm import plans
from forumpulse.llm.rank_blocks import sort_pairs
from forumpulse.llm.shared_regions import Winnowing
from forumpulse.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    to_sorted_tuples,
)

COLUMNS = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]


def brute_force_substring_dedup(texts, min_length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    first_doc_ids = {}
    for doc_id, data in sorted(
        (row for row in encoded if row[0] is not None), reverse=True
    ):
        first_doc_ids.update(
            (data[offset : offset + min_length], doc_id)
            for offset in range(len(data) - min_length + 1)
        )
    for doc_id, data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + min_length]] < doc_id
            ):
                removed_mask[offset : offset + min_length] = True
        num_spans = np.count_nonzero(
            np.diff(removed_mask, prepend=False) & removed_mask
        )
        yield doc_id, len(data), int(removed_mask.sum()), int(num_spans), np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


@given(
    st.binary(min_size=1, max_size=70),
    st.lists(st.binary(max_size=30), min_size=4, max_size=4),
)
@settings(deadline=None)
def test_winnowing_selects_shared_fingerprint_in_any_context(substring, contexts):
    winnowing = Winnowing(len(substring))

    def select_fingerprints(prefix, suffix):
        starts, hashes = winnowing.of(
            np.frombuffer(prefix + substring + suffix, np.uint8)
        )
        return {
            (start, fingerprint)
            for start, fingerprint in zip(starts - len(prefix), hashes)
            if 0 <= start < winnowing.window
        }

    assert select_fingerprints(*contexts[:2]) & select_fingerprints(*contexts[2:])


@pytest.mark.parametrize("scale", [1, 2**50])
def test_sorts_and_groups_pairs_of_any_bit_width(scale):
    left_keys, right_keys = np.random.default_rng(0).integers(0, 9, (2, 300)) * scale
    groups = sort_pairs(left_keys, right_keys)
    actual = [
        {*zip(left_keys[groups[i]], right_keys[groups[i]])} for i in range(len(groups))
    ]
    assert actual == [{pair} for pair in sorted({*zip(left_keys, right_keys)})]


def test_sample_documents_match_brute_force(spark, sample_dir):
    deduplicated = brute_force_substring_dedup(read_sample_texts(sample_dir), 50)
    expected = [
        (*row, hashlib.sha256(retained_bytes).hexdigest())
        for *row, retained_bytes in deduplicated
    ]
    assert to_sorted_tuples(
        plans.repeated_substrings(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_edge_cases_match_brute_force_across_multiple_blocks(spark, nothing_is_small):
    long_text = dict(EDGE_CASE_TEXTS)[8]
    passage = generate_text("passage", 40)
    texts = EDGE_CASE_TEXTS + [
        (10, long_text[1000:150_000] + "é"),
        (11, "x" * 49),
        (12, "x" * 50),
    ]
    texts += [(13, "é" * 30), (14, "è" + "é" * 25)]
    texts += [
        (20, passage[:60]),
        (21, passage[60:]),
        (22, passage[20:100]),
        (23, f"<{passage[:50]}|{passage[:49]}>"),
    ]
    texts += [
        (100 + i, f"{generate_text(i, 9)} {passage[i % 30 :]}") for i in range(200)
    ]
    result_df = remove_repeated_substrings(
        documents(spark, texts), positions_per_task=30_000
    )
    assert to_sorted_tuples(result_df.select(COLUMNS)) == to_sorted_tuples(
        [*brute_force_substring_dedup(texts, 50)]
    )


@pytest.mark.parametrize("length", [1, 15])
def test_random_binary_alphabet_strings_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = [
        (i - 40, "".join(rng.choices("a\x00", k=rng.randrange(120)))) for i in range(80)
    ]
    result_df = remove_repeated_substrings(
        documents(spark, texts), length, positions_per_task=700
    )
    assert to_sorted_tuples(result_df.select(COLUMNS)) == to_sorted_tuples(
        [*brute_force_substring_dedup(texts, length)]
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [(1, f"a{generate_text(1, 20)[:49]}b"), (2, f"c{generate_text(1, 20)[:49]}d")],
    ],
)
def test_removes_nothing_when_no_duplicate_reaches_min_length(spark, texts):
    result_df = remove_repeated_substrings(documents(spark, texts))
    assert to_sorted_tuples(result_df.select(COLUMNS)) == to_sorted_tuples(
        [*brute_force_substring_dedup(texts, 50)]
    )
