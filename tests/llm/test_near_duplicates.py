import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from forumpulse.llm import near_duplicates, plans
from forumpulse.llm.arrays import RaggedArray, sizes_to_offsets
from forumpulse.llm.hashing import mix64
from forumpulse.llm.near_duplicates import (
    SimilarityOptions,
    drop_near_duplicates,
    near_duplicate_groups,
)
from forumpulse.llm.superminhash import signatures
from forumpulse.llm.union_find import connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    get_shingles,
    make_dataframe,
    to_sorted_tuples,
)


def find_connected_components(edges) -> dict[int, int]:
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for start in sorted(neighbours):
        queue = [start]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = start
                queue += neighbours[node]
    return component_ids


def brute_force_duplicate_groups(texts, shingle_size):
    shingles_by_id = {
        doc_id: {*map(hash, get_shingles(text, shingle_size))}
        for doc_id, text in texts
        if doc_id is not None
    }
    component_ids = find_connected_components(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles_by_id.items(), 2)
        if 0 < 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    roots = [component_ids.get(doc_id, doc_id) for doc_id, _ in texts]
    return [
        (doc_id, len(get_shingles(text, shingle_size)), root, root == doc_id)
        for (doc_id, text), root in zip(texts, roots)
    ]


def edited(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_early_termination_matches_full_permutation_signatures():
    signature_size = 16
    set_sizes = np.array([1, 0, 3, 40, 200])
    sets = RaggedArray(mix64(np.arange(set_sizes.sum())), sizes_to_offsets(set_sizes))
    expected = np.full((len(set_sizes), signature_size), 2**64 - 1, np.uint64)
    for row, element in zip(sets.spread(np.arange(len(set_sizes))), sets.values):
        permutation = [*range(signature_size)]
        for rank in range(signature_size):
            hash_value = int(mix64(np.array([element]), rank)[0])
            swap_index = rank + ((hash_value >> 32) * (signature_size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[row, permutation[rank]] = min(
                expected[row, permutation[rank]], (rank << 48) + hash_value % 2**48
            )
    assert np.array_equal(signatures(sets, signature_size), expected)


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    elements = mix64(np.arange(2000 * 40)).reshape(2000, 40)
    sets_a, sets_b = (
        RaggedArray(subset.ravel(), np.arange(2001) * 30)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (signatures(sets_a, 128) == signatures(sets_b, 128)).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_union_find_with_single_and_multiple_tasks(spark, links_per_task):
    rng = random.Random(3)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(100)] + [
        (200, 201)
    ] * 2
    edges = [(src, dst) for src, dst in edges if src != dst]
    components_df = connected_components(
        make_dataframe(spark, edges, "a bigint, b bigint"), links_per_task
    )
    assert to_sorted_tuples(components_df) == to_sorted_tuples(
        [*find_connected_components(edges).items()]
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = brute_force_duplicate_groups(read_sample_texts(sample_dir), 4)
    assert to_sorted_tuples(
        plans.near_duplicates(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_edge_cases_transitive_duplicates_and_skewed_buckets(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_TASK", 20)
    base_text = generate_text("base", 120)
    passage = generate_text("passage", 60)
    words = generate_text("stream", 400).split()
    bodies = [edited(base_text, seed, 1 + seed % 4) for seed in range(150)]
    bodies += [f"{passage} {generate_text(seed, 3 + seed % 25)}" for seed in range(150)]
    bodies += [" ".join(words[start : start + 94]) for start in (0, 10, 20, 30, 41, 51)]
    texts = EDGE_CASE_TEXTS + [
        (100 + 7 * i % len(bodies), body) for i, body in enumerate(bodies)
    ]
    assert to_sorted_tuples(
        near_duplicate_groups(documents(spark, texts))
    ) == to_sorted_tuples(brute_force_duplicate_groups(texts, 5))


def test_comparison_count_is_linear_for_large_group_and_shared_passage(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = near_duplicates._verified
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_verified(pairs_df, *args),
    )
    bodies = [edited(generate_text("base", 150), seed, 1) for seed in range(1000)]
    bodies += [
        f"{generate_text('passage', 80)} {generate_text(seed, 25)}"
        for seed in range(1000)
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, [*enumerate(bodies)]))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        *range(1000, 2000),
    ]
    assert sum(pair_counts) < 40 * len(bodies)


def test_deduplicates_identical_rows_and_keeps_distinct_texts_with_same_id(spark):
    text_a, text_b, text_c = (generate_text(seed, 60) for seed in range(3))
    expected = [
        (1, text_a),
        (1, text_b),
        (3, text_c),
        (4, None),
        (None, text_a),
        (None, text_a),
    ]
    docs_df = documents(
        spark, [*expected, *[(1, text_a)] * 50, (2, text_a), (2, text_a), (4, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(expected)


def test_empty_input(spark):
    docs_df = documents(spark, [])
    deduplicated_df = drop_near_duplicates(docs_df, SimilarityOptions(percent=100))
    assert (deduplicated_df.columns, deduplicated_df.count()) == (docs_df.columns, 0)
