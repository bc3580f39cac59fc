import numpy as np
import pyarrow as pa

from forumpulse.llm import plans
from forumpulse.llm.containment import ContainmentIndex, minimum_from, signature_levels
from forumpulse.llm.decontamination import (
    ContainmentOptions,
    find_benchmark_matches,
    decontaminate,
)
from forumpulse.llm.hashing import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    read_sample_texts,
    get_shingles,
    make_dataframe,
    to_sorted_tuples,
)

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_matches(texts, items):
    item_sets = [(item_id, get_shingles(text, 5)) for item_id, text in set(items)]
    return [
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text, 5)) for doc_id, text in texts
        )
        for item_id, item_shingles in item_sets
        if item_shingles
        and 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]


def test_signature_levels_identify_bin_minima():
    sets = shingle_sets(pa.array([generate_text(1, 300)]), 5)
    levels = minimum_from(
        sets, np.arange(len(sets.values)), np.zeros(len(sets.values), int)
    )
    for level in (0, 3, 8, 12):
        minima = {
            value >> 64 - level: value for value in reversed(sets.values.tolist())
        }
        assert set(sets.values[levels <= level].tolist()) == set(minima.values())


def test_longer_documents_and_shorter_items_get_more_bins():
    levels = signature_levels(80, 1e-9)
    assert (np.diff(levels, axis=0) >= 0).all()
    assert levels[14, 4] > 14 > levels[14, 9]


def test_signatures_find_contained_items_and_prune_most_small_overlaps():
    items = [generate_text(("item", i), 504) for i in range(100)]
    index = ContainmentIndex(shingle_sets(pa.array(items), 5), 80, 1e-9)

    def find_candidates(overlap_words):
        texts = [
            f"{generate_text(i, 3000)} {' '.join(item.split()[:overlap_words])}"
            for i, item in enumerate(items)
        ]
        return index.candidates(shingle_sets(pa.array(texts), 5))[0]

    assert len(find_candidates(404)) == 100
    assert len(find_candidates(5)) < 40


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = brute_force_matches(
        read_sample_texts(sample_dir),
        read_sample_rows(sample_dir, "benchmark", "item_id", "text"),
    )
    assert expected
    assert to_sorted_tuples(
        plans.benchmark_leaks(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_edge_cases_match_brute_force_across_multiple_item_blocks(spark):
    long_doc_words = dict(EDGE_CASE_TEXTS)[8].split()
    item_words = generate_text("item", 14).split()
    items = [
        (1, " ".join(long_doc_words[500:505])),
        (2, " ".join(long_doc_words[-40:]).upper()),
        (3, "one"),
        (4, None),
        (5, ""),
    ]
    items += [(6, " ".join(item_words))] * 2 + [
        (None, dict(EDGE_CASE_TEXTS)[7]),
        (7, long_doc_words[0]),
    ]
    texts = EDGE_CASE_TEXTS + [
        (
            100 + overlap_words,
            f"{generate_text(overlap_words, 900)}\n{' '.join(item_words[:overlap_words])}",
        )
        for overlap_words in (11, 12, 14)
    ]
    matches_df = find_benchmark_matches(
        documents(spark, texts),
        make_dataframe(spark, items, ITEM_SCHEMA),
        ContainmentOptions(block_bytes=500),
    )
    assert to_sorted_tuples(matches_df) == to_sorted_tuples(
        brute_force_matches(texts, items)
    )
    assert {111, 112} & {row.doc_id for row in matches_df.collect()} == {112}


def test_decontaminate_preserves_clean_documents_and_handles_empty_inputs(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS[:6])
    items_df = make_dataframe(spark, [(1, "one")], ITEM_SCHEMA)
    assert to_sorted_tuples(decontaminate(docs_df, items_df)) == to_sorted_tuples(
        documents(spark, EDGE_CASE_TEXTS[:4])
    )
    assert decontaminate(docs_df, items_df.limit(0)).count() == 6
    assert decontaminate(docs_df.limit(0), items_df).count() == 0
