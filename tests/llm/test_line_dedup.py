import random

import pytest

from forumpulse.llm import plans
from forumpulse.llm.line_dedup import (
    RunThreshold,
    remove_repeated_lines,
    report_repeated_lines,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    to_sorted_tuples,
)


def brute_force_line_dedup(texts, threshold=RunThreshold()):
    """Deduplicate runs of lines by exhaustive exact lookup, without fingerprints."""
    seen_runs, cleaned_by_id = set(), {}
    for doc_id, text in sorted(
        {(doc_id, text or "") for doc_id, text in texts if doc_id is not None}
    ):
        lines = text.encode().split(b"\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        duplicate_indices = set()
        for start in range(len(nonblank_indices)):
            for end in range(
                start + 1, min(start + threshold.lines + 2, len(nonblank_indices)) + 1
            ):
                run = tuple(lines[i].strip() for i in nonblank_indices[start:end])
                if run in seen_runs and (
                    len(run) >= threshold.lines
                    or len(b" ".join(run).split()) >= threshold.words
                ):
                    duplicate_indices.update(nonblank_indices[start:end])
                seen_runs.add(run)
        cleaned_by_id[doc_id] = b"\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        ).decode()
    return [(doc_id, cleaned_by_id.get(doc_id, text or "")) for doc_id, text in texts]


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    actual = to_sorted_tuples(
        plans.repeated_line_runs(spark, sample_dir).select("doc_id", "text")
    )
    assert (
        to_sorted_tuples(texts)
        != actual
        == to_sorted_tuples(brute_force_line_dedup(texts))
    )


@pytest.mark.parametrize(
    "least", [RunThreshold(1), RunThreshold(3, 5), RunThreshold(5, 9)]
)
def test_random_and_edge_case_documents_match_brute_force(
    spark, nothing_is_small, least
):
    rng = random.Random(1)
    lines = ["a", " a\r", "b", "c c", "d d d d", "", "\x0b\x0c\t", "e", "f f"]
    texts = EDGE_CASE_TEXTS + [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in range(100, 220)
    ]
    result_df = report_repeated_lines(documents(spark, texts), least).select(
        "doc_id", "text"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_line_dedup(texts, least)
    )


def test_preserves_columns_and_optionally_drops_emptied_documents(spark):
    passage = generate_text("passage", 50)
    texts = [
        (1, f"hi\n{passage}"),
        (2, f"x\n{passage}\nhi"),
        (3, f"{passage}\n "),
        (4, None),
        (5, " "),
    ]
    docs_df = documents(spark, [*texts, (None, passage)])
    cleaned_df = remove_repeated_lines(docs_df, drop_emptied=True)
    expected = [
        (1, f"hi\n{passage}"),
        (2, "x\nhi"),
        (4, None),
        (5, " "),
        (None, passage),
    ]
    assert cleaned_df.columns == docs_df.columns
    assert to_sorted_tuples(cleaned_df) == to_sorted_tuples(
        [(*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected]
    )


def test_line_removal_does_not_affect_other_texts_with_same_id(spark):
    passage = generate_text("passage", 50)
    clean_text = "own first line\nown second line"
    docs_df = documents(
        spark, [(1, passage), (2, f"{passage}\nrest"), (2, clean_text), (2, None)]
    )
    expected = [(1, passage), (2, "rest"), (2, clean_text)]
    assert to_sorted_tuples(
        remove_repeated_lines(docs_df).select("doc_id", "text")
    ) == to_sorted_tuples([*expected, (2, None)])
    assert to_sorted_tuples(
        report_repeated_lines(docs_df).select("doc_id", "text")
    ) == to_sorted_tuples([*expected, (2, "")])


def test_deduplicates_runs_across_texts_with_same_id(spark):
    passage = generate_text("passage", 50)
    result_df = report_repeated_lines(
        documents(spark, [(1, f"{passage}\na"), (1, f"{passage}\nb")])
    )
    assert {row.text for row in result_df.collect()} in (
        {f"{passage}\na", "b"},
        {f"{passage}\nb", "a"},
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
