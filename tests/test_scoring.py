"""Test the importance scoring plans against a reference model fitted to the exact optimum."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from forumpulse.plans import live, scoring
from tests import brute_force
from tests.brute_force import TOLERANCE, is_count_within_tolerance
from tests.building import to_utc_datetime
from tests.comparing import collect_dicts


def score_reference_comments(data_dir):
    comments = brute_force.comments(data_dir)
    probabilities = brute_force.importance_model(data_dir).importance(
        [row["body"] for row in comments]
    )
    return {
        row["id"]: {**row, "chance": probability}
        for row, probability in zip(comments, probabilities)
    }


def group_probabilities(data_dir, get_group_keys):
    grouped = defaultdict(list)
    for comment in score_reference_comments(data_dir).values():
        for group_key in get_group_keys(comment):
            grouped[group_key].append(comment["chance"])
    return grouped


def test_comment_scores_match_reference_model(spark, data_dir):
    expected = score_reference_comments(data_dir)
    vocabulary = brute_force.importance_model(data_dir).idf.keys()
    actual = collect_dicts(scoring.score_comments(spark, data_dir))

    assert sorted(row["id"] for row in actual) == sorted(expected)
    probabilities_by_terms = defaultdict(set)
    for row in actual:
        terms = brute_force.terms(expected[row["id"]]["body"])
        assert row["known_terms"] == len(set(terms) & vocabulary)
        assert abs(row["probability"] - expected[row["id"]]["chance"]) < TOLERANCE
        assert row["prediction"] == (row["probability"] > 0.5)
        probabilities_by_terms[tuple(sorted(terms))].add(row["probability"])
    assert all(
        len(probabilities) == 1 for probabilities in probabilities_by_terms.values()
    )


def test_prediction_stats(spark, awkward_dir):
    expected = group_probabilities(awkward_dir, lambda comment: [comment["subreddit"]])
    actual = collect_dicts(scoring.prediction_stats(spark, awkward_dir))
    assert sorted(row["subreddit"] for row in actual) == sorted(expected)
    for row in actual:
        assert (
            row["important"] + row["unimportant"]
            == row["comments"]
            == len(expected[row["subreddit"]])
        )
        assert is_count_within_tolerance(row["important"], expected[row["subreddit"]])
        assert row["avg_prediction"] == pytest.approx(
            row["important"] / row["comments"]
        )
        assert (row["min_prediction"], row["max_prediction"]) == (
            row["unimportant"] == 0,
            row["important"] > 0,
        )


def test_top_terms_by_prediction(spark, awkward_dir):
    expected = group_probabilities(
        awkward_dir, lambda comment: set(brute_force.tokens(comment["body"]))
    )
    actual = collect_dicts(
        scoring.top_terms_by_prediction(spark, awkward_dir).orderBy("rank")
    )
    comment_counts = Counter(
        {token: len(probabilities) for token, probabilities in expected.items()}
    )
    assert [(row["token"], row["comments"]) for row in actual] == brute_force.best(
        comment_counts, 100
    )
    for row in actual:
        assert is_count_within_tolerance(row["important"], expected[row["token"]])
        assert row["important"] + row["unimportant"] == row["comments"]
        assert row["important_share"] == pytest.approx(
            row["important"] / row["comments"]
        )


def test_top_entities_by_prediction(spark, awkward_dir):
    entity_names = {
        row["entity"] for row in brute_force.read_table_rows(awkward_dir, "gazetteer")
    }
    expected = group_probabilities(
        awkward_dir,
        lambda comment: set(brute_force.mentions(comment["body"], entity_names)),
    )
    actual = collect_dicts(
        scoring.top_entities_by_prediction(spark, awkward_dir).orderBy("rank")
    )
    comment_counts = Counter(
        {entity: len(probabilities) for entity, probabilities in expected.items()}
    )
    assert [(row["entity"], row["comments"]) for row in actual] == brute_force.best(
        comment_counts, 100
    )
    assert all(
        is_count_within_tolerance(row["important"], expected[row["entity"]])
        for row in actual
    )


def test_most_important_comments(spark, awkward_dir):
    comments = score_reference_comments(awkward_dir)
    actual = collect_dicts(
        scoring.most_important_comments(spark, awkward_dir).orderBy("rank")
    )
    for subreddit, probabilities in group_probabilities(
        awkward_dir, lambda comment: [comment["subreddit"]]
    ).items():
        subreddit_rows = [row for row in actual if row["subreddit"] == subreddit]
        assert [row["rank"] for row in subreddit_rows] == list(
            range(1, len(subreddit_rows) + 1)
        )
        assert subreddit_rows == sorted(
            subreddit_rows, key=lambda row: (-row["probability"], row["id"])
        )
        assert [row["probability"] for row in subreddit_rows] == pytest.approx(
            sorted(probabilities)[::-1][:10], abs=TOLERANCE
        )
    for row in actual:
        assert all(
            row[name] == comments[row["id"]][name]
            for name in ("subreddit", "author", "body")
        )


def test_stream_prediction_histogram(spark, awkward_dir):
    expected = group_probabilities(
        awkward_dir,
        lambda comment: [to_utc_datetime(comment["created_utc"] // 3600 * 3600)],
    )
    actual = collect_dicts(live.stream_prediction_histogram(spark, awkward_dir))
    assert sorted(row["hour_start"] for row in actual) == sorted(expected)
    for row in actual:
        assert (
            row["important"] + row["unimportant"]
            == row["comments"]
            == len(expected[row["hour_start"]])
        )
        assert is_count_within_tolerance(row["important"], expected[row["hour_start"]])
