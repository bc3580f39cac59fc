"""Test that approximate aggregations stay within their stated error bounds of the exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from forumpulse.operators import sketches
from forumpulse.plans import estimates, live
from tests import brute_force
from tests.building import to_utc_datetime
from tests.comparing import collect_dicts


def assert_close_count(estimate, values):
    exact_count = len(set(values) - {None})
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
    assert (estimate == 0) == (exact_count == 0)


def assert_close_ranking(
    rows, exact_counts, top_k, inverse_error_rate, term_col="token"
):
    max_error = math.ceil(exact_counts.total() / inverse_error_rate)
    ranked_terms = [
        row[term_col]
        for row in sorted(rows, key=lambda row: (-row["estimate"], row[term_col]))
    ]
    assert len(set(ranked_terms)) == len(ranked_terms) == min(top_k, len(exact_counts))
    for row in rows:
        assert row["rank"] == ranked_terms.index(row[term_col]) + 1
        assert exact_counts[row[term_col]] > 0
        assert abs(row["estimate"] - exact_counts[row[term_col]]) <= max_error
    max_omitted_count = max(
        (count for token, count in exact_counts.items() if token not in ranked_terms),
        default=0,
    )
    assert all(
        max_omitted_count <= exact_counts[token] + 2 * max_error
        for token in ranked_terms
    )


def count_document_frequencies(comments):
    return Counter(
        token for row in comments for token in set(brute_force.tokens(row["body"]))
    )


def group_rows(rows, key_func):
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def day_of(row):
    return to_utc_datetime(row["created_utc"]).date()


def test_top_terms_within_error_bound(spark, data_dir):
    actual = collect_dicts(estimates.approx_top_terms(spark, data_dir))
    assert_close_ranking(
        actual, count_document_frequencies(brute_force.comments(data_dir)), 50, 2000
    )


def test_frequent_terms_returns_k_rows_when_most_terms_are_rare(spark):
    documents_df = spark.range(60_000).select(
        F.array(F.lit("common"), F.col("id").cast("string")).alias("terms")
    )
    exact_counts = Counter({"common": 60_000, **{str(i): 1 for i in range(60_000)}})
    assert_close_ranking(
        collect_dicts(sketches.frequent_terms(documents_df, F.col("terms"), 50)),
        exact_counts,
        50,
        2000,
        "term",
    )


def test_frequent_terms_finds_top_k_when_all_counts_are_below_error_bound(spark):
    documents_df = spark.range(30_000, numPartitions=1).selectExpr(
        "array(string(if(id < 150, id % 50, id))) AS terms"
    )
    actual = collect_dicts(sketches.frequent_terms(documents_df, F.col("terms"), 50))
    assert {row["term"]: row["estimate"] for row in actual} == {
        str(i): 3 for i in range(50)
    }


def test_streaming_daily_top_terms_within_error_bound(spark, data_dir):
    actual = group_rows(
        collect_dicts(live.approx_trending_terms(spark, data_dir)),
        lambda row: row["day"],
    )
    comments_by_day = group_rows(brute_force.comments(data_dir), day_of)
    assert actual.keys() <= comments_by_day.keys()
    for day, comments in comments_by_day.items():
        assert_close_ranking(
            actual[day], count_document_frequencies(comments), 10, 1000
        )


def test_merge_retains_heavy_hitters_that_never_rank_first_in_a_batch(spark):
    exact_counts, sketch_rows = Counter(), []
    for batch_id in range(8):
        batch_counts = {"steady": 9, **{f"burst-{batch_id}-{i}": 10 for i in range(2)}}
        exact_counts.update(batch_counts)
        rows = sketch_rows + [
            ("day", term, count, count) for term, count in batch_counts.items()
        ]
        merged_df = sketches.merge_heavy_hitters(
            spark.createDataFrame(rows, ["day", *sketches.HEAVY_HITTERS_SCHEMA]),
            ["day"],
            4,
        )
        sketch_rows = [tuple(row) for row in merged_df.collect()]
        assert len(sketch_rows) <= 4
    estimated_counts = Counter({term: estimate for _, term, _, estimate in sketch_rows})
    assert all(
        0 <= exact_counts[term] - estimated_counts[term] <= exact_counts.total() / 4
        for term in exact_counts
    )


def test_distinct_author_and_token_counts_within_error_bound(spark, data_dir):
    expected = group_rows(brute_force.comments(data_dir), lambda row: row["subreddit"])
    actual = collect_dicts(estimates.approx_distinct_authors(spark, data_dir))
    assert sorted(row["subreddit"] for row in actual) == sorted(expected)
    for row in actual:
        comments = expected[row["subreddit"]]
        assert row["comments"] == len(comments)
        assert_close_count(row["authors"], [comment["author"] for comment in comments])
        assert_close_count(row["tokens"], count_document_frequencies(comments))


def test_weekly_author_counts_within_error_bound(spark, data_dir):
    expected = group_rows(
        brute_force.comments(data_dir), lambda row: (row["subreddit"], day_of(row))
    )
    actual = collect_dicts(estimates.approx_weekly_authors(spark, data_dir))
    assert sorted((row["subreddit"], row["day"]) for row in actual) == sorted(expected)
    for row in actual:
        daily_groups = [
            expected[row["subreddit"], row["day"] - timedelta(days_ago)]
            for days_ago in range(7)
        ]
        assert row["week_comments"] == sum(map(len, daily_groups))
        assert_close_count(
            row["day_authors"], [comment["author"] for comment in daily_groups[0]]
        )
        assert_close_count(
            row["week_authors"],
            [comment["author"] for comments in daily_groups for comment in comments],
        )


def test_fetch_lag_percentiles_within_error_bound(spark, data_dir):
    expected = defaultdict(list)
    for kind in ("comments", "posts"):
        for item in brute_force.items(data_dir, kind):
            lag_ms = (
                item["fetched_at"] - to_utc_datetime(item["created_utc"])
            ) // timedelta(milliseconds=1)
            expected[kind, item["fetched_at"].date()].append(lag_ms)
    actual = collect_dicts(estimates.approx_fetch_lag(spark, data_dir))
    assert sorted((row["kind"], row["day"]) for row in actual) == sorted(expected)
    for row in actual:
        lags_ms = np.array(expected[row["kind"], row["day"]])
        assert (row["item_count"], row["max_ms"]) == (len(lags_ms), lags_ms.max())
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            assert (
                np.mean(lags_ms < estimate) - 0.005
                <= percentile / 100
                <= np.mean(lags_ms <= estimate) + 0.005
            )
