"""Tests for the generic operators on skewed input spread across many partitions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forumpulse.operators import bags, joins, scans, threads
from forumpulse.operators.activity import hourly_series
from forumpulse.operators.components import component_leaders
from forumpulse.operators.ranking import top_per_group
from forumpulse.session import BROADCAST_BYTES, overridden
from forumpulse.streaming.stages import Stage, drain
from tests.building import LandingFolder
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share one hot key and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 9 > 0 THEN string(id % 301) END AS key"
    return spark.range(3000).selectExpr("id", key_expr, "hash(id) % 100 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("nothing_is_small")
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), ("absent", 4), (None, 5)],
        "key string, extra int",
    )
    assert collect_sorted_tuples(
        joins.lookup(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(skewed.join(lookup_df, "key", how))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("hot_key", ["hot", None])
def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed, hot_key):
    facts_df = skewed.replace({"hot": hot_key}, subset="key")
    joined_df = joins.lookup(
        facts_df, spark.createDataFrame([("hot",)], "key string"), ["key"], "left"
    )
    assert (
        max(
            row_count
            for _, row_count in joined_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 3000 / 4
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_salted_lookup_supports_streaming_input(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "in", {"key": "string", "id": "bigint"})
    landing.add(*[{"key": "ab"[i % 2], "id": i} for i in range(20)])
    joined_df = joins.lookup(
        landing.stream(),
        spark.createDataFrame([("a", 1)], "key string, extra int"),
        ["key"],
        "left",
    )
    actual = []
    drain(
        [
            Stage(
                joined_df,
                lambda batch_df, _: actual.extend(
                    collect_sorted_tuples(batch_df.drop("id"))
                ),
                str(tmp_path / "checkpoint"),
            )
        ]
    )
    assert actual == [("a", 1)] * 10 + [("b", None)] * 10


@pytest.mark.parametrize("how", ["inner", "left"])
def test_term_lookup_with_partial_broadcast_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(200).selectExpr("string(id) AS term", "ln(id + 1) AS idf")
    occurrences_df = skewed.withColumnRenamed("key", "term")
    with overridden(spark, {BROADCAST_BYTES.key: "2000"}):
        assert (
            1500
            < joins.size_in_bytes(
                lookup_df.where(joins.build_frequent_row_filter(lookup_df, "idf"))
            )
            <= 2000
        )
        joined_df = joins.TermLookup(lookup_df).join(occurrences_df, how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        occurrences_df.join(lookup_df, "term", how)
    )


@pytest.mark.parametrize("generated_code", ["true", "false"])
def test_term_counts_and_positions_for_empty_short_and_very_long_documents(
    spark, generated_code
):
    term_lists = [[], ["b", "a", "b"], [str(i * 7 % 30_011) for i in range(100_000)]]
    expected_positions = defaultdict(list)
    for key, terms in enumerate(term_lists):
        for position, term in enumerate(terms):
            expected_positions[key, len(terms), term].append(position)
    expected_counts = {
        (key, term, len(positions))
        for (key, _, term), positions in expected_positions.items()
    }

    documents_df = spark.createDataFrame(
        list(enumerate(term_lists)), "key int, terms array<string>"
    )
    with overridden(spark, {"spark.sql.codegen.wholeStage": generated_code}):
        actual_counts = collect_sorted_tuples(
            bags.term_counts(documents_df, F.col("terms"), ["key"])
        )
        actual_positions = collect_sorted_tuples(
            bags.term_positions(documents_df, "terms", ["key"])
        )
    assert [row for row in actual_counts if row[1] is None] == [
        (0, None, 0),
        (1, None, 0),
        (2, None, 0),
    ]
    assert [row for row in actual_counts if row[1] is not None] == sorted(
        expected_counts
    )
    assert actual_positions == sorted(
        (*entry, positions) for entry, positions in expected_positions.items()
    )


def test_size_in_bytes_accounts_for_long_and_nested_values(spark):
    assert joins.size_in_bytes(spark.range(0)) == 0
    wide_df = spark.range(10).selectExpr(
        "repeat('é', 500) AS text", "array_repeat('abcd', 250) AS list"
    )
    assert 20_000 <= joins.size_in_bytes(wide_df) <= 40_000


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.usefixtures("nothing_is_small")
def test_prefix_scans_match_window_aggregates(skewed, keys):
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_df = scans.with_preceding_sum(skewed, "result", F.col("value"), keys, ["id"])
    assert collect_sorted_tuples(sum_df) == collect_sorted_tuples(
        skewed.select("*", F.coalesce(F.sum("value").over(preceding_window), F.lit(0)))
    )
    max_df = scans.with_preceding_max(skewed, "result", F.col("value"), keys, ["id"])
    assert collect_sorted_tuples(max_df) == collect_sorted_tuples(
        skewed.select("*", F.max("value").over(preceding_window))
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_row_index_matches_zero_based_row_number(skewed):
    expected_df = skewed.select(
        "*", F.row_number().over(Window.orderBy("key", "id")) - 1
    )
    assert collect_sorted_tuples(
        scans.with_row_index(skewed, "place", ["key", "id"])
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("size", [3, 1200])
def test_top_per_group_matches_window_ranking(skewed, size):
    ranked_df = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    expected_df = ranked_df.where(f"rank <= {size}")
    assert collect_sorted_tuples(
        top_per_group(skewed, ["key"], ["value", "id"], size)
    ) == collect_sorted_tuples(expected_df)


def test_connected_components_of_long_paths_cycles_and_separate_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [("x", a, b) for a, b in zip(path, path[1:])]
    edges += [
        ("y", 1, 2),
        ("y", 2, 3),
        ("y", 3, 1),
        ("y", 2, 1),
        ("y", 9, 8),
        ("y", 5, 5),
    ]
    components_df = component_leaders(
        spark.createDataFrame(edges, "graph string, a int, b int"), "a", "b", ["graph"]
    )
    expected = [("x", node, 0, 60) for node in range(60)]
    expected += [("y", node, 1, 3) for node in (1, 2, 3)] + [
        ("y", node, 8, 2) for node in (8, 9)
    ]
    assert (
        collect_sorted_tuples(
            components_df.select("graph", "node", "leader", "members")
        )
        == expected
    )


def test_threads_with_deep_chain_and_cycles(spark):
    depth = 300
    rows = [("0", "t3_post", 1)] + [
        (str(i), f"t1_{i - 1}", 1) for i in range(1, depth + 1)
    ]
    rows += [
        ("self", "t1_self", 1),
        ("a", "t1_b", 1),
        ("b", "t1_a", 1),
        ("under", "t1_a", 1),
    ]
    comments_df = spark.createDataFrame(
        rows, "id string, parent_id string, score bigint"
    )

    expected_depths = [(str(i), "0", i, "attached") for i in range(depth + 1)]
    expected_depths += [
        (comment_id, None, None, "cycle") for comment_id in ("self", "a", "b", "under")
    ]
    assert collect_sorted_tuples(threads.compute_depths(comments_df)) == sorted(
        expected_depths
    )
    descendant_counts = {str(i): depth - i for i in range(depth + 1)}
    expected_branches = [
        (key, min(n, 1), n, n, n + 1) for key, n in descendant_counts.items()
    ]
    assert collect_sorted_tuples(threads.compute_branch_sizes(comments_df)) == sorted(
        expected_branches
    )


def test_hourly_series_fills_multi_year_gap_before_epoch(spark):
    hours = 25_000
    rows = [("a", -hours * 3600 + 1), ("a", -1), ("a", -2)]
    documents_df = spark.createDataFrame(rows, "kind string, created_utc bigint")
    series_df = hourly_series(documents_df, "kind").select(
        F.unix_seconds("hour_start"), "documents", "running_total"
    )
    expected = [
        (-hours * 3600, 1, 1),
        *[(hour * 3600, 0, 1) for hour in range(1 - hours, -1)],
        (-3600, 2, 3),
    ]
    assert collect_sorted_tuples(series_df) == expected
