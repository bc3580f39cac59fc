"""Approximate aggregates using mergeable, bounded-size sketches, for datasets too large to count exactly."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.times import floor_divide, utc_day
from forumpulse.operators.ranking import top_per_group

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# Number of terms in each task's sketch. The count error is at most the task's total count / TRACKED_TERMS.
TRACKED_TERMS = 8000

DAILY_AUTHORS_SCHEMA = {
    "subreddit": "string",
    "day": "date",
    "comments": "bigint",
    "authors": "binary",
}
HEAVY_HITTERS_SCHEMA = {"term": "string", "credit": "bigint", "estimate": "bigint"}


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a string column's non-null values."""
    # Hash the values first, because the sketch would otherwise skip empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_BITS
    )


def distinct_authors_and_terms(
    comments: DataFrame, terms: Column, group_col: str
) -> DataFrame:
    """Return the exact ``comments`` count and approximate distinct ``authors`` and ``terms`` counts per group."""
    terms_df = comments.select(
        group_col,
        "author",
        F.posexplode_outer(F.array_distinct(terms)).alias("place", "term"),
    )
    is_first_row = F.coalesce("place", F.lit(0)) == 0
    return (
        terms_df.withColumn("author", F.when(is_first_row, F.col("author")))
        .groupBy(group_col)
        .agg(
            F.count_if(is_first_row).alias("comments"),
            F.hll_sketch_estimate(distinct_sketch("author")).alias("authors"),
            F.hll_sketch_estimate(distinct_sketch("term")).alias("terms"),
        )
    )


def daily_author_sketches(comments: DataFrame) -> DataFrame:
    """Return one :data:`DAILY_AUTHORS_SCHEMA` row per subreddit and UTC day."""
    return comments.groupBy("subreddit", utc_day("created_utc").alias("day")).agg(
        F.count("*").alias("comments"), distinct_sketch("author").alias("authors")
    )


def rolling_authors(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct authors per day, and add comment counts and author estimates over the trailing ``days``."""
    window = (
        Window.partitionBy("subreddit")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "subreddit",
        "day",
        F.sum("comments").over(window).alias("period_comments"),
        F.hll_sketch_estimate("authors").alias("day_authors"),
        F.hll_sketch_estimate(F.hll_union_agg("authors").over(window)).alias(
            "period_authors"
        ),
    )


def lag_percentiles(items: DataFrame) -> DataFrame:
    """Estimate percentiles of ingestion lag (creation to arrival, in ms) per kind and UTC arrival date."""
    fetched_micros = F.unix_micros("fetched_at")
    lags_df = items.select(
        "kind",
        utc_day(floor_divide(fetched_micros, 1_000_000)).alias("day"),
        (floor_divide(fetched_micros, 1000) - F.col("created_utc") * 1000).alias("lag"),
    )
    stats_df = lags_df.groupBy("kind", "day").agg(
        F.count("*").alias("item_count"),
        F.max("lag").alias("max_ms"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("p"),
    )
    return stats_df.selectExpr(
        "* EXCEPT (p)", "p[0] AS p50_ms", "p[1] AS p95_ms", "p[2] AS p99_ms"
    )


def frequent_terms(
    documents: DataFrame, terms: Column, limit: int, capacity: int = TRACKED_TERMS
) -> DataFrame:
    """Return the top terms by document frequency, with their ``rank`` and a lower-bound ``estimate``.

    Each task keeps one sketch of ``capacity`` terms, as in :func:`merge_heavy_hitters`. Only sketches are shuffled.
    """
    capacity = max(capacity, limit)

    def build_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = []
        for batch in batches:
            values, counts = pc.value_counts(batch["terms"].flatten()).flatten()
            merged = pa.concat_tables(
                [
                    *sketch,
                    pa.table([values, counts, counts], list(HEAVY_HITTERS_SCHEMA)),
                ]
            )
            totals = merged.group_by("term", use_threads=False).aggregate(
                [("credit", "sum"), ("estimate", "sum")]
            )
            order_by = [
                ("credit_sum", "descending"),
                ("estimate_sum", "descending"),
                ("term", "ascending"),
            ]
            top_terms = totals.sort_by(order_by)[:capacity]
            decrement = top_terms["credit_sum"][-1] if len(totals) > capacity else 0
            columns = [
                top_terms["term"],
                pc.subtract(top_terms["credit_sum"], decrement),
                top_terms["estimate_sum"],
            ]
            sketch = [pa.table(columns, list(HEAVY_HITTERS_SCHEMA))]
        for table in sketch:
            yield from table.drop_columns("credit").to_batches()

    terms_df = documents.select(F.array_distinct(terms).alias("terms"))
    sketches = terms_df.mapInArrow(build_sketch, "term string, estimate bigint")
    estimates = sketches.groupBy("term").agg(F.sum("estimate").alias("estimate"))
    return top_per_group(estimates, [], [F.desc("estimate"), "term"], limit)


def merge_heavy_hitters(
    sketches: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    """Merge :data:`HEAVY_HITTERS_SCHEMA` rows into at most ``capacity`` per group. Exact counts are valid input.

    This is the Misra-Gries merge of Agarwal et al., "Mergeable Summaries" (2012): when a sketch is full,
    the smallest retained ``credit`` is subtracted from every term. ``estimate`` counts the occurrences seen
    while the term was tracked, and undercounts by at most the group's total divided by the capacity.
    """
    totals_df = sketches.groupBy(*keys, "term").agg(
        F.sum("credit").alias("credit"), F.sum("estimate").alias("estimate")
    )
    top_terms = top_per_group(
        totals_df, keys, [F.desc("credit"), F.desc("estimate"), "term"], capacity
    )
    decrement = F.max(
        F.when(F.col("rank") == capacity, F.col("credit")).otherwise(0)
    ).over(Window.partitionBy(*keys))
    return top_terms.select(
        *keys, "term", (F.col("credit") - decrement).alias("credit"), "estimate"
    )
