"""Approximate reports that use sketches to keep shuffles small regardless of history size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.functions.text import tokens
from forumpulse.operators import sketches
from forumpulse.scratch import create_scratch_folder
from forumpulse.sinks.tables import BatchLog
from forumpulse.sources.tables import read_all_items, read_comments


def approx_top_terms(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Estimate which tokens occur in the most comments, using a frequent-items sketch."""
    ranked = sketches.frequent_terms(
        read_comments(spark, data_dir, "body"), tokens("body"), size
    )
    return ranked.selectExpr("rank", "term AS token", "estimate")


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors and tokens per subreddit."""
    comments = read_comments(spark, data_dir, "subreddit", "author", "body")
    estimates = sketches.distinct_authors_and_terms(
        comments, tokens("body"), "subreddit"
    )
    return estimates.withColumnRenamed("terms", "tokens")


def approx_weekly_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one author sketch per subreddit and day, then estimate daily and weekly distinct authors."""
    sketch_table = BatchLog(
        spark,
        create_scratch_folder(spark, "daily-authors"),
        sketches.DAILY_AUTHORS_SCHEMA,
    )
    comments = read_comments(spark, data_dir, "subreddit", "author", "created_utc")
    sketch_table.append(0, sketches.daily_author_sketches(comments))
    weekly = sketches.rolling_authors(sketch_table.read(), days=7)
    return weekly.withColumnsRenamed(
        {"period_comments": "week_comments", "period_authors": "week_authors"}
    )


def approx_fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between an item's creation and its first fetch."""
    return sketches.lag_percentiles(
        read_all_items(spark, data_dir, "fetched_at", "created_utc")
    )
