"""Activity reports: time histograms, subreddit summaries and thread metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.operators import activity, threads
from forumpulse.schemas import COMMENTS, POSTS
from forumpulse.sources.tables import (
    union_kinds,
    read_comments,
    read_documents,
    read_items,
)


def hourly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments and posts per UTC hour, including empty hours, with running totals."""
    return activity.hourly_series(
        union_kinds(lambda kind: read_documents(spark, data_dir, kind, "created_utc")),
        "kind",
    )


def daily_histogram_rome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments and authors per subreddit and Europe/Rome calendar day (23 to 25 hours due to DST)."""
    return activity.local_daily_counts(
        read_comments(spark, data_dir, "subreddit", "author", "created_utc")
    )


def subreddit_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each subreddit's volume, distinct authors, average comment score and active period."""
    columns = ["subreddit", "author", "score", "created_utc"]
    return activity.subreddit_totals(
        union_kinds(lambda kind: read_documents(spark, data_dir, kind, *columns))
    )


def trending_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten posts with the most comments for each day."""
    return activity.top_threads_by_day(
        read_comments(spark, data_dir, "link_id", "author", "created_utc"),
        read_items(spark, data_dir, POSTS, "title", "subreddit"),
    )


def thread_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's topmost known ancestor and its depth below it. Includes comments without a body."""
    return threads.compute_depths(read_items(spark, data_dir, COMMENTS, "parent_id"))


def thread_branch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for each comment's full reply subtree. Includes comments without a body."""
    return threads.compute_branch_sizes(
        read_items(spark, data_dir, COMMENTS, "parent_id", "score")
    )
