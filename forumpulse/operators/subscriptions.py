"""Subscription lists that select the subreddits to ingest, one for posts and one for comments.

An entry applies only to its own kind, ignoring case and surrounding spaces. ``all`` is a wildcard for every
subreddit, and a kind with no entries is disabled.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.operators.joins import Lookup
from forumpulse.schemas import COMMENTS, KINDS, POSTS

log = logging.getLogger(__name__)

ALL_SUBREDDITS = "all"


def from_lists(
    spark: SparkSession, comments: Iterable[str] = (), posts: Iterable[str] = ()
) -> DataFrame:
    """Create a subscriptions DataFrame from lists of subreddit names for comments and posts."""
    entries = [{"kind": COMMENTS, "subreddit": name} for name in comments]
    entries += [{"kind": POSTS, "subreddit": name} for name in posts]
    schema = pa.schema({"kind": pa.string(), "subreddit": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(entries, schema))


def _normalize_subscriptions(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.where(F.col("kind").isin(*KINDS)).selectExpr(
        "kind", "lower(trim(subreddit)) AS _name"
    )


class SubscriptionFilter:
    """A subscription lookup that is built once and can be reused across DataFrames."""

    def __init__(self, subscriptions: DataFrame):
        entries = _normalize_subscriptions(subscriptions).distinct()
        wildcard_kinds = (
            entries.where(F.col("_name") == ALL_SUBREDDITS)
            .agg(F.collect_set("kind"))
            .first()[0]
        )
        self.restricted_kinds = [kind for kind in KINDS if kind not in wildcard_kinds]
        self.names = Lookup(
            entries.withColumn("_named", F.lit(True)), ["kind", "_name"]
        )


def with_selection(
    df: DataFrame, subscriptions: DataFrame | SubscriptionFilter
) -> DataFrame:
    """Add ``selected_by`` (name, all or none) to a batch or streaming DataFrame with ``kind`` and ``subreddit``."""
    subs = (
        subscriptions
        if isinstance(subscriptions, SubscriptionFilter)
        else SubscriptionFilter(subscriptions)
    )
    joined_df = subs.names.join(df.withColumn("_name", F.lower("subreddit")), "left")
    # With no restricted kinds this is never "none", so Spark can eliminate the join if a query only checks for that.
    reason = (
        F.when(F.col("_named"), "name")
        .when(F.col("kind").isin(subs.restricted_kinds), "none")
        .otherwise("all")
    )
    selected_by = F.when(F.col("kind").isin(*KINDS), reason).otherwise("none")
    return joined_df.select(*df.columns, selected_by.alias("selected_by"))


def filter_subscribed(
    df: DataFrame, subscriptions: DataFrame | SubscriptionFilter
) -> DataFrame:
    return (
        with_selection(df, subscriptions)
        .where("selected_by != 'none'")
        .drop("selected_by")
    )


def requested_names(subscriptions: DataFrame) -> DataFrame:
    """Return the distinct lowercase subreddit names on either list, with ``for_posts`` and ``for_comments`` flags."""
    explicit_df = _normalize_subscriptions(subscriptions).where(
        ~F.col("_name").isin("", ALL_SUBREDDITS)
    )
    return explicit_df.groupBy(F.col("_name").alias("subreddit")).agg(
        F.bool_or(F.col("kind") == POSTS).alias("for_posts"),
        F.bool_or(F.col("kind") == COMMENTS).alias("for_comments"),
    )


def audit_subscriptions(subscriptions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count distinct posts and comments per requested subreddit, and flag those with data as ``readable``."""
    items = deliveries.select(
        "kind", "id", F.lower("subreddit").alias("subreddit")
    ).distinct()
    counts_df = items.groupBy("subreddit").agg(
        F.count_if(F.col("kind") == POSTS).alias("posts"),
        F.count_if(F.col("kind") == COMMENTS).alias("comments"),
    )
    return (
        requested_names(subscriptions)
        .join(counts_df, "subreddit", "left")
        .fillna(0, ["posts", "comments"])
        .withColumn("readable", F.expr("posts + comments > 0"))
    )


def find_subreddits_without_data(
    subscriptions: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return requested subreddits with no data. Cheaper than :func:`audit_subscriptions`, as it skips the counts."""
    observed_df = deliveries.select(F.lower("subreddit").alias("subreddit")).distinct()
    return requested_names(subscriptions).join(observed_df, "subreddit", "left_anti")


def warn_subreddits_without_data(missing_df: DataFrame) -> None:
    """Log a warning per subreddit. Not an error, since a subreddit can be created or made public while a job runs."""
    for row in missing_df.select("subreddit").toLocalIterator():
        log.warning(
            "Nothing can be read from subreddit %r; it may be private or not exist",
            row.subreddit,
        )
