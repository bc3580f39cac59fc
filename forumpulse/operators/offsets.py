"""Track consumer offsets per kind and case-sensitive subreddit, and filter consumed items on restart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.operators.joins import lookup
from forumpulse.operators.ranking import first_per_key, top_per_group
from forumpulse.operators.scans import with_preceding_max

OFFSET_KEY = ("kind", "subreddit")

# Maximum items the feed returns per request, which also limits the lookback on a cold start.
PAGE_LIMIT = 100


def created_ms() -> Column:
    return F.col("created_utc") * 1000


def check_page_limit(page_limit: int) -> None:
    if page_limit < 1:
        raise ValueError(f"the page limit must be at least 1, got {page_limit}")


def get_latest_page(items: DataFrame, page_limit: int = PAGE_LIMIT) -> DataFrame:
    """Return the latest items of each kind across all subreddits, with their ``rank``."""
    check_page_limit(page_limit)
    return top_per_group(
        items, ["kind"], [F.desc("created_utc"), F.desc("id")], page_limit
    )


def with_offset_status(deliveries: DataFrame, offsets: DataFrame) -> DataFrame:
    """Join batch or streaming deliveries to the offsets, adding ``last_created_ms``, ``verdict`` and ``kept``.

    The comparison is strict, so an item created in the same second as its offset is treated as a duplicate.
    """
    offset_ms = F.col("last_created_ms")
    status = (
        F.when(offset_ms.isNull(), "no_offset")
        .when(created_ms() > offset_ms, "newer")
        .when(created_ms() == offset_ms, "tie")
        .otherwise("older")
    )
    status_df = lookup(deliveries, offsets, OFFSET_KEY, "left").withColumn(
        "verdict", status
    )
    return status_df.withColumn("kept", F.col("verdict").isin("no_offset", "newer"))


def filter_unconsumed(deliveries: DataFrame, offsets: DataFrame) -> DataFrame:
    return (
        with_offset_status(deliveries, offsets)
        .where("kept")
        .select(*deliveries.columns)
    )


def get_latest_positions(deliveries: DataFrame) -> DataFrame:
    """Return composite offsets: the maximum (creation time, id) per key, as ``last_position``."""
    return deliveries.groupBy(*OFFSET_KEY).agg(
        F.max(F.struct("created_utc", "id")).alias("last_position")
    )


def filter_after_positions(deliveries: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep each item's first delivery after ``positions``; ``rescued`` flags those a time-only offset would drop."""
    unconsumed_df = (
        lookup(deliveries, positions, OFFSET_KEY, "left")
        .where("last_position IS NULL OR struct(created_utc, id) > last_position")
        .selectExpr(
            *deliveries.columns, "created_utc <=> last_position.created_utc AS rescued"
        )
    )
    return first_per_key(unconsumed_df, ["kind", "id"], "fetch_no")


def diff_offsets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each offset with its ``previous_ms`` and ``action`` (inserted, advanced or unchanged)."""
    previous_df = before.selectExpr(
        *OFFSET_KEY, "last_created_ms AS previous_ms", "true AS was_stored"
    )
    action = (
        F.when(F.col("was_stored").isNull(), "inserted")
        .when(F.expr("previous_ms <=> last_created_ms"), "unchanged")
        .otherwise("advanced")
    )
    joined_df = after.join(previous_df, list(OFFSET_KEY), "left")
    return joined_df.select(
        *OFFSET_KEY, "previous_ms", "last_created_ms", action.alias("action")
    )


def find_out_of_order_items(items: DataFrame) -> DataFrame:
    """Return items that arrived after a newer item with the same key. A restart in between would drop them."""
    running_max_df = with_preceding_max(
        items, "newest_before", F.col("created_utc"), OFFSET_KEY, ["fetch_no"]
    )
    return running_max_df.withColumn(
        "behind_seconds", F.expr("newest_before - created_utc")
    ).where("behind_seconds > 0")
