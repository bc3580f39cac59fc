"""Feed-to-topic ingestion plans: subscriptions, offsets, ordering and the ingest job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.operators import offsets, records, subscriptions
from forumpulse.schemas import FEED_TABLES
from forumpulse.scratch import materialize, create_scratch_folder
from forumpulse.sinks.indexes import FeedArchive
from forumpulse.sources.replay import replay_feeds, stream_in_place
from forumpulse.sources.tables import (
    union_kinds,
    read_all_items,
    read_deliveries,
    read_feed,
    read_table,
)
from forumpulse.streaming.ingest import FeedIngest, OffsetStore
from forumpulse.streaming.stages import drain, run_stages


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into their topics, skipping unsubscribed or already consumed items, and return the records."""
    job = FeedIngest(spark, create_scratch_folder(spark, "ingest"))
    job.offsets.seed(read_table(spark, data_dir, "stored_offsets"))
    feeds = replay_feeds(spark, data_dir)
    run_stages(
        job.stages(feeds, read_table(spark, data_dir, "subscriptions")), *feeds.values()
    )
    return job.read().selectExpr(
        "topic",
        "id",
        "record_no AS fetch_no",
        "record_key",
        "source_partition",
        "offset_ms",
        "payload",
    )


def backfill_newest(
    spark: SparkSession, data_dir: str, page_limit: int = offsets.PAGE_LIMIT
) -> DataFrame:
    """Return the initial backfill: the latest page of subscribed posts and of subscribed comments."""
    items = read_all_items(spark, data_dir, "subreddit", "created_utc")
    subscribed = subscriptions.filter_subscribed(
        items, read_table(spark, data_dir, "subscriptions")
    )
    return offsets.get_latest_page(subscribed, page_limit).select(
        "kind", "rank", "id", "subreddit", "created_utc"
    )


def select_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subreddit's feed volume, whether the subscriptions select it, and by which rule."""
    volumes = (
        read_deliveries(spark, data_dir, "subreddit")
        .groupBy("kind", "subreddit")
        .agg(
            F.count("*").alias("feed_rows"), F.count_distinct("id").alias("item_count")
        )
    )
    return subscriptions.with_selection(
        volumes, read_table(spark, data_dir, "subscriptions")
    ).selectExpr(
        "kind",
        "subreddit",
        "selected_by != 'none' AS selected",
        "selected_by",
        "feed_rows",
        "item_count",
    )


def source_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed items for each subscribed subreddit and log a warning for those with no data."""
    requested = read_table(spark, data_dir, "subscriptions")
    audited = materialize(
        subscriptions.audit_subscriptions(
            requested, read_deliveries(spark, data_dir, "subreddit")
        )
    )
    subscriptions.warn_subreddits_without_data(audited.where("NOT readable"))
    return audited


def unified_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds into one archive of each item's latest state and return its contents."""
    archive = FeedArchive(spark, create_scratch_folder(spark, "archive"))
    archive.rebuild(union_kinds(lambda kind: read_feed(spark, data_dir, kind)))
    return archive.read()


def offset_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert offsets from both feeds and report whether each was inserted, advanced or unchanged."""
    stored_offsets = read_table(spark, data_dir, "stored_offsets")
    store = OffsetStore(spark, create_scratch_folder(spark, "offsets"))
    store.seed(stored_offsets)
    columns = ["subreddit", "created_utc"]
    drain(
        store.stages(
            union_kinds(
                lambda kind: stream_in_place(
                    spark, data_dir, FEED_TABLES[kind], columns
                )
            )
        )
    )
    return offsets.diff_offsets(stored_offsets, store.read())


def restart_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether offset-based deduplication would keep each delivery after a restart, and why."""
    deliveries = read_deliveries(spark, data_dir, "subreddit", "created_utc").distinct()
    classified = offsets.with_offset_status(
        deliveries, read_table(spark, data_dir, "stored_offsets")
    )
    return classified.withColumn("created_ms", offsets.created_ms()).select(
        "kind",
        "fetch_no",
        "id",
        "subreddit",
        "created_ms",
        "last_created_ms",
        "verdict",
        "kept",
    )


def keyed_order_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each topic as three partitions, ordered by event time within each subreddit, and read them back."""
    partitioned = records.assign_partitions_and_offsets(
        read_all_items(spark, data_dir, "subreddit", "created_utc").drop("fetch_no")
    )
    path = f"{create_scratch_folder(spark, 'ordered')}/topics"
    records.write_topic_partitions(partitioned, path)
    return (
        spark.read.schema(partitioned.schema).parquet(path).select(partitioned.columns)
    )


def key_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that arrived out of event-time order within their subreddit, with their lag in seconds."""
    late_items = offsets.find_out_of_order_items(
        read_all_items(spark, data_dir, "subreddit", "created_utc")
    )
    return late_items.select(
        "kind",
        "id",
        "subreddit",
        "fetch_no",
        "created_utc",
        "newest_before",
        "behind_seconds",
    )
