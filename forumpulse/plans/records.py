"""Plans for topic and feed records: typed tables, dead letters, field profiling, timestamps and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions import times
from forumpulse.operators import archives, payloads, records
from forumpulse.plans.shared import parses_payloads
from forumpulse.schemas import (
    COMMENT_FIELDS,
    COMMENTS,
    POST_FIELDS,
    POSTS,
    RECORD_SCHEMA,
    Schema,
)
from forumpulse.scratch import create_scratch_folder
from forumpulse.sinks.exports import (
    export_comments,
    read_exported_comments,
    write_typed_records,
)
from forumpulse.sinks.tables import BatchLog
from forumpulse.sources.tables import (
    union_kinds,
    read_all_items,
    read_comments,
    read_items,
    read_topic,
    read_topic_for_parsing,
)
from forumpulse.streaming.indexing import BATCH_INTERVAL_SECONDS


def _read_validated_records(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return payloads.validate_records(
        read_topic_for_parsing(spark, data_dir, kind), payloads.REQUIRED_FIELDS[kind]
    )


def _write_and_read_typed_records(
    spark: SparkSession, data_dir: str, kind: str, fields: Schema, *extras: Column | str
) -> DataFrame:
    output_dir = f"{create_scratch_folder(spark, 'typed')}/{kind}"
    return write_typed_records(
        read_topic_for_parsing(spark, data_dir, kind), fields, extras, output_dir
    ).typed


@parses_payloads
def parse_comment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the comments topic into a typed table, listing each record's missing and mistyped keys."""
    return _write_and_read_typed_records(
        spark, data_dir, COMMENTS, COMMENT_FIELDS, "missing_keys", "mistyped_keys"
    )


@parses_payloads
def parse_post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the posts topic into a typed table, including each post's preview image URLs."""
    return _write_and_read_typed_records(
        spark,
        data_dir,
        POSTS,
        POST_FIELDS,
        payloads.preview_urls().alias("preview_urls"),
    )


def post_preview_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested post previews to one row per image variant."""
    return archives.explode_image_variants(
        read_items(spark, data_dir, POSTS, "preview")
    )


@parses_payloads
def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records the indexers would reject to a dead-letter table, with the reason and the invalid keys."""
    table = BatchLog(
        spark,
        create_scratch_folder(spark, "dead-letters"),
        {"topic": "string", **payloads.DEAD_LETTER_SCHEMA},
    )
    table.append(
        0,
        union_kinds(
            lambda kind: payloads.refused(
                _read_validated_records(spark, data_dir, kind)
            ),
            "topic",
        ),
    )
    return table.read()


@parses_payloads
def strict_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which indexer micro-batches would fail if one invalid record failed the whole batch."""
    return union_kinds(
        lambda kind: payloads.batch_outcomes(
            _read_validated_records(spark, data_dir, kind), BATCH_INTERVAL_SECONDS[kind]
        ),
        "topic",
    )


@parses_payloads
def index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile topic record counts with indexed document counts, per topic and day."""
    return union_kinds(
        lambda kind: payloads.daily_outcome_counts(
            read_topic_for_parsing(spark, data_dir, kind), kind
        ),
        "topic",
    )


@parses_payloads
def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's payload fields: observed JSON types, frequency, and first and last seen times."""
    return payloads.profile_fields(
        union_kinds(lambda kind: read_topic_for_parsing(spark, data_dir, kind), "topic")
    )


def compact_comment_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the comments topic (latest record per key) and read it back."""
    compacted_topic = BatchLog(
        spark,
        create_scratch_folder(spark, "compacted"),
        {**RECORD_SCHEMA, "removed": "bigint"},
    )
    latest_records = records.compacted(read_topic(spark, data_dir, COMMENTS))
    compacted_topic.append(0, latest_records)
    return compacted_topic.read().select(latest_records.columns)


def rome_wall_clock(
    spark: SparkSession, data_dir: str, zone: str = times.DISPLAY_ZONE
) -> DataFrame:
    """Return each item's creation timestamp and its local time in ``zone``, flagging ambiguous local times."""
    return read_all_items(spark, data_dir, "created_utc").select(
        "kind",
        "id",
        F.timestamp_seconds("created_utc").alias("created_at"),
        times.format_local_time("created_utc", zone).alias("local_text"),
        times.offset_text("created_utc", zone).alias("offset_text"),
        (times.offset_seconds("created_utc", zone) / 60)
        .cast("int")
        .alias("offset_minutes"),
        times.is_ambiguous("created_utc", zone).alias("ambiguous"),
    )


def comment_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all comments as JSON Lines and read back each raw line with its parsed values."""
    path = f"{create_scratch_folder(spark, 'export')}/comments"
    export_comments(
        read_comments(spark, data_dir, "created_utc", "subreddit", "author", "body"),
        path,
    )
    return read_exported_comments(spark, path)
