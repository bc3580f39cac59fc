"""Parse schemaless JSON payloads into typed rows and validate them.

Except for the reports at the end, all transforms are row-wise, parse each payload once, and support streaming.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.json_values import (
    is_not_null_sql,
    json_type,
    variant_cast_sql,
    with_parsed_json,
)
from forumpulse.functions.times import floor_divide, floor_to_multiple, utc_day
from forumpulse.operators.joins import lookup
from forumpulse.schemas import COMMENTS, POSTS, Schema
from forumpulse.scratch import materialize

# Payload keys required for indexing. Each must be present, but may be null.
REQUIRED_FIELDS = {
    COMMENTS: {
        "created_utc": "int",
        "subreddit": "string",
        "author": "string",
        "body": "string",
    },
    POSTS: {
        "created_utc": "int",
        "title": "string",
        "url": "string",
        "subreddit": "string",
        "id": "string",
    },
}

DEAD_LETTER_SCHEMA = {
    "record_no": "bigint",
    "payload": "string",
    "reason": "string",
    "bad_keys": "array<string>",
}


class InvalidRecordError(ValueError):
    """Raised when a record fails strict validation."""


def _matching_keys_sql(fields: Schema, predicate: Callable[[str], str]) -> str:
    # Avoid ``array_compact``, which would disable codegen for the predicates.
    key_exprs = ", ".join(
        f"if({predicate(name)}, '{name}', '')" for name in sorted(fields)
    )
    return f"array_remove(array({key_exprs}), '')"


def parse_records(
    records: DataFrame, fields: Schema, optional: Schema | None = None
) -> DataFrame:
    """Add each field as a typed column, null if missing or of the wrong type. Values are never coerced.

    Also adds the whole payload as the VARIANT ``json``; ``missing_keys`` and ``mistyped_keys``; and
    ``unreadable``, which is null for a JSON object and otherwise tombstone, malformed or not_object.
    ``optional`` fields become columns too, but are never reported as missing or mistyped.
    """
    all_fields = {**fields, **(optional or {})}
    parse_error_sql = """CASE WHEN payload IS NULL THEN 'tombstone'
                         WHEN NOT is_json THEN 'malformed'
                         WHEN members IS NULL THEN 'not_object' END"""
    casts = [
        f"{variant_cast_sql(f'members.{name}', sql_type)} AS {name}"
        for name, sql_type in all_fields.items()
    ]
    missing_sql = _matching_keys_sql(fields, lambda name: f"members.{name} IS NULL")
    mistyped_sql = _matching_keys_sql(
        fields, lambda name: f"{name} IS NULL AND {is_not_null_sql(f'members.{name}')}"
    )
    return (
        with_parsed_json(records, "payload", all_fields)
        .selectExpr("*", f"{parse_error_sql} AS unreadable", *casts)
        .selectExpr(
            "*", f"{missing_sql} AS missing_keys", f"{mistyped_sql} AS mistyped_keys"
        )
    )


def preview_urls() -> Column:
    """Extract the preview image source URLs from a parsed post, skipping images without one."""
    images = "try_variant_get(json, '$.preview.images', 'array<variant>')"
    sources = f"transform({images}, image -> variant_get(image, '$.source.url'))"
    return F.expr(
        f"coalesce(array_compact(transform({sources}, url -> {variant_cast_sql('url', 'string')})), array())"
    )


def validate_records(
    records: DataFrame, required: Schema, optional: Schema | None = None
) -> DataFrame:
    """Add the parsed fields, the rejection ``reason`` (null if valid) and ``bad_keys``."""
    return parse_records(records, required, optional).selectExpr(
        *records.columns,
        *{**required, **(optional or {})},
        """CASE WHEN unreadable IS NOT NULL THEN unreadable
                WHEN size(missing_keys) > 0 THEN 'missing_key'
                WHEN size(mistyped_keys) > 0 THEN 'wrong_type' END AS reason""",
        """CASE WHEN unreadable IS NOT NULL THEN array()
                WHEN size(missing_keys) > 0 THEN missing_keys
                ELSE mistyped_keys END AS bad_keys""",
    )


def with_document_identity(validated_df: DataFrame, kind: str) -> DataFrame:
    """Add ``doc_id`` and the deduplication key ``identity`` to validated records.

    Posts are keyed by id. Comments are keyed by payload hash, because their id is not a required field.
    """
    doc_id = F.sha2("payload", 256) if kind == COMMENTS else F.col("id")
    keyed_df = validated_df.withColumn(
        "doc_id", F.when(F.col("reason").isNull(), doc_id)
    )
    return keyed_df.withColumn(
        "identity", F.expr("nvl(concat('=', doc_id), concat('#', record_no))")
    )


def payload_if_invalid() -> Column:
    """Return the payload for dead-lettering if the record failed validation, otherwise null."""
    return F.when(F.col("reason").isNotNull(), F.col("payload"))


def refused(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, in the dead-letter schema."""
    return validated_df.where("reason IS NOT NULL").select(*DEAD_LETTER_SCHEMA)


def require_valid(validated_df: DataFrame) -> None:
    """Enforce strict validation by raising :class:`InvalidRecordError` for the first invalid record, if any."""
    first_invalid = refused(validated_df).drop("payload").orderBy("record_no").first()
    if first_invalid:
        keys_suffix = (
            f" ({', '.join(first_invalid.bad_keys)})" if first_invalid.bad_keys else ""
        )
        raise InvalidRecordError(
            f"record {first_invalid.record_no} is invalid: {first_invalid.reason}{keys_suffix}"
        )


def batch_outcomes(validated_df: DataFrame, interval_seconds: int) -> DataFrame:
    """Report the strict validation status per append-time interval. One invalid record fails the whole batch."""
    batch_start = F.timestamp_micros(
        floor_to_multiple(F.unix_micros("appended_at"), interval_seconds * 1_000_000)
    )
    invalid_record_no = F.when(F.col("reason").isNotNull(), F.col("record_no"))
    return (
        validated_df.select(
            batch_start.alias("batch_start"), invalid_record_no.alias("invalid")
        )
        .groupBy("batch_start")
        .agg(
            F.count("*").alias("records"),
            F.count("invalid").alias("invalid_records"),
            F.min("invalid").alias("first_invalid"),
        )
        .withColumn("status", F.expr("if(invalid_records > 0, 'failed', 'accepted')"))
    )


def daily_outcome_counts(records: DataFrame, kind: str) -> DataFrame:
    """Count the ``records`` an indexer quarantines, skips and indexes, per UTC append date."""
    has_content = F.col("body").isNotNull() if kind == COMMENTS else F.lit(True)
    outcome = (
        F.when(F.col("reason").isNotNull(), "quarantined")
        .when(has_content, "usable")
        .otherwise("without_body")
    )
    day = utc_day(floor_divide(F.unix_micros("appended_at"), 1_000_000))
    counts_df = (
        with_document_identity(validate_records(records, REQUIRED_FIELDS[kind]), kind)
        .groupBy("identity", day.alias("day"), outcome.alias("fate"))
        .agg(F.count("*").alias("copies"), F.min("record_no").alias("first"))
    )
    # A document has at most one row per calendar day, which bounds the window partition size.
    is_indexed = (F.col("fate") == "usable") & (
        F.col("first") == F.min("first").over(Window.partitionBy("identity"))
    )
    return (
        counts_df.withColumn("is_indexed", is_indexed)
        .groupBy("day")
        .agg(
            F.sum("copies").alias("records"),
            F.expr("sum(if(fate = 'quarantined', copies, 0)) AS quarantined"),
            F.expr("sum(if(fate = 'without_body', copies, 0)) AS without_body"),
            F.expr(
                "sum(if(fate = 'usable', copies, 0)) - count_if(is_indexed) AS repeats"
            ),
            F.count_if("is_indexed").alias("indexed"),
        )
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile object payloads: frequency and first/last seen per ``topic``, top-level ``field`` and ``json_type``."""
    objects_df = with_parsed_json(records, "payload").where("members IS NOT NULL")
    fields_df = objects_df.selectExpr(
        "topic", "appended_at", "posexplode_outer(members) AS (place, field, value)"
    )
    stats_df = materialize(
        fields_df.groupBy("topic", "field", json_type("value").alias("json_type")).agg(
            F.count("*").alias("records"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
            # Count each object at its first field to avoid parsing the topic again for the total.
            F.expr("count_if(coalesce(place, 0) = 0) AS objects_begun"),
        )
    )
    totals_df = stats_df.groupBy("topic").agg(F.sum("objects_begun").alias("objects"))
    return lookup(stats_df.where("field IS NOT NULL"), totals_df, ["topic"]).selectExpr(
        "topic",
        "field",
        "json_type",
        "records",
        "records / objects AS share",
        "first_seen",
        "last_seen",
    )
