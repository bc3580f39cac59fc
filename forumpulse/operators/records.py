"""Serialize feed items as topic records, and partition, decode and compact those records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.json_values import variant_cast_sql, with_parsed_json
from forumpulse.operators.joins import lookup
from forumpulse.operators.offsets import created_ms
from forumpulse.operators.scans import with_row_index
from forumpulse.schemas import DELIVERY_SCHEMA
from forumpulse.scratch import materialize

TOPIC_PARTITIONS = 3


def partition_of(subreddit_col: str, num_partitions: int = TOPIC_PARTITIONS) -> Column:
    return F.pmod(F.hash(subreddit_col), F.lit(num_partitions))


def to_topic_records(
    deliveries: DataFrame,
    kind: str,
    num_partitions: int = TOPIC_PARTITIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert one feed's deliveries to topic records keyed by subreddit, with the whole item as the JSON payload.

    Columns in ``keep`` are passed through and excluded from the payload.
    """
    item = F.struct(
        *[name for name in deliveries.columns if name not in (*DELIVERY_SCHEMA, *keep)]
    )
    return deliveries.select(
        *keep,
        F.col("fetch_no").alias("record_no"),
        partition_of("subreddit", num_partitions).alias("partition_no"),
        F.col("fetched_at").alias("appended_at"),
        F.to_json(F.struct("subreddit")).alias("record_key"),
        F.to_json(item, {"ignoreNullFields": "false"}).alias("payload"),
        "id",
        "subreddit",
        "created_utc",
        F.lit(f"{kind}-subreddit").alias("source_partition"),
        created_ms().alias("offset_ms"),
    )


def decoded(records: DataFrame) -> DataFrame:
    """Add ``subreddit``, parsed from the record key, and the payload size as ``payload_bytes``."""
    return with_parsed_json(records, "record_key", ["subreddit"]).selectExpr(
        *records.columns,
        f"{variant_cast_sql('members.subreddit', 'string')} AS subreddit",
        "CAST(octet_length(payload) AS bigint) AS payload_bytes",
    )


def assign_partitions_and_offsets(
    items: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Assign topic partitions and offsets so that each subreddit is contiguous and chronological in one partition.

    Adds ``key_seq`` (1-based per subreddit), ``partition_no`` and ``log_offset`` (0-based per partition).
    """
    assigned_df = items.withColumn(
        "partition_no", partition_of("subreddit", num_partitions)
    )
    partition_cols = ["kind", "partition_no"]
    indexed_df = with_row_index(
        assigned_df, "place", [*partition_cols, "subreddit", "created_utc", "id"]
    )
    key_starts = materialize(
        indexed_df.groupBy(*partition_cols, "subreddit").agg(
            F.min("place").alias("run_start")
        )
    )
    # Small enough to broadcast: one row per topic and partition.
    partition_starts = F.broadcast(
        key_starts.groupBy(*partition_cols).agg(F.min("run_start").alias("log_start"))
    )
    joined_df = lookup(indexed_df, key_starts, [*partition_cols, "subreddit"]).join(
        partition_starts, partition_cols
    )
    return joined_df.selectExpr(
        *items.columns,
        "place - run_start + 1 AS key_seq",
        "partition_no",
        "place - log_start AS log_offset",
    )


def write_topic_partitions(df: DataFrame, path: str) -> None:
    """Write one Parquet directory per topic and partition, sorted by ``log_offset`` across ascending part files."""
    order_by = ["kind", "partition_no", "log_offset"]
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df.write.partitionBy("kind", "partition_no").parquet(path)


def compacted(records: DataFrame) -> DataFrame:
    """Return the latest record per key, unless it is a tombstone, with the number of records ``removed``."""
    latest = F.max_by(
        F.struct("record_no", "partition_no", "appended_at", "payload"), "record_no"
    )
    return (
        records.groupBy("record_key")
        .agg(latest.alias("latest"), (F.count("*") - 1).alias("removed"))
        .select("record_key", "latest.*", "removed")
        .where("payload IS NOT NULL")
    )
