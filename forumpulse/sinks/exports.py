"""One-off exports into new folders."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.times import format_local_time
from forumpulse.operators import payloads
from forumpulse.schemas import Schema, to_ddl
from forumpulse.session import overridden
from forumpulse.sources.folders import FORMAT_OPTIONS

COMMENT_EXPORT_SCHEMA = dict.fromkeys(
    ["id", "created_utc", "subreddit", "author", "body"], "string"
)

# With dozens of fields, whole-stage codegen would produce a method too large for the JVM to JIT-compile.
_WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def export_comments(comments: DataFrame, path: str) -> None:
    """Write comments as JSON Lines, with explicit nulls and UTC timestamps formatted as ``yyyy-MM-dd HH:mm:ss``."""
    documents = comments.withColumn(
        "created_utc", format_local_time("created_utc", "UTC")
    )
    documents.select(*COMMENT_EXPORT_SCHEMA).write.options(
        **FORMAT_OPTIONS["json"]
    ).json(path)


def read_exported_comments(spark: SparkSession, path: str) -> DataFrame:
    """Return the parsed fields of each exported line, along with the raw line as ``document``."""
    lines = spark.read.text(path, lineSep="\n").toDF("document")
    decoded = F.from_json(
        "document", to_ddl(COMMENT_EXPORT_SCHEMA), {"mode": "FAILFAST"}
    )
    return lines.withColumn("decoded", decoded).select("decoded.*", "document")


class TypedRecords(NamedTuple):
    typed: DataFrame
    quarantined: DataFrame


def write_typed_records(
    records: DataFrame, fields: Schema, extras: Sequence[Column | str], path: str
) -> TypedRecords:
    """Write a topic's JSON objects as typed rows and quarantine all other payloads, in a single pass.

    ``extras`` are additional columns selected from the result of :func:`payloads.parse_records`.
    """
    parsed_df = payloads.parse_records(records, fields).select(
        "record_no",
        *fields,
        *extras,
        F.expr("if(unreadable IS NULL, NULL, payload) AS payload"),
        F.col("unreadable").alias("reason"),
        F.expr("if(unreadable IS NULL, 'typed', 'quarantine') AS lane"),
    )
    with overridden(records.sparkSession, _WIDE_ROW_SETTINGS):
        parsed_df.write.partitionBy("lane").parquet(path)
    written_df = records.sparkSession.read.schema(parsed_df.schema).parquet(path)
    return TypedRecords(
        written_df.where("lane = 'typed'").drop("payload", "reason", "lane"),
        written_df.where("lane = 'quarantine'").select(
            "record_no", "payload", "reason"
        ),
    )
