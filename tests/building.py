"""Helpers for building small test inputs. All names, texts and addresses in the tests are synthetic."""

from __future__ import annotations

import json
import os
import time
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forumpulse.schemas import TABLE_SCHEMAS, Schema, to_ddl
from forumpulse.sources.folders import FolderSource
from forumpulse.streaming.stages import Stage, drain

# 2024-10-21 00:00 UTC.
START_EPOCH_SECONDS = 1_729_468_800
# On inputs this small, the JVM's optimising JIT compiler would use more CPU time than the jobs themselves.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def to_utc_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def delivery(
    fetch_no: int,
    item_id: str,
    created: int = 0,
    fetched: float | None = None,
    **fields,
) -> dict:
    """Build a feed row. ``created`` and ``fetched`` are offsets in seconds from :data:`START_EPOCH_SECONDS`."""
    return {
        "fetch_no": fetch_no,
        "fetched_at": to_utc_datetime(
            START_EPOCH_SECONDS + (created if fetched is None else fetched)
        ),
        "id": item_id,
        "created_utc": START_EPOCH_SECONDS + created,
        "subreddit": "cats",
        "body": "some words",
        **fields,
    }


def record(
    record_no: int,
    payload: str | dict | None,
    subreddit: str = "cats",
    appended: float = 0,
) -> dict:
    return {
        "record_no": record_no,
        "partition_no": 0,
        "appended_at": to_utc_datetime(START_EPOCH_SECONDS + appended),
        "record_key": json.dumps({"subreddit": subreddit}),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_comment_payload(body: str | None = "some words", **fields) -> dict:
    return {
        "created_utc": START_EPOCH_SECONDS,
        "subreddit": "cats",
        "author": "ann",
        "body": body,
        **fields,
    }


def make_post_payload(post_id: str | None, **fields) -> dict:
    return {
        "created_utc": START_EPOCH_SECONDS,
        "subreddit": "cats",
        "title": "A title",
        "url": None,
        "id": post_id,
        **fields,
    }


def make_arrow_table(rows: Sequence[dict], schema: Schema) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_dataframe(spark: SparkSession, rows: Sequence[dict], schema: Schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_data_folder(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Tables not in ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


class LandingFolder:
    """A landing folder in which each call to :meth:`add` produces one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: Schema):
        folder.mkdir()
        self._folder = folder
        self._opened = int(time.time()) - 3600
        self._files = 0
        self.source = FolderSource(spark, str(folder), schema, files_per_batch=1)

    def add(self, *rows: dict) -> None:
        self._files += 1
        path = self._folder / f"{self._files}.parquet"
        pq.write_table(make_arrow_table(rows, self.source.schema), path)
        os.utime(path, (self._opened + self._files,) * 2)

    def stream(self):
        return self.source.stream()


def crash_after_next_write(stage: Stage) -> None:
    """Run the stage until it has written one batch, then fail before Spark commits that batch to the checkpoint."""

    def write_then_fail(batch, batch_id):
        stage.write(batch, batch_id)
        raise RuntimeError("simulated crash")

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        drain([replace(stage, write=write_then_fail)])
