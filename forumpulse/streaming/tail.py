"""Tail topics from their latest position to inspect what producers are currently sending."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.operators.records import decoded
from forumpulse.sinks.tables import BatchLog
from forumpulse.sources.folders import LATEST, FolderSource
from forumpulse.streaming.stages import Stage

CONSUMED_RECORD_SCHEMA = {
    "topic": "string",
    "record_no": "bigint",
    "partition_no": "int",
    "appended_at": "timestamp",
    "subreddit": "string",
    "payload": "string",
    "payload_bytes": "bigint",
}


class TopicTail:
    """Logs every raw record with its key decoded. Each source's ``files_per_batch`` sets the rate limit."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._consumed = BatchLog(spark, f"{folder}/records", CONSUMED_RECORD_SCHEMA)

    def stages(
        self, topics: Mapping[str, FolderSource], start_position: str = LATEST
    ) -> list[Stage]:
        """Subscribe to the named topics. ``start_position`` applies only on the first run."""
        streams = [
            source.attach(
                f"{self._folder}/positions/{name}", start_position
            ).withColumn("topic", F.lit(name))
            for name, source in topics.items()
        ]
        records = decoded(reduce(DataFrame.unionByName, streams))
        return [Stage(records, self._log, f"{self._folder}/checkpoint")]

    def _log(self, records: DataFrame, batch_id: int) -> None:
        self._consumed.append(batch_id, records)

    def read(self) -> DataFrame:
        return self._consumed.read()
