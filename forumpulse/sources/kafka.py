"""A Kafka source for indexers. Requires the ``spark-sql-kafka-0-10`` package."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forumpulse.sources.folders import LATEST, validate_start_position

# Offsets are unique only within a partition; offset * _MAX_PARTITIONS + partition is unique across the topic.
_MAX_PARTITIONS = 1 << 16


@dataclass(frozen=True)
class KafkaSource:
    servers: str
    topic: str
    start: str = LATEST
    records_per_batch: int | None = None

    def __post_init__(self) -> None:
        validate_start_position(self.start)
        if self.records_per_batch is not None and self.records_per_batch < 1:
            raise ValueError(
                f"records_per_batch must be at least 1, got {self.records_per_batch}"
            )

    def options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.start,
        }
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_rows(spark.readStream.load(format="kafka", **self.options()))


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records. Record numbers preserve per-key ordering."""
    return df.selectExpr(
        f"`offset` * {_MAX_PARTITIONS} + `partition` AS record_no",
        "`partition` AS partition_no",
        "`timestamp` AS appended_at",
        "CAST(key AS string) AS record_key",
        "CAST(value AS string) AS payload",
    )
