"""Secondary sinks for a job's output: the console, Kafka, or any other Spark connector.

A mirror receives each batch after it is stored. Retried batches are sent again, so the downstream system
should deduplicate by key or document id.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

MirrorWriter = Callable[[DataFrame], None]


def console_mirror(num_rows: int = 20) -> MirrorWriter:
    """Return a writer that prints the first ``num_rows`` rows of each batch."""
    return lambda batch_df: batch_df.show(num_rows)


def connector_mirror(data_format: str, options: Mapping[str, str]) -> MirrorWriter:
    """Return a writer that appends each batch through a Spark data source, such as a search engine connector."""
    return lambda batch_df: batch_df.write.save(
        format=data_format, mode="append", **options
    )


def kafka(bootstrap_servers: str) -> MirrorWriter:
    """Return a writer that sends the ingest job's records to Kafka. Requires the ``spark-sql-kafka-0-10`` package."""
    write_batch = connector_mirror(
        "kafka", {"kafka.bootstrap.servers": bootstrap_servers}
    )
    return lambda records: write_batch(to_kafka_rows(records))


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert a micro-batch of records to rows for Spark's Kafka sink.

    Kafka preserves per-key ordering only within a single producer, so all of a key's records in the batch go to
    one task. The source's batch size limit bounds the load on that task.
    """
    sorted_df = records.repartition("topic", "record_key").sortWithinPartitions(
        "record_no"
    )
    return sorted_df.selectExpr("topic", "record_key AS key", "payload AS value")
