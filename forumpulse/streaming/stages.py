"""Run a job as a list of stages, each a checkpointed streaming query, in live, catch-up or replay mode."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumpulse.scratch import cached, short_lived
from forumpulse.session import JSON_SETTINGS, is_local, overridden, get_unset_settings
from forumpulse.sources.replay import Replay

log = logging.getLogger(__name__)

# Takes a micro-batch and its batch ID. Must be idempotent when retried with the same ID.
BatchWriter = Callable[[DataFrame, int], None]
# Compacts a stage's tables when due. Called frequently, concurrently with micro-batches but never from inside one.
MaintenanceHook = Callable[[], None]

DEFAULT_INTERVAL_SECONDS = 3
# Trigger interval during replay, which determines how quickly the next batch is picked up.
_REPLAY_INTERVAL_SECONDS = 0.05

# Store state on executor disks instead of the heap, and checkpoint only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def validate_interval(seconds: float) -> None:
    if seconds <= 0:
        raise ValueError(f"the batch interval must be positive, got {seconds}")


def count_batch(
    rows: DataFrame, batch_id: int, checkpoint: str, **conditions: Column
) -> Row:
    """Count a micro-batch's ``total`` rows and those matching each named condition in one pass, and log the total."""
    # Counting evaluates every partition, which commits its state even if a retry has nothing to write.
    conditional_counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    counts = rows.agg(F.count("*").alias("total"), *conditional_counts).first()
    log.info("Batch %d of %s has %d rows", batch_id, checkpoint, counts.total)
    return counts


@dataclass(frozen=True)
class Stage:
    """A streaming query that applies ``prepare`` to each micro-batch of ``rows``, caches it and writes it if non-empty.

    If ``writer_counts`` is set, ``write`` also receives empty batches and must call :func:`count_batch` first.
    """

    rows: DataFrame
    write: BatchWriter
    checkpoint: str
    output_mode: str = "append"
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS
    prepare: Callable[[DataFrame], DataFrame] | None = None
    upkeep: MaintenanceHook | None = None
    writer_counts: bool = False

    def __post_init__(self) -> None:
        validate_interval(self.interval_seconds)

    def start(self, stop_when_idle: bool = False) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""
        spark = self.rows.sparkSession
        defaults = {**_STATE_STORE_DEFAULTS, **JSON_SETTINGS}
        if is_local(spark):
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._process
        )
        if stop_when_idle:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.interval_seconds * 1000)} milliseconds"
            )
        with overridden(spark, get_unset_settings(spark, defaults)):
            return writer.start(checkpointLocation=self.checkpoint)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived(), cached(
            self.prepare(batch) if self.prepare else batch
        ) as rows:
            if self.writer_counts or count_batch(rows, batch_id, self.checkpoint).total:
                self.write(rows, batch_id)


@contextmanager
def _managed_queries(
    stages: Iterable[Stage], stop_when_idle: bool = False
) -> Iterator[list[StreamingQuery]]:
    queries: list[StreamingQuery] = []
    try:
        for stage in stages:
            queries.append(stage.start(stop_when_idle))
        yield queries
    finally:
        for query in queries:
            query.stop()


def _keep_up(stages: Iterable[Stage]) -> None:
    for stage in stages:
        if stage.upkeep:
            stage.upkeep()


def drain(stages: Iterable[Stage]) -> None:
    """Run the stages sequentially, each until it has processed all available data."""
    for stage in stages:
        with _managed_queries([stage], stop_when_idle=True) as (query,):
            while not query.awaitTermination(1):
                _keep_up([stage])
        _keep_up([stage])


def run_stages(stages: Sequence[Stage], *replays: Replay) -> list[StreamingQuery]:
    """Process all available data, release the next batch of each replay, and repeat until the replays are exhausted.

    Returns the stopped queries so callers can inspect their progress reports.
    """
    with _managed_queries(
        replace(stage, interval_seconds=_REPLAY_INTERVAL_SECONDS) for stage in stages
    ) as queries:
        while True:
            for query in queries:
                query.processAllAvailable()
            _keep_up(stages)
            if not any([replay.release() for replay in replays]):
                return queries


def run_live(stages: Sequence[Stage]) -> None:
    """Run all stages concurrently until one is stopped or fails, then stop the others."""
    with _managed_queries(stages) as queries:
        # Poll from Python instead of blocking in the JVM so that KeyboardInterrupt propagates cleanly.
        while not any(query.awaitTermination(0.001) for query in queries):
            _keep_up(stages)
            time.sleep(1)
