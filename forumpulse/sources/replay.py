"""Replay stored history as a stream to backfill a live job or rebuild its tables."""

from __future__ import annotations

import math
import uuid
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.concurrency import parallel_map
from forumpulse.files import StoragePath
from forumpulse.schemas import FEED_TABLES, KINDS, TABLE_SCHEMAS, Schema
from forumpulse.scratch import create_scratch_folder
from forumpulse.session import REPLAY_BATCHES
from forumpulse.sources.folders import FORMAT_OPTIONS, FolderSource
from forumpulse.sources.tables import (
    read_table,
    table_path,
    get_small_table_partition_count,
)

# Target on-disk bytes per core in each batch, so a longer history produces more batches rather than larger ones.
_BYTES_PER_CORE = 128 << 20


def _compute_batch_count(
    spark: SparkSession, size_bytes: int, min_batches: int | None = None
) -> int:
    batch_bytes = spark.sparkContext.defaultParallelism * _BYTES_PER_CORE
    return max(
        min_batches or REPLAY_BATCHES.of(spark), math.ceil(size_bytes / batch_bytes)
    )


def _assign_batch_number(df: DataFrame, num_batches: int) -> Column:
    """Assign each row to a batch using approximate quantiles of the first column. Nulls go to the first batch."""
    order_col = F.col(df.columns[0])
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = df.agg(F.percentile_approx(order_col, quantiles)).first()[0] or []
    batch_col = F.when(order_col.isNull(), 0)
    for batch_id, upper_bound in enumerate(upper_bounds[:-1]):
        batch_col = batch_col.when(order_col <= upper_bound, batch_id)
    return batch_col.otherwise(num_batches - 1)


def _project_schema(table: str, columns: Sequence[str]) -> Schema:
    order_col, *other_cols = TABLE_SCHEMAS[table]
    return {
        name: TABLE_SCHEMAS[table][name]
        for name in (order_col, *other_cols)
        if not columns or name in (order_col, *columns)
    }


@dataclass(frozen=True, kw_only=True)
class Replay(FolderSource):
    """A source that replays a stored table into a dedicated landing folder, ordered by the table's first column.

    Rows are split into numbered batches up front. Each :meth:`release` then publishes the next batch with a single
    rename, so ordering does not depend on file names or modification times. ``streaming.stages.run_stages`` releases
    the next batch once the job has processed the previous one.
    """

    history: DataFrame
    stored_bytes: int
    _waiting: deque[StoragePath] = field(default_factory=deque)

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, table: str, columns: Sequence[str] = ()
    ) -> Replay:
        """Create a replay of a table, or a subset of its columns, with no batches scheduled."""
        schema = _project_schema(table, columns)
        size_bytes = StoragePath(spark, table_path(data_dir, table)).size_in_bytes()
        history_df = read_table(spark, data_dir, table).select(*schema)
        return cls(
            spark,
            create_scratch_folder(spark, table),
            schema,
            history=history_df,
            stored_bytes=size_bytes,
        )

    @property
    def batches_left(self) -> int:
        return len(self._waiting)

    def schedule(
        self, condition: str = "true", min_batches: int | None = None
    ) -> Replay:
        """Split the rows matching a SQL condition into batches and append them to the release queue."""
        df = self.history.where(condition)
        num_batches = _compute_batch_count(self.spark, self.stored_bytes, min_batches)
        if files_per_batch := get_small_table_partition_count(
            self.spark, self.stored_bytes
        ):
            partitioned_df = df.repartitionByRange(
                num_batches * files_per_batch, df.columns[0]
            )
            batched_df = partitioned_df.withColumn(
                "batch", F.expr(f"spark_partition_id() div {files_per_batch}")
            )
        else:
            # A large table already has enough parallelism, so each task writes its own rows without a shuffle.
            batched_df = df.withColumn("batch", _assign_batch_number(df, num_batches))
        staging_dir = StoragePath(self.spark, self.path) / f"_held-{uuid.uuid4().hex}"
        batched_df.write.options(**FORMAT_OPTIONS["parquet"]).parquet(
            staging_dir.path, partitionBy="batch"
        )
        self._waiting.extend(
            staging_dir / f"batch={batch_id}"
            for batch_id in staging_dir.numbers("batch")
        )
        return self

    def release(self) -> bool:
        """Move the next batch into the landing folder. Return False if the queue is empty."""
        if not self._waiting:
            return False
        self._waiting.popleft().move_to(
            StoragePath(self.spark, self.path) / f"delivery-{uuid.uuid4().hex}"
        )
        return True

    def known_rows(self) -> DataFrame:
        return self.history


def replay_table(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str] = ()
) -> Replay:
    """Create a replay of a table, or a subset of its columns, with all rows scheduled."""
    return Replay.of(spark, data_dir, table, columns).schedule()


def replay_feeds(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> dict[str, Replay]:
    """Return scheduled replays of the comment and post feeds, keyed by kind."""
    feeds = parallel_map(
        spark,
        lambda kind: replay_table(spark, data_dir, FEED_TABLES[kind], columns),
        KINDS,
    )
    return dict(zip(KINDS, feeds, strict=True))


def stream_in_place(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Stream a table directly from its files without copying them, for jobs that do not depend on row order."""
    location = StoragePath(spark, table_path(data_dir, table))
    schema = _project_schema(table, columns)
    size_bytes = location.size_in_bytes()
    files_per_batch = (
        math.ceil(location.file_count() / _compute_batch_count(spark, size_bytes))
        or None
    )
    # Payload parsing is expensive and runs before the job's first shuffle, so repartition small tables for parallelism.
    num_partitions = (
        get_small_table_partition_count(spark, size_bytes)
        if "payload" in schema
        else None
    )
    return FolderSource(
        spark,
        location.path,
        schema,
        "parquet",
        files_per_batch,
        num_partitions,
        location.is_folder(),
    ).stream()
