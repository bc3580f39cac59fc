"""An append-only table partitioned by day, whose small files can be compacted while appends continue.

``batch=N/day=D/``
    Rows that batch N appended to day D.
``batch=N-merged/day=D/``
    Compacted rows for day D from batches up to N.
``_merges/upto=N``
    Manifest of the compacted folders covering all batches up to N. Writing it commits the compaction. Readers use
    the latest manifest, so an interrupted compaction does not affect them.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.files import StoragePath
from forumpulse.functions.times import utc_day
from forumpulse.schemas import Schema, to_ddl
from forumpulse.sinks.tables import Table
from forumpulse.sources.folders import FORMAT_OPTIONS

# A compacted folder of at least this size is final, so late data never causes a large partition to be rewritten.
_FINAL_BYTES = 128 << 20
_ROWS_PER_FILE = 200_000


class DailyLog(Table):
    """Partitions rows by the UTC ``day`` of ``time_column``, however late they arrive. Null has its own partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        time_column: str,
        file_format: str = "json",
        gzip: bool = False,
    ):
        super().__init__(spark, path, schema, file_format, gzip)
        self._day = utc_day(F.unix_seconds(time_column))
        self._merges = self._root / "_merges"
        self._merges.make_folder()

    def append(self, batch_id: int, rows: DataFrame, size: int) -> None:
        """Append a batch of about ``size`` rows, unless it was already written. Batch IDs must increase.

        A small batch writes one file per day. A large batch is coalesced without a shuffle to the number of tasks its
        size requires or the default parallelism, whichever is greater. Each task writes its own files for each day.
        """
        if batch_id > self._merged_up_to():
            dated_df = self.typed(rows).withColumn("day", self._day)
            num_tasks = max(
                size // _ROWS_PER_FILE + 1, self.spark.sparkContext.defaultParallelism
            )
            partitioned_df = (
                dated_df.repartition("day")
                if size < _ROWS_PER_FILE
                else dated_df.coalesce(num_tasks)
            )
            self._write(f"batch={batch_id}", partitioned_df, partition_by=["day"])

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Return the rows with their ``day`` column, pruning partitions outside the optional inclusive date range."""
        df = self._read_days(self._current())
        if first_day:
            df = df.where(F.col("day") >= first_day)
        return df.where(F.col("day") <= last_day) if last_day else df

    def merge(self) -> None:
        """Compact the batches appended since the last compaction. Partitions with no new rows are not rewritten."""
        compacted_folders, batch_ids = self._parts()
        if not batch_ids:
            return
        new_folders = [f"batch={batch_id}" for batch_id in batch_ids]
        days = {day for name in new_folders for day in self._days_in(self._root / name)}
        small_folders = [
            name
            for name in compacted_folders
            if name.split("/")[1] in days and self._is_small(name)
        ]

        target = f"batch={batch_ids[-1]}-merged"
        self._write(
            target,
            self._read_days(new_folders + small_folders).hint("rebalance", "day"),
            partition_by=["day"],
        )
        manifest = sorted(
            {*compacted_folders} - {*small_folders}
            | {f"{target}/{day}" for day in days}
        )
        (self._merges / f"upto={batch_ids[-1]}").publish(
            lambda staging: staging.write_text(json.dumps(manifest))
        )

    def superseded(self) -> list[str]:
        last_batch_id = self._merged_up_to()
        names = [name for name in self._root.names() if name.startswith("batch=")]
        covered = [
            name
            for name in names
            if int(name.removeprefix("batch=").removesuffix("-merged")) <= last_batch_id
        ]
        active_partitions = set(self._merged_folders(last_batch_id))
        active_folders = {name.split("/")[0] for name in active_partitions}
        partitions = [
            f"{name}/{day}"
            for name in active_folders
            for day in self._days_in(self._root / name)
        ]
        return sorted({*covered} - active_folders | {*partitions} - active_partitions)

    def _merged_up_to(self) -> int:
        return max(self._merges.numbers("upto"), default=-1)

    def _merged_folders(self, last_batch_id: int) -> list[str]:
        return (
            json.loads((self._merges / f"upto={last_batch_id}").read_text())
            if last_batch_id >= 0
            else []
        )

    def _parts(self) -> tuple[list[str], list[int]]:
        """Return the folders in the latest manifest and the IDs of the batches appended since."""
        last_id = self._merged_up_to()
        return self._merged_folders(last_id), [
            batch for batch in self._root.numbers("batch") if batch > last_id
        ]

    def _current(self) -> list[str]:
        compacted_folders, batch_ids = self._parts()
        return compacted_folders + [f"batch={batch_id}" for batch_id in batch_ids]

    def _is_small(self, name: str) -> bool:
        return (self._root / name).size_in_bytes() < _FINAL_BYTES

    @staticmethod
    def _days_in(folder: StoragePath) -> list[str]:
        return [name for name in folder.names() if name.startswith("day=")]

    def _read_days(self, names: list[str]) -> DataFrame:
        reader = self.spark.read.options(
            **FORMAT_OPTIONS[self.file_format], basePath=self.path
        )
        schema = to_ddl({**self.schema, "batch": "string", "day": "date"})
        return reader.load(
            [f"{self.path}/{name}" for name in names], self.file_format, schema
        ).drop("batch")
