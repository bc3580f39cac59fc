"""Tables stored as numbered batch folders of plain Parquet or JSON files that any engine can read.

Batches are committed atomically and are immutable, which makes a ``foreachBatch`` sink exactly-once.
Like Spark's own streaming checkpoints, this relies on atomic folder renames and on each table having
a single writer.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.files import StoragePath, ManagedFolder
from forumpulse.schemas import Schema, to_ddl
from forumpulse.sources.folders import FORMAT_OPTIONS, FolderSource

MergeFunction = Callable[[DataFrame], DataFrame]

_SCHEMA_FILE = "_schema.json"
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class SchemaMismatchError(ValueError):
    """Raised when a folder's existing contents do not match the declared schema or format."""


class Table:
    """A file-based table. Opening it creates it with the declared schema, or validates the schema if it exists.

    With ``gzip``, new files are gzip-compressed. A table may mix gzip and non-gzip files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        file_format: str = "parquet",
        gzip: bool = False,
    ):
        self.spark = spark
        self.schema = dict(schema)
        self.file_format = file_format
        self._write_options = FORMAT_OPTIONS[file_format] | (
            _GZIP_OPTIONS if gzip else {}
        )
        self._root = StoragePath(spark, path)
        self.path = self._root.path
        self._declare()

    def _declare(self) -> None:
        expected = {"format": self.file_format, "columns": self.schema}
        schema_file = self._root / _SCHEMA_FILE
        if schema_file.exists():
            actual = json.loads(schema_file.read_text())
            if actual != expected:
                raise SchemaMismatchError(
                    f"{self.path} is declared as {actual}, not as {expected}"
                )
        elif self._root.exists() and any(
            not name.startswith("_") for name in self._root.names()
        ):
            raise SchemaMismatchError(f"{self.path} holds files but no declared schema")
        else:
            schema_file.publish(
                lambda staging: staging.write_text(json.dumps(expected, indent=2))
            )

    def superseded(self) -> list[str]:
        """Return the folders that have been replaced by newer ones and that new reads no longer use."""
        return []

    def tidy(self) -> list[str]:
        """Delete superseded folders written by this process, and return the paths of those written by other runs.

        A read that began before they were superseded may still need them.
        """
        unmanaged_paths = []
        for location in (self._root / name for name in self.superseded()):
            if folder := ManagedFolder.at(location):
                folder.remove()
            else:
                unmanaged_paths.append(location.path)
        return unmanaged_paths

    def typed(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns and cast them to their declared types."""
        return rows.selectExpr(
            *[
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in self.schema.items()
            ]
        )

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        writer = rows.write.options(**self._write_options).partitionBy(*partition_by)
        ManagedFolder.publish(
            self._root / name,
            lambda staging: writer.save(staging.path, self.file_format),
        )

    def _read(self, names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.options(**FORMAT_OPTIONS[self.file_format])
        return reader.load(
            [f"{self.path}/{name}" for name in names],
            self.file_format,
            to_ddl(self.schema),
        )


class BatchLog(Table):
    """An append-only table, used as a topic, a quarantine or a log between two stages."""

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append the rows as batch ``batch_id``, unless it was already written."""
        self._write(f"batch={batch_id}", self.typed(rows))

    def append_any(
        self, batch_id: int, rows: DataFrame, row_count: int | None = None
    ) -> None:
        """Like :meth:`append`, but skip empty batches. Unless ``row_count`` is given, the rows are read twice."""
        is_empty = rows.isEmpty() if row_count is None else row_count == 0
        if not is_empty:
            self.append(batch_id, rows)

    def batches(self) -> list[int]:
        return self._root.numbers("batch")

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches written so far by default."""
        return (
            self.source().snapshot()
            if batches is None
            else self._read([f"batch={batch}" for batch in batches])
        )

    def source(self, files_per_batch: int | None = None) -> FolderSource:
        """Return the table as a source for a downstream streaming job."""
        return FolderSource(
            self.spark, self.path, self.schema, self.file_format, files_per_batch
        )


class _Segment(NamedTuple):
    """A folder containing updates ``first`` through ``last``, compacted ``level`` times."""

    first: int
    last: int
    level: int | None
    name: str

    @classmethod
    def named(cls, name: str) -> _Segment | None:
        match name.partition("="):
            case "batch", _, batch_id:
                return cls(int(batch_id), int(batch_id), 0, name)
            case "snapshot", _, batch_id:
                return cls(-1, int(batch_id), None, name)
            case "fold", _, range_and_level:
                return cls(*map(int, range_and_level.split("-")), name)
        return None


class MergedTable(Table):
    """A merge-on-read table for running results such as counts, offsets, or the latest version of each document.

    ``merge`` reduces rows of the table's schema to one row per key, and must give the same result however the
    rows are batched. The cost of an update then depends only on its own batch, which is stored separately and
    merged at read time. :meth:`compact` limits the number of folders, and should run outside the micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        merge: MergeFunction,
        file_format: str = "parquet",
        fold_size: int = 16,
    ):
        if fold_size < 2:
            raise ValueError(f"fold_size must be at least 2, got {fold_size}")
        super().__init__(spark, path, schema, file_format)
        self._merge = merge
        self._fold_size = fold_size

    def next_number(self) -> int:
        return max((segment.last for segment in self._stored()), default=-1) + 1

    def update(self, batch_id: int, rows: DataFrame) -> None:
        """Merge the rows into the table. Batch IDs must increase; a reused ID is treated as a retry and skipped."""
        if batch_id >= self.next_number():
            self._write(
                f"batch={batch_id}", self.typed(self._merge(rows.select(*self.schema)))
            )

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the table with a snapshot of ``rows``, which must have one row per key."""
        if batch_id >= self.next_number():
            # Retain the version being replaced, for in-flight reads and for a retry of this batch.
            self.tidy()
            self._write(f"snapshot={batch_id}", self.typed(rows))

    def compact(self) -> None:
        """Run tiered compaction: once a level has ``fold_size`` segments, merge them into one at the next level.

        Each row is rewritten only O(log n) times. Superseded segments are retained until the next compaction.
        """
        if self._due_for_folding():
            self.tidy()
        while segments := self._due_for_folding():
            merged_df = self._merge(self._read([segment.name for segment in segments]))
            self._write(
                f"fold={segments[0].first}-{segments[-1].last}-{segments[0].level + 1}",
                self.typed(merged_df),
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table. Pass the batch ID of the latest :meth:`replace` as ``before`` to read the prior version."""
        names = [
            segment.name
            for segment in _select_covering_segments(self._stored(), before)
        ]
        stored_df = self._read(names)
        return (
            stored_df
            if len(names) <= 1
            else self._merge(stored_df).select(*self.schema)
        )

    def superseded(self) -> list[str]:
        segments = self._stored()
        return sorted(
            segment.name
            for segment in {*segments} - {*_select_covering_segments(segments)}
        )

    def _stored(self) -> list[_Segment]:
        return [
            segment for segment in map(_Segment.named, self._root.names()) if segment
        ]

    def _due_for_folding(self) -> list[_Segment]:
        levels = (
            [*group]
            for _, group in groupby(
                _select_covering_segments(self._stored()), lambda segment: segment.level
            )
        )
        return next(
            (segments for segments in levels if len(segments) >= self._fold_size), []
        )


def _select_covering_segments(
    segments: Sequence[_Segment], before: int | None = None
) -> list[_Segment]:
    """Return the fewest segments that cover each update exactly once, oldest first."""
    selected = []
    upper_bound = float("inf") if before is None else before
    for segment in sorted(segments, key=lambda segment: (-segment.last, segment.first)):
        if segment.last < upper_bound:
            selected.append(segment)
            upper_bound = segment.first
    return selected[::-1]


def merge_by(*keys: str, **aggregates: str) -> MergeFunction:
    """Build a merge function that groups by ``keys`` and applies ``aggregates``, e.g. ``merge_by("day", hits="sum")``."""

    def merge(rows: DataFrame) -> DataFrame:
        agg_exprs = [
            F.expr(f"{aggregate}({column}) AS {column}")
            for column, aggregate in aggregates.items()
        ]
        return rows.groupBy(*keys).agg(*agg_exprs)

    return merge
