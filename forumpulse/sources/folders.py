"""A file source that reads a landing folder as a stream or as a batch snapshot."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.files import StoragePath
from forumpulse.functions.times import OFFSET_FORMAT
from forumpulse.schemas import Schema, to_ddl

EARLIEST = "earliest"
LATEST = "latest"

FORMAT_OPTIONS = {
    # Use small row groups: files split only at row group boundaries, and the next stage is expensive per stored byte.
    "parquet": {"compression": "zstd", "parquet.block.size": str(8 << 20)},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": OFFSET_FORMAT,
        "timeZone": "UTC",
        "lineSep": "\n",
        "mode": "FAILFAST",
    },
}


def validate_start_position(start: str) -> None:
    if start not in (EARLIEST, LATEST):
        raise ValueError(f"start must be {EARLIEST!r} or {LATEST!r}, got {start!r}")


@dataclass(frozen=True)
class FolderSource:
    """Reads files oldest first, at most ``files_per_batch`` per micro-batch.

    ``tasks_per_batch`` repartitions each batch by its first column, which helps when there are fewer files than cores.
    Subfolders are read recursively; ``column=value`` partition discovery applies only if ``partitioned`` is set.
    """

    spark: SparkSession
    path: str
    schema: Schema
    file_format: str = "parquet"
    files_per_batch: int | None = None
    tasks_per_batch: int | None = None
    partitioned: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"file_format must be one of {sorted(FORMAT_OPTIONS)}, got {self.file_format!r}"
            )
        if self.files_per_batch is not None and self.files_per_batch < 1:
            raise ValueError(
                f"files_per_batch must be at least 1, got {self.files_per_batch}"
            )

    def _options(self) -> dict[str, str]:
        options = {
            **FORMAT_OPTIONS[self.file_format],
            "recursiveFileLookup": str(not self.partitioned),
        }
        # Other producers may write fractional seconds, which Spark's default format accepts.
        options.pop("timestampFormat", None)
        return options

    def snapshot(self) -> DataFrame:
        """Read all files currently in the folder as a batch DataFrame."""
        return self.spark.read.load(
            self.path, self.file_format, to_ddl(self.schema), **self._options()
        )

    def known_rows(self) -> DataFrame:
        """Return all rows known to the source, whether or not they have landed."""
        return self.snapshot()

    def stream(self, **file_columns: Column) -> DataFrame:
        """Stream all existing and new files, adding ``file_columns`` derived from each row's source file."""
        return self._dealt_out(self._files().withColumns(file_columns))

    def attach(self, consumer_folder: str, start: str = LATEST) -> DataFrame:
        """Return a consumer's stream. With ``latest``, files that existed at its first start are not opened."""
        is_preexisting = self.held_at_first_start(consumer_folder, start)
        return self._dealt_out(
            self._files()
            if is_preexisting is None
            else self._files().where(~is_preexisting)
        )

    def held_at_first_start(
        self, consumer_folder: str, start: str = LATEST
    ) -> Column | None:
        """Return a predicate matching rows from files that existed when the consumer first started.

        Returns None if there were no such files or the consumer started from ``earliest``. Files are identified by path
        hash, regardless of modification time. This takes eight bytes per file, less than Spark's own file tracking.
        """
        validate_start_position(start)
        hash_expr = "xxhash64(_metadata.file_path)"

        def record_existing_files(staging: StoragePath) -> None:
            path_hashes = []
            if start == LATEST:
                files_df = self.spark.read.load(
                    self.path, "binaryFile", recursiveFileLookup=True
                )
                path_hashes = files_df.selectExpr(hash_expr).toArrow()[0].to_pylist()
            staging.write_text(json.dumps(path_hashes))

        position_file = StoragePath(self.spark, consumer_folder) / "_files_at_start"
        position_file.publish(record_existing_files)
        path_hashes = json.loads(position_file.read_text())
        return (
            F.expr(f"{hash_expr} IN ({', '.join(map(str, path_hashes))})")
            if path_hashes
            else None
        )

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        return (
            df.repartition(self.tasks_per_batch, df.columns[0])
            if (self.tasks_per_batch or 1) > 1
            else df
        )

    def _files(self) -> DataFrame:
        # By default, Spark skips files whose modification time is more than a week before the newest file's.
        reader = self.spark.readStream.options(**self._options(), maxFileAge="36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.path, self.file_format, to_ddl(self.schema))
