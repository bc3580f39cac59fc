"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = self._hadoop_path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isDirectory()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def size_in_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def file_count(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getFileCount()

    def names(self) -> list[str]:
        """List the names of the folder's direct children."""
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        ]

    def numbers(self, partition_key: str) -> list[int]:
        """Return the integer values of children named ``<partition_key>=<value>``, in ascending order."""
        parts = (name.partition("=") for name in self.names())
        return sorted(
            int(value)
            for key, _, value in parts
            if key == partition_key and value.isdigit()
        )

    def move_to(self, target: StoragePath) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, write_fn: Callable[[StoragePath], None]) -> bool:
        """Atomically create this file or folder if it does not exist. Return whether it was created.

        ``write_fn`` writes to a hidden staging path, which is then renamed. Readers never see partial output,
        and a crash leaves only the staging path, which they ignore.
        """
        if self.exists():
            return False
        staging_path = posixpath.join(
            posixpath.dirname(self.path), f"_draft-{uuid.uuid4().hex}"
        )
        staging = StoragePath(self.spark, staging_path)
        write_fn(staging)
        staging.move_to(self)
        return True


class ManagedFolder:
    """A folder created by this process. The library never deletes anything else."""

    _published: ClassVar[set[str]] = set()

    def __init__(self, location: StoragePath):
        self._location = location
        self.path = location.path

    @classmethod
    def create_under(cls, parent: StoragePath, prefix: str) -> ManagedFolder:
        """Create an empty, uniquely named folder under ``parent``."""
        location = parent / f"{prefix}-{uuid.uuid4().hex}"
        location.make_folder()
        return cls(location)

    @classmethod
    def publish(
        cls, location: StoragePath, write_fn: Callable[[StoragePath], None]
    ) -> None:
        """Publish a folder and register it as managed. An existing folder belongs to another run and is skipped."""
        if location.publish(write_fn):
            cls._published.add(location.path)

    @classmethod
    def at(cls, location: StoragePath) -> ManagedFolder | None:
        """Return the managed folder if this process published it or its direct parent, otherwise None."""
        return (
            None
            if cls._published.isdisjoint(
                [location.path, posixpath.dirname(location.path)]
            )
            else cls(location)
        )

    def remove(self) -> None:
        self._location._file_system.delete(self._location._hadoop_path, True)
        self._published.discard(self.path)

    def remove_at_exit(self) -> None:
        self._location._file_system.deleteOnExit(self._location._hadoop_path)
