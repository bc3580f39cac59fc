"""Intermediate results, stored on the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from forumpulse.files import StoragePath, ManagedFolder
from forumpulse.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folder_of: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_block", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory used for intermediate data. Only local sessions may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="forumpulse-"))
    return spark.sparkContext.getCheckpointDir()


def _create_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder.create_under(
        StoragePath(spark, get_shared_folder(spark)), label
    )
    if (created_folders := _scoped_folders.get()) is None:
        folder.remove_at_exit()
    else:
        created_folders.append(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder on shared storage, deleted when the application or enclosing :func:`short_lived` block exits."""
    return _create_folder(spark, label).path


def materialize(rows: DataFrame, replacing: Iterable[DataFrame] = ()) -> DataFrame:
    """Write the rows to Parquet and return a DataFrame that reads them back.

    This truncates lineage, freezes non-deterministic results, and gives the optimizer accurate size statistics.
    Iterative jobs can free storage by passing earlier results that are no longer needed as ``replacing``.
    """
    spark = rows.sparkSession
    folder = _create_folder(spark, "step")
    rows.write.mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _folder_of[materialized_df] = folder
    discard(*replacing)
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        _folder_of.pop(df).remove()


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the block's intermediate results on exit, so that they do not accumulate in a streaming job."""
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
