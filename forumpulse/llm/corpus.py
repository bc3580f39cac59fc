"""Shared Spark helpers for corpus operators: reading text, materializing intermediate results and joining them back."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from forumpulse.files import StoragePath
from forumpulse.operators.joins import fits_broadcast
from forumpulse.scratch import materialize
from forumpulse.session import overridden
from forumpulse.sources.tables import table_path, get_small_table_partition_count

_MATERIALIZE_SETTINGS = {
    # Keep batches small: a task holds several off-heap copies of the batch it is sending to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Shuffle files are not needed once a result is written, but Spark would keep them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a text table whose first column is the id, repartitioning it if needed to use all cores."""
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    num_partitions = get_small_table_partition_count(
        spark, StoragePath(spark, path).size_in_bytes()
    )
    return (
        df.repartition(num_partitions)
        if (num_partitions or 1) > len(df.inputFiles())
        else df
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(CAST(text AS string), '') AS text"
    )


def store(rows: DataFrame, replacing: Iterable[DataFrame] = ()) -> DataFrame:
    """Materialize an intermediate result to shared storage with compression and return a DataFrame that reads it."""
    with overridden(rows.sparkSession, _MATERIALIZE_SETTINGS):
        return materialize(rows, replacing)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_by_partition_id(rows: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group by a zero-based id column. Groups are partitioned round-robin, which causes less skew than hashing."""
    return rows.repartitionById(
        min(num_groups, get_shuffle_partitions(rows.sparkSession)), id_col
    ).groupBy(id_col)


def attach(
    rows: DataFrame,
    results: DataFrame,
    on: str | list[str] | Column = "doc_id",
    how: str = "left",
) -> DataFrame:
    """Join materialized results (one row per id), broadcasting them if small enough to avoid shuffling ``rows``."""
    return rows.join(
        F.broadcast(results) if fits_broadcast(results) else results, on, how
    )


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` appears in ``excluded``, preserving all columns."""
    ids = store(excluded.select("doc_id").distinct())
    return attach(docs, ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def compute_range_bounds(docs: DataFrame, num_ranges: int) -> list[int]:
    """Return the ascending ``doc_id`` lower bounds of about ``num_ranges`` evenly sized range partitions."""
    partitioned = docs.select("doc_id").repartitionByRange(num_ranges, "doc_id")
    return sorted(
        {
            min_id
            for _, min_id in partitioned.groupBy(F.spark_partition_id())
            .agg(F.min("doc_id"))
            .collect()
        }
    )


def range_partition_id(lower_bounds: Sequence[int]) -> Column:
    """Return the index of the range containing ``doc_id``, using binary search over the lower bounds."""
    bounds = F.expr(
        f"CAST(array({', '.join(f'{bound}L' for bound in lower_bounds)}) AS array<bigint>)"
    )
    steps = F.lit(
        [1 << power for power in range(len(lower_bounds).bit_length(), -1, -1)]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: F.when(
            F.get(bounds, i + step) <= F.col("doc_id"), i + step
        ).otherwise(i),
    )
