"""Readers for a data directory with one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.files import StoragePath
from forumpulse.operators.ranking import first_per_key
from forumpulse.schemas import (
    COMMENTS,
    FEED_TABLES,
    KINDS,
    TABLE_SCHEMAS,
    TOPIC_TABLES,
    to_ddl,
)

# Parquet splits only at row group boundaries, so below this size per core most cores would be idle.
_SMALL_BYTES_PER_CORE = 16 << 20
# Minimum on-disk size that justifies the overhead of a separate task.
_MIN_BYTES_PER_TASK = 256 << 10


def get_small_table_partition_count(spark: SparkSession, size_bytes: int) -> int | None:
    """Return the partition count for expensive per-row work on a small table, or None if the table is large."""
    num_cores = spark.sparkContext.defaultParallelism
    if size_bytes > num_cores * _SMALL_BYTES_PER_CORE:
        return None
    return min(num_cores, size_bytes // _MIN_BYTES_PER_TASK + 1)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table_at(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the declared schema of ``table``."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table_at(spark, table_path(data_dir, table), table)


def union_kinds(
    read_kind: Callable[[str], DataFrame],
    kind_col: str = "kind",
    kinds: Iterable[str] = KINDS,
) -> DataFrame:
    """Union the DataFrames for the given kinds, adding the kind as a leading column named by ``kind_col``."""
    labelled_dfs = [
        read_kind(kind).select(F.lit(kind).alias(kind_col), "*") for kind in kinds
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def read_feed(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read all deliveries from one feed, including duplicates."""
    return read_table(spark, data_dir, FEED_TABLES[kind])


def read_deliveries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read all deliveries from both feeds, selecting ``kind``, ``id``, ``fetch_no`` and the given columns."""
    return union_kinds(
        lambda kind: read_feed(spark, data_dir, kind).select("id", "fetch_no", *columns)
    )


def read_topic(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC_TABLES[kind])


def read_topic_for_parsing(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read a topic's records, repartitioning small topics to parallelize payload parsing."""
    records_df = read_topic(spark, data_dir, kind)
    num_partitions = get_small_table_partition_count(
        spark,
        StoragePath(spark, table_path(data_dir, TOPIC_TABLES[kind])).size_in_bytes(),
    )
    return (
        records_df.repartition(num_partitions, "record_no")
        if (num_partitions or 1) > 1
        else records_df
    )


def read_items(
    spark: SparkSession, data_dir: str, kind: str, *columns: str
) -> DataFrame:
    """Read the first delivery of each post or comment, selecting ``id`` and the given columns or SQL expressions.

    The result is partitioned by id, so downstream grouping by item needs no additional shuffle.
    """
    deliveries_df = read_feed(spark, data_dir, kind).selectExpr(
        "id", "fetch_no", *columns
    )
    return first_per_key(deliveries_df, ["id"], "fetch_no").drop("fetch_no")


def read_all_items(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the first delivery of each post and comment, with ``kind``, ``id``, ``fetch_no`` and the given columns."""
    return first_per_key(
        read_deliveries(spark, data_dir, *columns), ["kind", "id"], "fetch_no"
    )


def read_comments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the indexable comments: those whose first delivery has a non-null body."""
    if "body" in columns:
        return read_items(spark, data_dir, COMMENTS, *columns).where("body IS NOT NULL")
    flagged_df = read_items(
        spark, data_dir, COMMENTS, *columns, "body IS NOT NULL AS has_body"
    )
    return flagged_df.where("has_body").drop("has_body")


def read_documents(
    spark: SparkSession, data_dir: str, kind: str, *columns: str
) -> DataFrame:
    """Read the indexable documents of one kind: all posts, or comments with a non-null body."""
    if kind == COMMENTS:
        return read_comments(spark, data_dir, *columns)
    return read_items(spark, data_dir, kind, *columns)


def read_texts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read documents of both kinds, with the comment body or post title as ``text``."""

    def read_texts_for_kind(kind: str) -> DataFrame:
        text_col = "body" if kind == COMMENTS else "title"
        return read_documents(
            spark, data_dir, kind, text_col, *columns
        ).withColumnRenamed(text_col, "text")

    return union_kinds(read_texts_for_kind)
