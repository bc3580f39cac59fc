"""Running aggregates over ordered groups of any size.

A plain window sorts all rows of a key in one task. These operators range-partition by key and sort columns,
scan each partition independently, then combine the result with the key's aggregate from preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forumpulse.scratch import materialize


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same key, or 0 for the first row."""
    total = F.expr("coalesce(_earlier_ranges, 0) + coalesce(_within_range, 0)")
    return _prefix_scan(df, output_col, value, keys, order_by, F.sum, total)


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the maximum ``value`` over preceding rows with the same key, or null for the first row."""
    return _prefix_scan(
        df,
        output_col,
        value,
        keys,
        order_by,
        F.max,
        F.greatest("_earlier_ranges", "_within_range"),
    )


def with_row_index(
    df: DataFrame, output_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a consecutive 0-based row index following a total order. The rows are shuffled only once."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    ids_df = materialize(sorted_df.withColumns(id_cols))
    # There is one row per shuffle partition here, which bounds both the window and the broadcast.
    partition_stats = ids_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_serial").alias("last_serial")
    )
    offsets = partition_stats.selectExpr(
        "_range", "sum(rows) OVER (ORDER BY _range) - 1 - last_serial AS _shift"
    )
    return ids_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, F.expr("_serial + _shift").alias(output_col)
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _prefix_scan(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    combine_expr: Column,
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both uses below the same partition assignment.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    join_key = F.struct("_range", *keys)

    totals_df = partitioned_df.groupBy("_range", *keys).agg(
        agg_func(value).alias("_total")
    )
    carry = agg_func(F.col("_total")).over(
        _preceding_frame(Window.partitionBy(*keys).orderBy("_range"))
    )
    # Only a partition's first key can start in an earlier partition, so at most one row per partition remains.
    carry_df = totals_df.select(
        join_key.alias("_piece"), carry.alias("_earlier_ranges")
    ).dropna()

    local_prefix = agg_func(value).over(
        _preceding_frame(Window.partitionBy("_range", *keys).orderBy(*order_by))
    )
    return (
        partitioned_df.withColumn("_within_range", local_prefix)
        .join(F.broadcast(carry_df), join_key == F.col("_piece"), "left")
        .select(*df.columns, combine_expr.alias(output_col))
    )
