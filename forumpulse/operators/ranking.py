"""Select the first, last or top-N rows per group. Every operator reduces groups map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default number of rows in a dashboard panel.
PANEL_SIZE = 10

_NUM_SALTS = 256


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value per key. Drop unused columns first, as all are shuffled."""
    return _select_row_per_key(df, keys, F.min_by(_other_columns(df, keys), order_by))


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value per key."""
    return _select_row_per_key(df, keys, F.max_by(_other_columns(df, keys), order_by))


def _other_columns(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[name for name in df.columns if name not in keys])


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("_row")).select(*keys, "_row.*")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int = PANEL_SIZE,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based ``rank``. ``order_by`` must define a total order.

    Each map task emits at most ``limit`` rows per group, so no single task receives all of a skewed group.
    """
    if limit < 1:
        raise ValueError(f"size must be at least 1, got {limit}")
    if not group_cols:
        df = df.orderBy(*order_by).limit(limit)
    elif limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark prunes before the shuffle only up to this threshold; above it, salt the groups and prune per salt.
        df = _rank_and_limit(
            df,
            [*group_cols, F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALTS))],
            order_by,
            limit,
        )
    return _rank_and_limit(df, group_cols, order_by, limit)


def _rank_and_limit(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= limit)
