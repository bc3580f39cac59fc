"""Streaming deduplication that keeps the first row per key, no matter how late duplicates arrive.

``dropDuplicates`` keeps an arbitrary row when a key repeats within a batch, and shuffles all rows for a key
to one task. Here the state store holds only a pre-aggregated count per key. A key is new if and only if its
cumulative count equals its count in the current batch, in which case its earliest row is emitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.streaming.stages import (
    DEFAULT_INTERVAL_SECONDS,
    BatchWriter,
    Stage,
    MaintenanceHook,
)


def build_dedup_stage(
    stream_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    write_batch: BatchWriter,
    checkpoint: str,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
    upkeep: MaintenanceHook | None = None,
    tiebreak_col: str | None = None,
) -> Stage:
    """Build a stage that passes each key to ``write_batch`` once. Batches must arrive in ascending ``order_col`` order.

    Rows whose last key column is null bypass deduplication. All are emitted, and they add no per-row state.

    ``tiebreak_col`` names an extra non-null output column that distinguishes those rows. Each batch is partitioned by
    the keys and that column, so grouping or joining on all of them needs no shuffle.
    """
    # The row and count branches reuse one exchange, so the source is read and parsed once. Spark reuses an exchange
    # only if both branches need all its columns, so each row is packed into a struct that the count depends on.
    # This requires ``order_col`` to be nullable, which holds for columns read from files.
    row_struct = F.when(
        F.col(order_col).isNotNull(),
        F.struct(*[name for name in stream_df.columns if name not in keys]),
    )
    packed_df = stream_df.select(*keys, row_struct.alias("_row")).repartition(
        f"_row.{order_col}"
    )
    key_counts_df = packed_df.groupBy(*keys).agg(F.count("_row").alias("_times_seen"))

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        null_key_order = F.when(
            F.col(keys[-1]).isNull(), F.col(f"_row.{order_col}").cast("string")
        )
        tiebreaker = F.coalesce(null_key_order, F.lit("")).alias("_alone")
        first_row = F.min_by("_row", f"_row.{order_col}").alias("_first")
        is_new = (F.count("_row") == F.max("_times_seen")).alias("_is_new")
        aggregated_df = batch_df.groupBy(*keys, tiebreaker).agg(first_row, is_new)
        extra_cols = [F.col("_alone").alias(tiebreak_col)] if tiebreak_col else []
        return aggregated_df.where("_is_new OR _alone != ''").select(
            *keys, "_first.*", *extra_cols
        )

    rows_and_counts_df = packed_df.unionByName(key_counts_df, allowMissingColumns=True)
    return Stage(
        rows_and_counts_df,
        write_batch,
        checkpoint,
        "update",
        interval_seconds,
        deduplicate_batch,
        upkeep,
    )
