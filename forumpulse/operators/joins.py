"""Joins between a large, skewed fact table and a lookup table whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from forumpulse.scratch import materialize
from forumpulse.session import BROADCAST_BYTES, HOT_KEY_ROWS, MAX_HOT_KEYS, STREAM_SALTS

# Hash table overhead per row, excluding variable-length data: the entry itself plus one slot per column.
_ROW_BYTES = 24
_SLOT_BYTES = 8
_LEVELS_PER_RARITY = 8


def _variable_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return "0"
    return f"coalesce(octet_length(to_json(`{field.name}`)), 0)"


def _total_bytes(table: DataFrame) -> Column:
    fields = table.schema.fields
    size_exprs = [
        f"{_ROW_BYTES + _SLOT_BYTES * len(fields)}L",
        *map(_variable_bytes_sql, fields),
    ]
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def size_in_bytes(table: DataFrame) -> int:
    """Estimate the table's in-memory size with a single aggregation."""
    return table.agg(_total_bytes(table)).first()[0]


def fits_broadcast(table: DataFrame) -> bool:
    return size_in_bytes(table) <= BROADCAST_BYTES.of(table.sparkSession)


def build_frequent_row_filter(table: DataFrame, rarity_column: str) -> Column:
    """Build a predicate that selects as many of the most frequent rows as fit within the broadcast threshold.

    ``rarity_column`` must be on a log scale, like IDF, so that it yields at most a few hundred buckets.
    """
    bucket = F.floor(F.col(rarity_column) * _LEVELS_PER_RARITY)
    remaining_bytes = BROADCAST_BYTES.of(table.sparkSession)
    for bucket_id, bucket_bytes in sorted(
        table.groupBy(bucket).agg(_total_bytes(table)).collect()
    ):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return bucket < bucket_id
    return F.lit(True)


class Lookup:
    """A lookup table whose size is estimated once and that can be joined to any number of fact tables.

    Uses a broadcast join if the table is small enough, and otherwise a shuffle join with hot keys salted.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._table = table
        self._keys = list(keys)
        self.is_small = fits_broadcast(table)

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` to the lookup table. ``how`` must be inner, left, left_semi or left_anti."""
        if self.is_small:
            return facts.join(F.broadcast(self._table), self._keys, how)
        return salted_join(facts, self._table, self._keys, how)


class TermLookup:
    """A lookup table of distinct ``term`` values and their ``idf``, for joining to term occurrences.

    The most frequent terms account for nearly all occurrences, regardless of vocabulary size. As many as fit
    are broadcast, so only occurrences of the remaining terms are shuffled.
    """

    def __init__(self, table: DataFrame):
        self._whole = Lookup(table, ["term"])
        self._common = (
            None
            if self._whole.is_small
            else F.broadcast(table.where(build_frequent_row_filter(table, "idf")))
        )

    def join(self, occurrences: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``occurrences`` to the lookup table. ``how`` must be inner or left."""
        if self._common is None:
            return self._whole.join(occurrences, how)
        rare_occurrences = materialize(
            occurrences.join(self._common, "term", "left_anti")
        )
        return occurrences.join(self._common, "term").unionByName(
            self._whole.join(rare_occurrences, how)
        )


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using a :class:`Lookup`. ``table`` is read twice, so materialize it if it is expensive to compute."""
    return Lookup(table, keys).join(facts, how)


def find_hot_keys(
    facts: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> DataFrame:
    """Find the join keys with too many rows for one task, and the number of salt buckets (``_salts``) for each.

    Keys are stored as hashes, so the result takes 16 bytes per key and also covers null keys. Set
    ``rows_per_task`` below the configured value if the join makes each row much larger.
    """
    num_salts = F.ceil(
        F.count("*") / (rows_per_task or HOT_KEY_ROWS.of(facts.sparkSession))
    ).alias("_salts")
    hot = (
        facts.groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .agg(num_salts)
        .where("_salts > 1")
    )
    return materialize(
        hot.orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS.of(facts.sparkSession))
    )


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys across tasks and replicates the matching ``table`` rows per salt.

    The salt is a hash of the fact row, so partitioning is deterministic across task retries. Join keys must have
    the same types on both sides. Pass ``hot`` to reuse the result of :func:`find_hot_keys` across joins.
    """
    keys = list(keys)
    if hot is None and not facts.isStreaming:
        hot = find_hot_keys(facts, keys)

    def with_salt_count(df: DataFrame) -> DataFrame:
        if hot is None:
            return df.withColumn(
                "_salts", F.lit(STREAM_SALTS.of(df.sparkSession)).cast("bigint")
            )
        hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
        return (
            hashed.join(F.broadcast(hot), "_key_hash", "left")
            .fillna({"_salts": 1})
            .drop("_key_hash")
        )

    salted_facts = with_salt_count(facts).withColumn(
        "_salt", F.pmod(F.xxhash64(*facts.columns), "_salts")
    )
    replicated_table = with_salt_count(table).withColumn(
        "_salt", F.explode(F.expr("sequence(0L, _salts - 1)"))
    )
    return (
        salted_facts.drop("_salts")
        .join(replicated_table.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
