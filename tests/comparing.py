"""Helpers for comparing Spark results with plain Python or DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from forumpulse.schemas import TABLE_SCHEMAS


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the physical plan, excluding those that populate a cache."""
    plan = df._jdf.queryExecution().executedPlan()
    stack = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    shuffle_count = 0
    while stack:
        node = stack.pop()
        shuffle_count += node.nodeName() == "Exchange"
        stack.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return shuffle_count


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timezone-aware UTC timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=_sort_key)


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def _sort_key(values: Iterable) -> list:
    """Build a sort key with non-float values first, so that floating-point error cannot misalign rows."""
    return [
        (value is not None, value)
        for value in sorted(values, key=lambda value: isinstance(value, float))
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: DataFrame, expected: list[dict]) -> None:
    actual_rows = collect_dicts(actual)
    assert len(actual_rows) == len(expected)
    non_float_columns = [
        name for name, sql_type in actual.dtypes if sql_type not in ("double", "float")
    ]

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _sort_key(row[name] for name in non_float_columns)
        )

    for left, right in zip(sort_rows(actual_rows), sort_rows(expected), strict=True):
        assert list(left) == list(right)
        assert all(
            _values_match(left[name], right[name]) for name in left
        ), f"{left} != {right}"
