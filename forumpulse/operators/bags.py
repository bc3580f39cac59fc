"""Bag-of-words operators: term frequencies and term positions per document.

Terms are sorted within each document's row so that equal terms form a contiguous run. This avoids a shuffle
and, unlike grouping by document and term, needs no hash table that grows with the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_run_bounds(df: DataFrame, field_suffix: str = "") -> DataFrame:
    """Add ``_bounds``: the start index of each run in ``_sorted``, followed by the end index of the last run."""
    is_boundary_sql = f"get(_sorted, place){field_suffix} IS DISTINCT FROM get(_sorted, place - 1){field_suffix}"
    return df.withColumn(
        "_bounds",
        F.expr(f"filter(sequence(0, size(_sorted)), place -> {is_boundary_sql})"),
    )


def term_counts(
    documents: DataFrame, terms: Column, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each ``term`` in each document.

    Every document also gets one row with a null term and 0 occurrences, so documents without terms are preserved.
    """
    sorted_terms = _with_run_bounds(
        documents.select(*keep_columns, F.sort_array(terms).alias("_sorted"))
    )
    runs_sql = (
        "arrays_zip(array_distinct(_sorted), _bounds, slice(_bounds, 2, size(_bounds)))"
    )
    term_runs = sorted_terms.selectExpr(
        *keep_columns, f"inline_outer({runs_sql}) AS (term, _start, _end)"
    )
    return term_runs.selectExpr(
        *keep_columns, "term", "nvl(_end - _start, 0L) AS occurrences"
    )


def term_positions(
    documents: DataFrame, terms: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the ascending, zero-based ``positions`` of each ``term`` per document, with the document ``length``."""
    sort_sql = f"sort_array(transform({terms}, (term, position) -> struct(term, position))) AS _sorted"
    sorted_terms = _with_run_bounds(
        documents.selectExpr(*keep_columns, sort_sql), ".term"
    )
    runs_sql = """transform(slice(_bounds, 2, size(_bounds)), (bound, run) -> struct(
        _sorted[bound - 1].term, transform(sequence(_bounds[run], bound - 1), place -> _sorted[place].position)))"""
    # Compute the length first: selecting it alongside the generator would copy the array into every output row.
    with_length = sorted_terms.withColumn("length", F.size("_sorted"))
    return with_length.selectExpr(
        *keep_columns, "length", f"inline({runs_sql}) AS (term, positions)"
    )
