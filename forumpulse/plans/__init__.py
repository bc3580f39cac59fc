"""Predefined reports and jobs. Each plan takes a SparkSession and a data directory and returns a DataFrame.

Unless stated otherwise, posts and comments are deduplicated by id, keeping the first delivery, and comments
without a body are excluded. Where possible, a companion ``<module>_sql`` module provides equivalent DuckDB
queries, which the tests use as a reference.
"""

from __future__ import annotations

import inspect

from forumpulse.plans import (
    activity,
    entities,
    estimates,
    indexing,
    ingest,
    live,
    records,
    scoring,
    search,
    terms,
    training,
)
from forumpulse.plans.shared import Plan

_MODULES = (
    ingest,
    records,
    indexing,
    training,
    scoring,
    entities,
    terms,
    search,
    activity,
    live,
    estimates,
)


def catalog() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
