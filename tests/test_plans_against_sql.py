"""Every plan with an equivalent SQL query must return the same rows as that query in DuckDB."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from forumpulse.plans import catalog
from tests.comparing import assert_same_rows, query_duckdb

PLANS = catalog()


def get_equivalent_sql(plan_name: str) -> str | None:
    module = f"{PLANS[plan_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), plan_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


PLANS_WITH_SQL = [name for name in PLANS if get_equivalent_sql(name)]
EMPTY_INPUT_ROW_COUNTS = {
    "importance_holdout_report": 1,
    "importance_penalty_search": 3,
}
PLANS_WITH_LARGE_TABLE_PATH = [
    "backfill_newest",
    "restart_dedup",
    "key_order_violations",
    "training_vocabulary",
    "comment_tfidf",
    "entity_mentions",
    "entity_pairs",
    "significant_terms",
    "phrase_search",
    "post_search_best_field",
    "date_range_filter",
    "dashboard_refresh",
    "thread_depths",
    "thread_branch_sizes",
]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql(spark, data_dir, name):
    expected = query_duckdb(data_dir, get_equivalent_sql(name))
    assert expected
    assert_same_rows(PLANS[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", PLANS_WITH_LARGE_TABLE_PATH)
@pytest.mark.usefixtures("nothing_is_small")
def test_plan_matches_sql_without_broadcasts(spark, awkward_dir, name):
    assert_same_rows(
        PLANS[name](spark, awkward_dir),
        query_duckdb(awkward_dir, get_equivalent_sql(name)),
    )


@pytest.mark.parametrize("name", PLANS)
def test_plan_accepts_empty_tables(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
