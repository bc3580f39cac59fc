"""Saved searches with their filters applied: hit counts, result lists and dashboard panels.

A search can filter on one ``subreddit`` (exact match) and on a time range from ``from_ts`` (inclusive) to
``to_ts`` (exclusive). Null filters are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.text import distinct_tokens, tokens
from forumpulse.functions.times import HOUR, ceiling_seconds, floor_divide, utc_day
from forumpulse.operators.joins import lookup
from forumpulse.operators.ranking import PANEL_SIZE, top_per_group
from forumpulse.operators.search import (
    SEARCHED_FIELDS,
    WHOLE_DOCUMENT,
    Analyzer,
    bm25_scores,
    rank_by_best_field,
)
from forumpulse.schemas import COMMENTS, POSTS
from forumpulse.scratch import materialize

_UNBOUNDED_SECONDS = 1 << 62
_ANY_SUBREDDIT = "*"
_FILTER_COLUMNS = (
    "search_id",
    "subreddit AS only_in",
    "nvl(from_ts, to_ts) IS NULL AS any_time",
    "since",
    "until",
)
_FILTER_CONDITION = """(only_in IS NULL OR only_in = subreddit)
    AND (any_time OR (since <= created_utc AND created_utc < until))"""


@dataclass(frozen=True)
class Dashboard:
    """Dashboard configuration: the ``searched`` fields, and the fields with a top-tokens panel (``token_panels``).

    Setting ``importance`` adds a panel of full entity names and breaks down all hits by their stored prediction.
    """

    searched: tuple[str, ...]
    token_panels: tuple[str, ...]
    importance: bool = False


COMMENT_DASHBOARD = Dashboard(("body",), ("subreddit", "author", "body"))
IMPORTANCE_DASHBOARD = Dashboard(SEARCHED_FIELDS[COMMENTS], ("words",), importance=True)
POST_DASHBOARD = Dashboard(SEARCHED_FIELDS[POSTS], ("subreddit", "title"))


def get_search_date_range(searches: DataFrame) -> tuple[date | None, date | None]:
    """Return the first and last UTC day covered by any search, with None for an unbounded end."""

    def get_date_bound(epoch_seconds: Column, bound_column: str) -> Column:
        return F.when(F.count(bound_column) == F.count("*"), utc_day(epoch_seconds))

    first = F.min(ceiling_seconds("from_ts"))
    last = F.max(ceiling_seconds("to_ts")) - 1
    return tuple(
        searches.agg(
            get_date_bound(first, "from_ts"), get_date_bound(last, "to_ts")
        ).first()
    )


def _with_time_bounds(searches: DataFrame) -> DataFrame:
    """Add ``since`` and ``until`` in epoch seconds and drop searches with an empty time range."""
    bounds = {
        "since": F.coalesce(ceiling_seconds("from_ts"), F.lit(-_UNBOUNDED_SECONDS)),
        "until": F.coalesce(ceiling_seconds("to_ts"), F.lit(_UNBOUNDED_SECONDS)),
    }
    return searches.withColumns(bounds).where("since < until")


def _subreddit_scope_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), "subreddit"), F.lit(_ANY_SUBREDDIT))


def summarize_range_hits(
    comments: DataFrame, searches: DataFrame, size: int = PANEL_SIZE
) -> DataFrame:
    """Return ``hits``, ``first_created``, ``last_created`` and ``newest_ids`` per search, ignoring the query text.

    Interior hours of a range use hourly pre-aggregates. Individual comments are joined only to searches
    whose range starts or ends in the same hour, so wide ranges add very little cost.
    """
    newest_first = [F.desc("created_utc"), F.desc("id")]
    scoped = comments.select(
        "id",
        "created_utc",
        floor_divide("created_utc", HOUR).alias("hour"),
        F.explode(
            F.array_distinct(F.array(_subreddit_scope_key(), F.lit(_ANY_SUBREDDIT)))
        ).alias("scope"),
    )
    ranges = _with_time_bounds(searches).select(
        "search_id",
        _subreddit_scope_key().alias("scope"),
        "since",
        "until",
        floor_divide("since", HOUR).alias("first_hour"),
        floor_divide("until", HOUR).alias("last_hour"),
    )

    # Each hourly summary is one count row plus the newest comments, whose hits are null to avoid double counting.
    counts = scoped.groupBy("scope", "hour").agg(
        F.count("*").alias("hits"), F.min("created_utc").alias("created_utc")
    )
    newest_comments = top_per_group(scoped, ["scope", "hour"], newest_first, size).drop(
        "rank"
    )
    hourly_summaries = counts.unionByName(newest_comments, allowMissingColumns=True)
    interior_hits = lookup(hourly_summaries, ranges, ["scope"]).where(
        "first_hour < hour AND hour < last_hour"
    )

    boundaries = ranges.withColumn(
        "hour", F.expr("explode(array_distinct(array(first_hour, last_hour)))")
    )
    boundary_hits = lookup(scoped, boundaries, ["scope", "hour"]).where(
        "since <= created_utc AND created_utc < until"
    )

    all_hits = materialize(
        interior_hits.unionByName(boundary_hits.withColumn("hits", F.lit(1))).select(
            "search_id", "hits", "created_utc", "id"
        )
    )
    totals = all_hits.groupBy("search_id").agg(
        F.sum("hits").alias("hits"),
        F.timestamp_seconds(F.min("created_utc")).alias("first_created"),
        F.timestamp_seconds(F.max("created_utc")).alias("last_created"),
    )
    newest_ids = (
        top_per_group(
            all_hits.where("id IS NOT NULL"), ["search_id"], newest_first, size
        )
        .groupBy("search_id")
        .agg(F.expr("sort_array(collect_list(struct(rank, id))).id AS ids"))
    )
    return (
        searches.join(totals.join(newest_ids, "search_id"), "search_id", "left")
        .fillna({"hits": 0})
        .selectExpr(
            "search_id",
            "hits",
            "first_created",
            "last_created",
            "nvl(ids, array()) AS newest_ids",
        )
    )


def rank_filtered_results(
    documents: DataFrame,
    fields: Sequence[str],
    searches: DataFrame,
    size: int = PANEL_SIZE,
    analyzer: Analyzer = tokens,
) -> DataFrame:
    """Return the most relevant documents that pass each search's filters. Filters do not affect ``score``."""
    scores = bm25_scores(
        documents, fields, searches, analyzer, keep=["subreddit", "created_utc"]
    )
    filtered = lookup(
        scores, _with_time_bounds(searches).selectExpr(*_FILTER_COLUMNS), ["search_id"]
    ).where(_FILTER_CONDITION)
    return rank_by_best_field(filtered.select(scores.columns), fields, size)


def _filtered_matches(
    documents: DataFrame,
    searches: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Return ``search_id`` and ``keys`` for each query token found in a document that passes the search's filters.

    A query with no tokens matches every document.
    """
    query_tokens = (
        _with_time_bounds(searches)
        .withColumn("words", distinct_tokens("query_text"))
        .selectExpr(
            *_FILTER_COLUMNS,
            f"explode(if(size(words) > 0, words, array('{WHOLE_DOCUMENT}'))) AS token",
        )
    )
    token = F.explode(
        F.array_append(distinct_tokens(F.concat_ws(" ", *fields)), WHOLE_DOCUMENT)
    )
    document_tokens = documents.select(
        *keys, "subreddit", "created_utc", token.alias("token")
    )
    return (
        lookup(document_tokens, query_tokens, ["token"])
        .where(_FILTER_CONDITION)
        .select("search_id", *keys)
    )


def panels(
    documents: DataFrame,
    searches: DataFrame,
    dashboard: Dashboard = COMMENT_DASHBOARD,
    size: int = PANEL_SIZE,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Count ``hits`` per search, ``panel`` and ``bucket``, covering the total, each UTC day and the top values.

    ``keys`` uniquely identify a document. Documents with a null timestamp count in every panel except ``day``.
    """
    buckets = {"day": F.array(utc_day("created_utc").cast("string"))}
    buckets |= {field: distinct_tokens(field) for field in dashboard.token_panels}
    measures = {"hits": F.count("*")}
    if dashboard.importance:
        buckets["entity"] = F.array_distinct("entities")
        measures |= {
            "important": F.expr("count_if(prediction = 1)"),
            "unimportant": F.expr("count_if(prediction = 0)"),
        }
    sums = [F.sum(name).alias(name) for name in measures]

    buckets_by_panel = F.map_from_arrays(
        F.lit(list(buckets)), F.array(*buckets.values())
    )
    # Pre-aggregate documents that match the same set of searches before exploding to one row per search.
    search_ids = F.sort_array(F.collect_set("search_id")).alias("searches")
    matches = (
        _filtered_matches(documents, searches, dashboard.searched, keys)
        .groupBy(*keys)
        .agg(search_ids)
    )
    counts = materialize(
        documents.join(matches, list(keys))
        .select("*", F.explode(buckets_by_panel).alias("panel", "buckets"))
        .withColumn("bucket", F.explode("buckets"))
        .groupBy("panel", "bucket", "searches")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .withColumn("search_id", F.explode("searches"))
        .groupBy("search_id", "panel", "bucket")
        .agg(*sums)
    )

    daily_counts = counts.where("panel = 'day'")
    totals = (
        daily_counts.select("search_id", *measures)
        .union(searches.selectExpr("search_id", *["0L"] * len(measures)))
        .groupBy("search_id")
        .agg(F.lit("total").alias("panel"), F.lit("all").alias("bucket"), *sums)
    )
    top_values = top_per_group(
        counts.where("panel != 'day'"),
        ["search_id", "panel"],
        [F.desc("hits"), "bucket"],
        size,
    )
    result = totals.unionByName(daily_counts.where("bucket IS NOT NULL")).unionByName(
        top_values.drop("rank")
    )
    return (
        result.withColumn("avg_prediction", F.try_divide("important", "hits"))
        if dashboard.importance
        else result
    )
