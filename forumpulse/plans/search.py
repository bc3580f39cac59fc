"""Plans that run the saved searches against all comments and posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forumpulse.functions.english import english_stems
from forumpulse.operators import dashboards, query_language, search
from forumpulse.schemas import POSTS
from forumpulse.sources.tables import read_comments, read_items, read_table

SEARCH_BAR_QUERIES = (
    "example and not author:bot",
    'subreddit:Talk and (works or "grand fair")',
    'body:velm* or author:deleted and created_utc>="2024-10-27 01:00:00"',
    "not author:*",
    'deleted and not (body:the or created_utc<"2024-10-22 00:00:00")',
)


def _read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_searches")


def standard_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build postings with term frequencies and positions for each comment's body, subreddit and author."""
    fields = ["body", "subreddit", "author"]
    return search.build_postings(read_comments(spark, data_dir, *fields), fields)


def match_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the comments that contain at least one query token."""
    return search.any_token_matches(
        read_comments(spark, data_dir, "body"),
        "body",
        _read_saved_searches(spark, data_dir),
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the comments that contain the query as an exact phrase."""
    return search.phrase_matches(
        read_comments(spark, data_dir, "body"),
        "body",
        _read_saved_searches(spark, data_dir),
    )


def query_language_search(
    spark: SparkSession, data_dir: str, queries: Sequence[str] = SEARCH_BAR_QUERIES
) -> DataFrame:
    """Return the comments matching each search-bar query, supporting field, phrase, prefix, time and boolean syntax."""
    fields = ["body", "subreddit", "author"]
    matches = query_language.match_queries(
        read_comments(spark, data_dir, "created_utc", *fields), fields, queries
    )
    return matches.selectExpr(
        "query_no",
        "id",
        "subreddit",
        "author",
        "timestamp_seconds(created_utc) AS created_utc",
    )


def bm25_top_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten comments per saved search by BM25 score."""
    top_hits = search.rank_by_relevance(
        read_comments(spark, data_dir, "body"),
        ["body"],
        _read_saved_searches(spark, data_dir),
    )
    return top_hits.select("search_id", "rank", "id", "score")


def english_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant comments per saved search, using stop word removal and English stemming."""
    comments = read_comments(spark, data_dir, "body")
    top_hits = search.rank_by_relevance(
        comments,
        ["body"],
        _read_saved_searches(spark, data_dir),
        analyzer=english_stems,
    )
    return top_hits.select("search_id", "rank", "id", "score")


def filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant comments within each saved search's subreddit and time range."""
    comments = read_comments(spark, data_dir, "subreddit", "created_utc", "body")
    return dashboards.rank_filtered_results(
        comments, ["body"], _read_saved_searches(spark, data_dir)
    ).selectExpr(
        "search_id",
        "rank",
        "id",
        "subreddit",
        "timestamp_seconds(created_utc) AS created_utc",
        "score",
    )


def post_search_best_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant posts per saved search, ranked by each post's highest-scoring field."""
    posts = read_items(spark, data_dir, POSTS, "title", "url", "subreddit")
    top_hits = search.rank_by_relevance(
        posts, search.SEARCHED_FIELDS[POSTS], _read_saved_searches(spark, data_dir)
    )
    return top_hits.selectExpr(
        "search_id", "rank", "id", "field AS best_field", "score"
    )


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments matching each saved search's time range and subreddit filter, and list the ten newest."""
    return dashboards.summarize_range_hits(
        read_comments(spark, data_dir, "subreddit", "created_utc"),
        _read_saved_searches(spark, data_dir),
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard panels for each saved search: total, timeline, and top subreddits, authors and terms."""
    comments = read_comments(
        spark, data_dir, "created_utc", *dashboards.COMMENT_DASHBOARD.token_panels
    )
    return dashboards.panels(comments, _read_saved_searches(spark, data_dir))
