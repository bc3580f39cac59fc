"""Batch full-text search for a table of saved searches.

Searches are equi-joined to documents on tokens, so cost scales with the number of matches rather than the
cross product. Documents have a unique ``id``; searches have ``search_id`` and ``query_text``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.text import tokens
from forumpulse.operators.bags import term_positions
from forumpulse.operators.joins import lookup
from forumpulse.operators.ranking import PANEL_SIZE, top_per_group
from forumpulse.schemas import COMMENTS, POSTS
from forumpulse.scratch import materialize

# Converts a text column to an array of tokens.
Analyzer = Callable[[Column | str], Column]

# Standard BM25 parameters for term-frequency saturation and length normalisation.
K1 = 1.2
B = 0.75
# Compare scores at this precision so that ties do not depend on floating-point summation order.
_SCORE_DECIMALS = 6

# The searchable text fields of each index.
SEARCHED_FIELDS = {
    COMMENTS: ("body", "author", "subreddit", "words"),
    POSTS: ("title", "url", "subreddit", "id"),
}

# Sentinel token for a whole document. It cannot collide because no analyzer emits an empty token.
WHOLE_DOCUMENT = ""


def tokenize_fields(
    documents: DataFrame,
    fields: Sequence[str],
    keep: Sequence[str] = ("id",),
    analyzer: Analyzer = tokens,
) -> DataFrame:
    """Return one row per document and ``field``, with the field's ``tokens``."""
    stack_args = ", ".join(f"'{field}', {field}" for field in fields)
    unpivoted_df = documents.selectExpr(
        *keep, f"stack({len(fields)}, {stack_args}) AS (field, text)"
    )
    return unpivoted_df.select(*keep, "field", analyzer("text").alias("tokens"))


def build_postings(
    documents: DataFrame, fields: Sequence[str], analyzer: Analyzer = tokens
) -> DataFrame:
    """Return ``occurrences``, ``positions`` and ``field_length`` per document, field and distinct token."""
    positions_df = term_positions(
        tokenize_fields(documents, fields, analyzer=analyzer), "tokens", ["id", "field"]
    )
    return positions_df.selectExpr(
        "id",
        "field",
        "term AS token",
        "size(positions) AS occurrences",
        "positions",
        "length AS field_length",
    )


def _query_tokens(searches: DataFrame, tokens_col: Column) -> DataFrame:
    tokenized_df = searches.select("search_id", tokens_col.alias("tokens"))
    return tokenized_df.selectExpr(
        "search_id",
        "size(tokens) AS query_length",
        "posexplode(tokens) AS (place, token)",
    )


def any_token_matches(
    documents: DataFrame, field: str, searches: DataFrame, analyzer: Analyzer = tokens
) -> DataFrame:
    """Return the (search, document) pairs that share a token, with ``matched_tokens`` and ``matches_all``."""
    query_tokens = _query_tokens(
        searches, F.array_distinct(analyzer("query_text"))
    ).drop("place")
    doc_tokens = documents.select("id", F.explode(analyzer(field)).alias("token"))
    return (
        lookup(doc_tokens, query_tokens, ["token"])
        .groupBy("id", "search_id", "query_length")
        .agg(F.sort_array(F.collect_set("token")).alias("matched_tokens"))
        .selectExpr(
            "search_id",
            "id",
            "matched_tokens",
            "size(matched_tokens) = query_length AS matches_all",
        )
    )


def phrase_matches(
    documents: DataFrame, field: str, searches: DataFrame, analyzer: Analyzer = tokens
) -> DataFrame:
    """Return the (search, document) pairs with an exact phrase match, with ``occurrences`` and ``first_position``.

    Token matches are grouped by implied phrase start position; a group containing every query token is a match.
    """
    doc_tokens = documents.select(
        "id", F.posexplode(analyzer(field)).alias("position", "token")
    )
    token_matches = lookup(
        doc_tokens, _query_tokens(searches, analyzer("query_text")), ["token"]
    )
    return (
        token_matches.groupBy(
            "id", "search_id", "query_length", F.expr("position - place AS start")
        )
        .count()
        .where("count = query_length")
        .groupBy("search_id", "id")
        .agg(
            F.count("*").cast("int").alias("occurrences"),
            F.min("start").alias("first_position"),
        )
    )


def bm25_scores(
    documents: DataFrame,
    fields: Sequence[str],
    searches: DataFrame,
    analyzer: Analyzer = tokens,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the BM25 ``score`` per search, document and matching ``field``, passing through the ``keep`` columns."""
    query_tokens = _query_tokens(
        searches, F.array_distinct(analyzer("query_text"))
    ).select("search_id", "token")
    vocabulary = query_tokens.select(
        F.explode(F.array("token", F.lit(WHOLE_DOCUMENT))).alias("token")
    ).distinct()

    # A single pass over the text yields query term frequencies and, in rows with a null id, a field length histogram.
    doc_cols = ["id", *keep]
    doc_tokens = (
        tokenize_fields(documents, fields, doc_cols, analyzer)
        .withColumn("length", F.size("tokens"))
        .select(
            *doc_cols,
            "field",
            "length",
            F.explode(F.array_append("tokens", WHOLE_DOCUMENT)).alias("token"),
        )
    )
    masked_doc_cols = [
        F.when(F.col("token") != WHOLE_DOCUMENT, F.col(name)).alias(name)
        for name in doc_cols
    ]
    counts_df = materialize(
        lookup(doc_tokens, vocabulary, ["token"], "left_semi")
        .groupBy(*masked_doc_cols, "field", "token", "length")
        .agg(F.count("*").alias("tf"))
    )
    term_freqs = counts_df.where("id IS NOT NULL")
    field_stats = (
        counts_df.where("id IS NULL AND length > 0")
        .groupBy("field")
        .agg(
            F.sum("tf").alias("n"), F.expr("sum(tf * length) / sum(tf) AS mean_length")
        )
    )
    idf_weights = (
        term_freqs.groupBy("field", "token")
        .agg(F.count("*").alias("df"))
        .join(field_stats, "field")
        .join(query_tokens, "token")
        .selectExpr(
            "search_id",
            "field",
            "token",
            "mean_length",
            "ln(1 + (n - df + 0.5D) / (df + 0.5D)) AS idf",
        )
    )
    saturation = F.col("tf") + K1 * (1 - B + B * F.col("length") / F.col("mean_length"))
    score = F.sum(F.col("idf") * (K1 + 1) * F.col("tf") / saturation)
    weighted_df = lookup(term_freqs, materialize(idf_weights), ["field", "token"])
    return weighted_df.groupBy("search_id", *doc_cols, "field").agg(
        score.alias("score")
    )


def rank_by_best_field(
    scores: DataFrame, fields: Sequence[str], limit: int = PANEL_SIZE
) -> DataFrame:
    """Rank each search's documents by their highest-scoring ``field``, preferring the earlier field on ties."""
    rounded_score = F.round("score", _SCORE_DECIMALS)
    if len(fields) > 1:
        group_cols = scores.drop("field", "score").columns
        sort_key = F.struct(
            rounded_score, -F.array_position(F.lit(list(fields)), F.col("field"))
        )
        best_field_df = scores.groupBy(*group_cols).agg(
            F.max_by(F.struct("field", "score"), sort_key).alias("best")
        )
        scores = best_field_df.select(*group_cols, "best.*")
    return top_per_group(scores, ["search_id"], [rounded_score.desc(), "id"], limit)


def rank_by_relevance(
    documents: DataFrame,
    fields: Sequence[str],
    searches: DataFrame,
    limit: int = PANEL_SIZE,
    analyzer: Analyzer = tokens,
) -> DataFrame:
    """Return the top documents per search by BM25, with their ``rank``, best ``field`` and its ``score``."""
    return rank_by_best_field(
        bm25_scores(documents, fields, searches, analyzer), fields, limit
    )
