"""Plans for text analysis and for top, trending, rising and significant terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.english import english_stems
from forumpulse.functions.text import tokens
from forumpulse.functions.times import utc_day, utc_hour
from forumpulse.functions.unicode_words import unicode_words
from forumpulse.operators import terms
from forumpulse.schemas import POSTS
from forumpulse.sources.tables import read_comments, read_items, read_texts


def english_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's English stems in text order, with stop words removed."""
    return read_comments(spark, data_dir, "body").select(
        "id", english_stems("body").alias("stems")
    )


def unicode_word_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each comment body and post title on Unicode word boundaries."""
    return read_texts(spark, data_dir).select(
        "kind", "id", unicode_words("text").alias("tokens")
    )


def top_body_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten comment terms by document frequency, with the share of comments containing each."""
    ranked = terms.top_terms(read_comments(spark, data_dir, "body"), tokens("body"))
    return ranked.selectExpr(
        "rank",
        "term AS token",
        "documents AS comments",
        "documents / group_documents AS share",
    )


def top_subreddits_and_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active subreddits and authors, by exact name and by name token."""
    comment_names = read_comments(spark, data_dir, "subreddit", "author").selectExpr(
        "stack(2, 'comment_subreddit', subreddit, 'comment_author', author) AS (field, name)"
    )
    post_names = read_items(spark, data_dir, POSTS, "subreddit").selectExpr(
        "'post_subreddit'", "subreddit"
    )
    name_counts = (
        comment_names.union(post_names)
        .where("name IS NOT NULL")
        .groupBy("field", "name")
        .count()
    )

    terms_by_unit = F.create_map(
        F.lit("name"), F.array("name"), F.lit("token"), F.array_distinct(tokens("name"))
    )
    term_counts = (
        name_counts.select(
            "field", "count", F.explode(terms_by_unit).alias("unit", "terms")
        )
        .withColumn("term", F.explode("terms"))
        .groupBy("field", "unit", "term")
        .agg(F.sum("count").alias("documents"))
    )
    return terms.rank_by_frequency(term_counts, ["field", "unit"]).select(
        "field", "unit", "rank", "term", "documents"
    )


def top_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten title terms per subreddit, with the summed document count of all other terms."""
    posts = read_items(spark, data_dir, POSTS, "subreddit", "title")
    return terms.top_terms_with_other_count(
        posts, tokens("title"), ["subreddit"]
    ).selectExpr(
        "subreddit",
        "rank",
        "term AS token",
        "documents AS posts",
        "other_documents AS other_posts",
    )


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten comment terms per UTC hour by document frequency."""
    comments = read_comments(spark, data_dir, "created_utc", "body")
    comments_with_hour = comments.withColumn("hour_start", utc_hour("created_utc"))
    return terms.top_terms(
        comments_with_hour, tokens("body"), ["hour_start"]
    ).selectExpr(
        "hour_start",
        "rank",
        "term AS token",
        "documents AS comments",
        "group_documents AS hour_comments",
    )


def trending_english_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top English stems across comments and post titles, for a word cloud."""
    texts_with_day = read_texts(spark, data_dir, "created_utc").withColumn(
        "day", utc_day("created_utc")
    )
    ranked = terms.top_stems(texts_with_day, "text", ["day"])
    return ranked.selectExpr("day", "rank", "term AS stem", "documents", "display_word")


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten terms by day-over-day growth in document frequency."""
    comments_with_day = read_comments(
        spark, data_dir, "created_utc", "body"
    ).withColumn("day", utc_day("created_utc"))
    return terms.top_rising_terms(comments_with_day, tokens("body")).selectExpr(
        "day",
        "rank",
        "term AS token",
        "documents AS comments",
        "previous_documents AS previous_comments",
        "growth",
    )


def significant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terms most overrepresented in each subreddit relative to all comments."""
    comments = read_comments(spark, data_dir, "subreddit", "body")
    return terms.top_significant_terms(
        comments, tokens("body"), "subreddit"
    ).selectExpr(
        "subreddit",
        "rank",
        "term AS token",
        "documents AS comments",
        "all_documents AS all_comments",
        "score",
    )
