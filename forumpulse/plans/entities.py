"""Named entity reports: mentions per comment, rankings, co-occurrence and story clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.functions.text import capital_runs, format_as_tuple
from forumpulse.functions.times import utc_day
from forumpulse.model.recognisers import (
    ModelEntityExtractor,
    fit_capitalisation_extractor,
)
from forumpulse.operators import entities
from forumpulse.plans.shared import load_gazetteer
from forumpulse.scratch import create_scratch_folder
from forumpulse.sinks.tables import BatchLog
from forumpulse.sources.tables import read_comments


def _read_comments_with_entities(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return load_gazetteer(spark, data_dir).with_entities(
        read_comments(spark, data_dir, "body", *columns), "id", "body"
    )


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gazetteer match in each comment, with its character offset and entity type."""
    return load_gazetteer(spark, data_dir).mentions(
        read_comments(spark, data_dir, "body"), "id", "body"
    )


def entity_capital_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract runs of capitalised words from each comment as candidate entities, without a gazetteer."""
    extracted = read_comments(spark, data_dir, "body").select(
        "id", capital_runs("body").alias("entities")
    )
    return extracted.withColumn("words", format_as_tuple("entities"))


def entity_model_mentions(
    spark: SparkSession, data_dir: str, recogniser: ModelEntityExtractor | None = None
) -> DataFrame:
    """Extract each comment's entities with a statistical model, write them to a table and return its contents.

    If ``recogniser`` is not provided, one is fitted on the capitalisation patterns of the comments.
    """
    comments = read_comments(spark, data_dir, "body")
    extracted = (
        recogniser or fit_capitalisation_extractor(comments, "body")
    ).with_entities(comments, "id", "body")
    schema = {"id": "string", "entities": "array<string>", "words": "string"}
    table = BatchLog(spark, create_scratch_folder(spark, "entities"), schema)
    table.append(0, extracted.withColumn("words", format_as_tuple("entities")))
    return table.read()


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned entities, both by full name and by individual name token."""
    ranked = entities.most_mentioned(_read_comments_with_entities(spark, data_dir))
    return ranked.selectExpr(
        "unit", "rank", "term", "documents AS comments", "occurrences"
    )


def trending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most mentioned entities, with subreddit counts and previous-day comment counts."""
    comments = _read_comments_with_entities(
        spark, data_dir, "created_utc", "subreddit"
    ).withColumn("day", utc_day("created_utc"))
    return entities.trending(comments).selectExpr(
        "day",
        "rank",
        "term AS entity",
        "documents AS comments",
        "subreddits",
        "previous_documents AS previous_comments",
    )


def entity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of entities that co-occur in a comment, with their counts and lift."""
    return entities.compute_pair_lift(
        _read_comments_with_entities(spark, data_dir)
    ).selectExpr(
        "entity_a",
        "entity_b",
        "documents AS comments",
        "documents_a AS comments_a",
        "documents_b AS comments_b",
        "lift",
    )


def entity_story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each day's entities into stories: connected components of the co-occurrence graph."""
    comments = _read_comments_with_entities(spark, data_dir, "created_utc").withColumn(
        "day", utc_day("created_utc")
    )
    return entities.cluster_stories(comments).withColumnRenamed("documents", "comments")
