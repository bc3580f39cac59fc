"""Batch scoring of historical comments with the importance classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.text import tokens
from forumpulse.model.classifier import IMPORTANT
from forumpulse.operators.ranking import top_per_group
from forumpulse.operators.terms import rank_by_frequency
from forumpulse.plans.shared import importance_model, load_gazetteer
from forumpulse.sources.tables import read_comments


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each comment's probability of being important using the saved model."""
    model = importance_model(spark, data_dir)
    scored = model.score(
        read_comments(spark, data_dir, "subreddit", "body"), "id", "body", ["subreddit"]
    )
    return scored.select(
        "id",
        "subreddit",
        "known_terms",
        model.probability().alias("probability"),
        "prediction",
    )


def prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class counts and the mean, min and max prediction per subreddit."""
    is_important = F.col("prediction") == IMPORTANT
    return (
        score_comments(spark, data_dir)
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("comments"),
            F.count_if(is_important).alias("important"),
            F.count_if(~is_important).alias("unimportant"),
            F.avg("prediction").alias("avg_prediction"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
        )
    )


def _score_comment_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return importance_model(spark, data_dir).with_scores(
        read_comments(spark, data_dir, "body"), "id", "body"
    )


def _top_by_prediction(
    scored: DataFrame, terms: Column, name: str, size: int
) -> DataFrame:
    term_counts = (
        scored.withColumn("term", F.explode(F.array_distinct(terms)))
        .groupBy("term")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.col("prediction") == IMPORTANT).alias("important"),
        )
    )
    return rank_by_frequency(term_counts, size=size).selectExpr(
        "rank",
        f"term AS {name}",
        "documents AS comments",
        "important",
        "documents - important AS unimportant",
        "important / documents AS important_share",
    )


def top_terms_by_prediction(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Return the top terms by document frequency, with comment counts split by predicted importance."""
    return _top_by_prediction(
        _score_comment_bodies(spark, data_dir), tokens("body"), "token", size
    )


def top_entities_by_prediction(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Return the top entities by document frequency, with comment counts split by predicted importance."""
    tagged = load_gazetteer(spark, data_dir).with_entities(
        _score_comment_bodies(spark, data_dir), "id", "body"
    )
    return _top_by_prediction(tagged, F.col("entities"), "entity", size)


def most_important_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten comments per subreddit by predicted probability of being important."""
    model = importance_model(spark, data_dir)
    scored = model.with_scores(
        read_comments(spark, data_dir, "subreddit", "author", "body"), "id", "body"
    )
    predictions = scored.select(
        "subreddit", "id", "author", "body", model.probability().alias("probability")
    )
    ranked = top_per_group(predictions, ["subreddit"], [F.desc("probability"), "id"])
    return ranked.select("subreddit", "rank", "id", "author", "body", "probability")
