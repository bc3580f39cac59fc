"""End-to-end pipeline from the feeds through the topics and both indexes to the daily trending report."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.text import tokens
from forumpulse.functions.times import utc_day
from forumpulse.model.classifier import IMPORTANT, TextClassifier
from forumpulse.operators.ranking import PANEL_SIZE
from forumpulse.operators.terms import rank_by_frequency
from forumpulse.schemas import COMMENTS, KINDS, POSTS
from forumpulse.sources.folders import FolderSource
from forumpulse.streaming.indexing import (
    CommentIndexer,
    ConsumerOptions,
    EntityExtractor,
    PostIndexer,
)
from forumpulse.streaming.ingest import FeedIngest, IngestOptions
from forumpulse.streaming.stages import Stage


class TrendingChain:
    """A pipeline of three stages that share data only through stored tables, so each can restart independently.

    ``indexer_options`` maps each kind to its indexer's options, such as the trigger interval and an external search
    service. Every item is stored in both a topic and an index, so index compression is always enabled.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: TextClassifier | None,
        entity_extractor: EntityExtractor | None,
        options: IngestOptions | None = None,
        indexer_options: Mapping[str, ConsumerOptions] | None = None,
    ):
        base_options = {
            kind: (indexer_options or {}).get(kind, ConsumerOptions()) for kind in KINDS
        }
        # These topics are written from typed feeds, so their timestamps need no range check.
        resolved_options = {
            kind: replace(base_options[kind], wide_times=True, gzip=True)
            for kind in KINDS
        }
        self.ingest = FeedIngest(spark, f"{folder}/ingest", options)
        self.comments = CommentIndexer(
            spark,
            f"{folder}/comments",
            model,
            entity_extractor,
            resolved_options[COMMENTS],
        )
        self.posts = PostIndexer(spark, f"{folder}/posts", resolved_options[POSTS])

    def stages(
        self, feeds: Mapping[str, FolderSource], subscriptions_df: DataFrame
    ) -> list[Stage]:
        return [
            *self.ingest.stages(feeds, subscriptions_df),
            *self.comments.stages(self.ingest.topics[COMMENTS].source().stream()),
            *self.posts.stages(self.ingest.topics[POSTS].source().stream()),
        ]

    def read(self) -> DataFrame:
        return compute_daily_trends(self.comments.read(), self.posts.read())


def compute_daily_trends(
    comments_df: DataFrame, posts_df: DataFrame, top_n: int = PANEL_SIZE
) -> DataFrame:
    """Return the top terms per UTC day and field (body, entity, title), with their counts of important comments."""
    day = utc_day(F.unix_seconds("created_utc")).alias("day")
    terms_by_field = F.create_map(
        F.lit("body"), tokens("body"), F.lit("entity"), "entities"
    )
    comment_terms_df = comments_df.select(
        day,
        F.explode(terms_by_field).alias("field", "terms"),
        (F.col("prediction") == IMPORTANT).cast("int").alias("flag"),
    )
    post_terms_df = posts_df.select(
        day, F.lit("title").alias("field"), tokens("title").alias("terms")
    )
    term_counts_df = (
        comment_terms_df.unionByName(post_terms_df, allowMissingColumns=True)
        .withColumn("term", F.explode(F.array_distinct("terms")))
        .groupBy("day", "field", "term")
        .agg(F.count("*").alias("documents"), F.sum("flag").alias("important"))
    )
    top_terms_df = rank_by_frequency(term_counts_df, ["day", "field"], top_n)
    return top_terms_df.select("day", "field", "rank", "term", "documents", "important")
