"""Plans that run the indexing jobs over historical data and read back their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.operators.dashboards import IMPORTANCE_DASHBOARD, POST_DASHBOARD
from forumpulse.plans.shared import importance_model, load_gazetteer
from forumpulse.schemas import COMMENTS, POSTS, TOPIC_TABLES
from forumpulse.scratch import create_scratch_folder
from forumpulse.sinks.indexes import ReindexedPosts
from forumpulse.sources.replay import replay_table, replay_feeds, stream_in_place
from forumpulse.sources.tables import read_table
from forumpulse.streaming.chain import TrendingChain
from forumpulse.streaming.indexing import CommentIndexer, PostIndexer
from forumpulse.streaming.stages import drain, run_stages


def _run_comment_indexer(spark: SparkSession, data_dir: str) -> CommentIndexer:
    gazetteer = load_gazetteer(spark, data_dir)
    job = CommentIndexer(
        spark,
        create_scratch_folder(spark, "comment-index"),
        importance_model(spark, data_dir),
        gazetteer,
    )
    # Duplicate comments have identical payloads, so processing order does not matter.
    drain(job.stages(stream_in_place(spark, data_dir, TOPIC_TABLES[COMMENTS])))
    return job


def _run_post_indexer(spark: SparkSession, data_dir: str) -> PostIndexer:
    job = PostIndexer(spark, create_scratch_folder(spark, "post-index"))
    topic = replay_table(spark, data_dir, TOPIC_TABLES[POSTS])
    run_stages(job.stages(topic.stream()), topic)
    return job


def comment_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the comments topic into the index, enriched with local times, predicted importance and entities."""
    columns = [
        "doc_id",
        "created_utc",
        "created_local",
        "subreddit",
        "author",
        "body",
        "prediction",
        "words",
    ]
    return _run_comment_indexer(spark, data_dir).read().select(columns)


def post_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the posts topic into the index, keeping the first valid record of each post."""
    columns = [
        "record_no",
        "id",
        "title",
        "url",
        "subreddit",
        "created_utc",
        "created_local",
    ]
    return _run_post_indexer(spark, data_dir).read().select(columns)


def entity_importance_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index comments, then return each saved search's total, daily counts and top entities by predicted importance."""
    searches = read_table(spark, data_dir, "saved_searches")
    return _run_comment_indexer(spark, data_dir).panels(searches, IMPORTANCE_DASHBOARD)


def post_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index posts, then return each saved search's total, daily counts, top subreddits and top title terms."""
    return _run_post_indexer(spark, data_dir).panels(
        read_table(spark, data_dir, "saved_searches"), POST_DASHBOARD
    )


def post_archive_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived posts into a new index, deduplicating them and rejecting those with unparseable dates."""
    index = ReindexedPosts(spark, create_scratch_folder(spark, "reindexed"))
    index.load(read_table(spark, data_dir, "archived_posts"))
    return index.read()


def feed_to_trending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and both indexers, then return each day's top terms and entities from the indexes."""
    gazetteer = load_gazetteer(spark, data_dir)
    pipeline = TrendingChain(
        spark,
        create_scratch_folder(spark, "chain"),
        importance_model(spark, data_dir),
        gazetteer,
    )
    pipeline.ingest.offsets.seed(read_table(spark, data_dir, "stored_offsets"))
    feeds = replay_feeds(spark, data_dir)
    run_stages(
        pipeline.stages(feeds, read_table(spark, data_dir, "subscriptions")),
        *feeds.values(),
    )
    return pipeline.read()
