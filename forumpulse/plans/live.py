"""Plans that replay historical data through the streaming panels and return their final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.plans.shared import importance_model
from forumpulse.schemas import COMMENTS, FEED_TABLES, POSTS, TOPIC_TABLES
from forumpulse.scratch import create_scratch_folder
from forumpulse.sources.replay import replay_table, replay_feeds, stream_in_place
from forumpulse.sources.tables import union_kinds
from forumpulse.streaming.counts import (
    ActivitySpikes,
    CommentPanel,
    HourlyCounts,
    PredictionHistogram,
)
from forumpulse.streaming.repeats import DeliveryDeduplicator
from forumpulse.streaming.responses import EarlyComments
from forumpulse.streaming.stages import drain, run_stages
from forumpulse.streaming.terms import DailyHeavyHitters, TermTotals, TrendingTerms


def _run_and_read_panel(
    spark: SparkSession, data_dir: str, panel: CommentPanel
) -> DataFrame:
    feed = replay_table(spark, data_dir, FEED_TABLES[COMMENTS], panel.COLUMNS)
    run_stages(panel.stages(feed.stream()), feed)
    return panel.read()


def stream_dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both feeds, dropping deliveries within an hour of the same item's previous delivery."""
    job = DeliveryDeduplicator(spark, create_scratch_folder(spark, "repeats"))
    feeds = replay_feeds(spark, data_dir, job.COLUMNS)
    run_stages(
        job.stages(union_kinds(lambda kind: feeds[kind].stream())), *feeds.values()
    )
    return job.read()


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per hour and subreddit. Those arriving over an hour after window end are counted separately."""
    return _run_and_read_panel(
        spark, data_dir, HourlyCounts(spark, create_scratch_folder(spark, "hourly"))
    )


def stream_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms per six-hour window, sliding every two hours."""
    return _run_and_read_panel(
        spark, data_dir, TrendingTerms(spark, create_scratch_folder(spark, "trending"))
    )


def stream_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a subreddit's comment count exceeds three times its hourly average over the prior day."""
    return _run_and_read_panel(
        spark, data_dir, ActivitySpikes(spark, create_scratch_folder(spark, "spikes"))
    )


def stream_prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per hour by predicted importance, scoring them on arrival with the saved model."""
    panel = PredictionHistogram(
        spark,
        create_scratch_folder(spark, "predictions"),
        importance_model(spark, data_dir),
    )
    return _run_and_read_panel(spark, data_dir, panel)


def approx_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's top ten terms using streaming sketches whose size does not grow with the vocabulary."""
    return _run_and_read_panel(
        spark,
        data_dir,
        DailyHeavyHitters(spark, create_scratch_folder(spark, "heavy-terms")),
    )


def stream_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each token's document count, occurrence count and first and last use in the comments topic."""
    job = TermTotals(spark, create_scratch_folder(spark, "term-totals"))
    drain(job.stages(stream_in_place(spark, data_dir, TOPIC_TABLES[COMMENTS])))
    return job.read()


def stream_early_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's comment count, commenter count and time to first reply within its first hour."""
    job = EarlyComments(spark, create_scratch_folder(spark, "responses"))
    feeds = replay_feeds(spark, data_dir, [*job.POST_COLUMNS, *job.COMMENT_COLUMNS])
    run_stages(
        job.stages(feeds[POSTS].stream(), feeds[COMMENTS].stream()), *feeds.values()
    )
    return job.read()
