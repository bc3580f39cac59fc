"""Tests for live panel behavior across micro-batches, crashes and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from forumpulse.model.training import load_or_fit_model
from forumpulse.schemas import COMMENTS, FEED_SCHEMAS, POSTS, RECORD_SCHEMA
from forumpulse.sources.folders import EARLIEST
from forumpulse.streaming.counts import (
    ActivitySpikes,
    HourlyCounts,
    PredictionHistogram,
)
from forumpulse.streaming.repeats import DeliveryDeduplicator
from forumpulse.streaming.responses import EarlyComments
from forumpulse.streaming.stages import Stage, drain, run_live
from forumpulse.streaming.tail import TopicTail
from forumpulse.streaming.terms import DailyHeavyHitters, TermTotals, TrendingTerms
from tests.building import (
    START_EPOCH_SECONDS,
    LandingFolder,
    make_comment_payload,
    crash_after_next_write,
    delivery,
    to_utc_datetime,
    record,
)
from tests.comparing import collect_sorted_tuples

SECONDS_PER_HOUR = 3600


@pytest.fixture
def feed(spark, tmp_path):
    return LandingFolder(
        spark, tmp_path / "feed", {"kind": "string", **FEED_SCHEMAS[COMMENTS]}
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "panel")


def hour(offset_hours):
    return to_utc_datetime(START_EPOCH_SECONDS + offset_hours * SECONDS_PER_HOUR)


def crash_each_stage(stages):
    for stage in stages:
        crash_after_next_write(stage)


def test_hourly_counts_store_late_comments_separately_without_double_counting(
    spark, feed, folder
):
    feed.add(
        delivery(1, "on time", 5, 2 * SECONDS_PER_HOUR - 0.001),
        delivery(2, "late", 5, 2 * SECONDS_PER_HOUR),
        delivery(3, "bare", body=None),
    )
    crash_each_stage(HourlyCounts(spark, folder).stages(feed.stream()))
    feed.add(
        delivery(3, "bare", body=None),
        delivery(4, "bare"),
        delivery(5, "late", 5),
        delivery(6, "early", SECONDS_PER_HOUR, 0),
    )
    panel = HourlyCounts(spark, folder)
    drain(panel.stages(feed.stream()))

    assert collect_sorted_tuples(panel.read()) == [
        (hour(0), "cats", 1, 1),
        (hour(1), "cats", 1, 0),
    ]
    assert collect_sorted_tuples(panel.late.read().select("id")) == [("late",)]


def test_restarted_prediction_panel_loads_saved_model_without_double_counting(
    spark, tmp_path, feed, folder
):
    def build_panel(load_examples):
        return PredictionHistogram(
            spark,
            folder,
            load_or_fit_model(spark, str(tmp_path / "model"), load_examples),
        )

    examples_df = spark.sql(
        "VALUES (1L, 'good', 1F), (2L, 'bad', 0F) AS examples(row_no, text, score)"
    )
    feed.add(delivery(1, "a", body="good"))
    crash_each_stage(build_panel(lambda: examples_df).stages(feed.stream()))
    feed.add(delivery(2, "a", body="good"), delivery(3, "b", body="bad"))
    restarted_panel = build_panel(lambda: pytest.fail("the model was fitted again"))
    drain(restarted_panel.stages(feed.stream()))
    assert collect_sorted_tuples(restarted_panel.read()) == [(hour(0), 2, 1, 1)]


def test_late_comments_retract_one_alert_and_raise_another(spark, feed, folder):
    feed.add(*[delivery(i, f"a{i}", 24 * SECONDS_PER_HOUR) for i in range(5)])
    panel = ActivitySpikes(spark, folder)
    crash_each_stage(panel.stages(feed.stream()))
    assert collect_sorted_tuples(panel.read()) == [("cats", hour(24), 5, 0.0)]

    feed.add(*[delivery(10 + i, f"b{i}", 0) for i in range(40)])
    panel = ActivitySpikes(spark, folder)
    drain(panel.stages(feed.stream()))
    assert collect_sorted_tuples(panel.read()) == [("cats", hour(0), 40, 0.0)]


def test_unranked_term_can_enter_top_k_in_later_batch(spark, feed, folder):
    def build_panel():
        return TrendingTerms(spark, folder, window_hours=2, slide_hours=1, size=1)

    feed.add(delivery(1, "a", body="the ant bee"), delivery(2, "b", body="the ant ant"))
    crash_each_stage(build_panel().stages(feed.stream()))
    feed.add(
        delivery(3, "c", SECONDS_PER_HOUR, body="bee"),
        delivery(4, "d", SECONDS_PER_HOUR, body="the bee"),
        delivery(5, "a", body="ant"),
    )
    drain(build_panel().stages(feed.stream()))
    assert collect_sorted_tuples(build_panel().read()) == [
        (hour(-1), 1, "ant", 2),
        (hour(0), 1, "bee", 3),
        (hour(1), 1, "bee", 2),
    ]


def test_daily_summaries_stay_bounded_and_persist_across_restart(spark, feed, folder):
    feed.add(*[delivery(i, f"a{i}", body=f"hot rare{i}") for i in range(20)])
    crash_each_stage(DailyHeavyHitters(spark, folder, capacity=5).stages(feed.stream()))
    feed.add(*[delivery(i, f"a{i}", body=f"hot rare{i}") for i in range(20, 30)])
    panel = DailyHeavyHitters(spark, folder, capacity=5, size=1)
    drain(panel.stages(feed.stream()))

    assert panel.summaries.read().count() == 5
    assert collect_sorted_tuples(panel.read()) == [(hour(0).date(), 1, "hot", 30)]


def test_term_totals_deduplicate_payloads_across_batches(spark, tmp_path, folder):
    topic = LandingFolder(spark, tmp_path / "topic", RECORD_SCHEMA)
    topic.add(record(1, make_comment_payload("ant ant")), record(2, "[]"))
    crash_each_stage(TermTotals(spark, folder).stages(topic.stream()))
    topic.add(
        record(3, make_comment_payload("ant ant")),
        record(4, make_comment_payload("Ant bee", created_utc=None)),
    )
    job = TermTotals(spark, folder)
    drain(job.stages(topic.stream()))

    assert collect_sorted_tuples(job.read()) == [
        ("ant", 2, 3, hour(0), hour(0)),
        ("bee", 1, 1, None, None),
    ]
    assert collect_sorted_tuples(job.quarantine.read().select("reason")) == [
        ("not_object",)
    ]


def test_posts_and_comments_join_in_either_arrival_order_across_restart(
    spark, tmp_path, feed, folder
):
    posts = LandingFolder(spark, tmp_path / "posts", FEED_SCHEMAS[POSTS])
    posts.add(delivery(1, "first"), delivery(2, "silent"))
    feed.add(
        delivery(1, "a", 30, link_id="t3_second", author="ann"),
        delivery(2, "b", 9, link_id="t3_first", author="ann"),
    )
    crash_each_stage(EarlyComments(spark, folder).stages(posts.stream(), feed.stream()))

    posts.add(
        delivery(3, "second", fetched=99 * SECONDS_PER_HOUR), delivery(4, "first", 5)
    )
    delays = {
        "same author": SECONDS_PER_HOUR,
        "too late": SECONDS_PER_HOUR + 1,
        "too early": -1,
    }
    feed.add(
        *[
            delivery(3 + i, item_id, delays[item_id], link_id="t3_first", author="ann")
            for i, item_id in enumerate(delays)
        ],
        delivery(9, "no author", 0, link_id="t3_first", body=None),
    )
    job = EarlyComments(spark, folder)
    drain(job.stages(posts.stream(), feed.stream()))
    assert collect_sorted_tuples(job.read().drop("subreddit")) == [
        ("first", 3, 1, 0),
        ("second", 1, 1, 30),
        ("silent", 0, 0, None),
    ]


def test_late_post_joins_all_comments_when_thread_exceeds_items_per_key(
    spark, tmp_path, feed, folder
):
    def make_comments(fetch_numbers):
        return [
            delivery(i, f"c{i}", i // 2 + 5, link_id="t3_huge", author=f"a{i // 4}")
            for i in fetch_numbers
        ]

    posts = LandingFolder(spark, tmp_path / "posts", FEED_SCHEMAS[POSTS])
    job = EarlyComments(spark, folder, items_per_key=2)
    stages = job.stages(posts.stream(), feed.stream())
    for batch_range in (range(3), range(3, 30)):
        feed.add(*make_comments(batch_range))
        drain(stages)
    posts.add(delivery(1, "huge"))
    feed.add(*make_comments(range(30, 40)))
    drain(stages)
    assert collect_sorted_tuples(job.read()) == [("huge", "cats", 40, 10, 5)]


def test_deduplicator_refreshes_retains_and_expires_state(spark, feed, folder):
    def make_delivery(fetch_no, item_id, fetched_seconds, kind=COMMENTS):
        return delivery(fetch_no, item_id, fetched=fetched_seconds, kind=kind)

    feed.add(
        make_delivery(1, "renewed", 0),
        make_delivery(2, "forgotten", 0),
        make_delivery(2, "forgotten", 0),
        make_delivery(1, "lagging", 0, POSTS),
    )
    drain(DeliveryDeduplicator(spark, folder).stages(feed.stream()))
    feed.add(
        make_delivery(2, "forgotten", 0),
        make_delivery(3, "renewed", SECONDS_PER_HOUR),
        make_delivery(4, "returning", SECONDS_PER_HOUR),
    )
    crash_each_stage(DeliveryDeduplicator(spark, folder).stages(feed.stream()))
    feed.add(
        make_delivery(5, "renewed", 2 * SECONDS_PER_HOUR),
        make_delivery(6, "returning", 2 * SECONDS_PER_HOUR + 0.001),
        make_delivery(2, "lagging", 9, POSTS),
    )
    job = DeliveryDeduplicator(spark, folder)
    drain(job.stages(feed.stream()))

    emitted = collect_sorted_tuples(job.read().select("id", "fetch_no"))
    assert emitted == [
        ("forgotten", 2),
        ("lagging", 1),
        ("renewed", 1),
        ("returning", 4),
        ("returning", 6),
    ]
    assert collect_sorted_tuples(job.remembered.read().select("id")) == [
        ("lagging",),
        ("renewed",),
        ("returning",),
    ]


def test_deduplicator_handles_out_of_order_fetch_times(spark, feed, folder):
    feed.add(
        delivery(1, "a", fetched=0, kind=POSTS),
        delivery(2, "b", fetched=2 * SECONDS_PER_HOUR, kind=POSTS),
    )
    feed.add(delivery(3, "a", fetched=60, kind=POSTS))
    job = DeliveryDeduplicator(spark, folder)
    drain(job.stages(feed.stream()))
    assert collect_sorted_tuples(job.read().select("fetch_no")) == [(1,), (2,)]


def test_tail_starts_from_latest_offset_only_on_first_run(spark, tmp_path, folder):
    topic = LandingFolder(spark, tmp_path / "topic", RECORD_SCHEMA)
    topic.add(record(1, "history"))
    drain(TopicTail(spark, folder).stages({POSTS: topic.source}))
    topic.add(record(2, "né"), {**record(3, None), "record_key": '{"subreddit": 5}'})
    tail = TopicTail(spark, folder)
    drain(tail.stages({POSTS: topic.source}))
    assert collect_sorted_tuples(
        tail.read().select("record_no", "subreddit", "payload_bytes")
    ) == [(2, "cats", 3), (3, None, None)]

    earliest_tail = TopicTail(spark, str(tmp_path / "other"))
    drain(earliest_tail.stages({POSTS: topic.source}, EARLIEST))
    assert earliest_tail.read().count() == 3


def test_live_run_stops_every_stage_when_one_fails(spark, feed, folder):
    def failing_sink(batch_df, batch_id):
        raise RuntimeError("sink is down")

    feed.add(delivery(1, "a"))
    stages = [
        Stage(feed.stream(), lambda *_: None, f"{folder}/1"),
        Stage(feed.stream(), failing_sink, f"{folder}/2"),
    ]
    with pytest.raises(StreamingQueryException, match="sink is down"):
        run_live(stages)
    assert spark.streams.active == []
