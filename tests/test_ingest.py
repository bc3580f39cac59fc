from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from forumpulse.operators import joins, offsets, records, subscriptions
from forumpulse.plans import ingest as plans
from forumpulse.schemas import (
    COMMENTS,
    DELIVERY_SCHEMA,
    FEED_SCHEMAS,
    KINDS,
    OFFSET_SCHEMA,
    POSTS,
    SUBSCRIPTION_SCHEMA,
)
from forumpulse.streaming.ingest import Downtime, FeedIngest, IngestOptions, OffsetStore
from forumpulse.streaming.stages import drain, run_stages
from tests import brute_force
from tests.building import (
    START_EPOCH_SECONDS,
    LandingFolder,
    crash_after_next_write,
    delivery,
    make_dataframe,
    to_utc_datetime,
)
from tests.comparing import collect_dicts, count_shuffles, collect_sorted_tuples

DELIVERY_WITH_KIND_SCHEMA = {"kind": "string", **FEED_SCHEMAS[COMMENTS]}


@pytest.fixture
def feeds(spark, tmp_path):
    return {
        kind: LandingFolder(spark, tmp_path / kind, FEED_SCHEMAS[kind])
        for kind in KINDS
    }


def sources(feeds):
    return {kind: landing.source for kind, landing in feeds.items()}


def test_job_publishes_each_subscribed_new_item_once(spark, data_dir):
    actual = {
        (row["topic"], row["id"]): row
        for row in collect_dicts(plans.feed_ingest_job(spark, data_dir))
    }
    expected = {
        (kind, row["id"]): row
        for kind in KINDS
        for row in brute_force.get_expected_published(data_dir, kind)
    }
    assert actual.keys() == expected.keys()
    for (kind, item_id), item in expected.items():
        published = actual[kind, item_id]
        assert published["fetch_no"] == item["fetch_no"]
        assert published["source_partition"] == f"{kind}-subreddit"
        assert published["offset_ms"] == item["created_utc"] * 1000
        key = json.dumps(
            {"subreddit": item["subreddit"]}, separators=(",", ":"), ensure_ascii=False
        )
        assert published["record_key"] == key
        assert json.loads(published["payload"]) == {
            name: item[name] for name in item if name not in DELIVERY_SCHEMA
        }


@pytest.mark.parametrize(
    "options",
    [
        {"page_limit": 0},
        {"partitions": 0},
        {"posts_topic": "comments"},
        {"posts_topic": ""},
        {"posts_topic": "../x"},
    ],
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        IngestOptions(**options)


def test_backfill_rejects_zero_page_limit(spark, empty_dir):
    with pytest.raises(ValueError, match="at least 1"):
        plans.backfill_newest(spark, empty_dir, page_limit=0)


def test_resumed_run_emits_no_duplicates_and_keeps_starting_offsets(
    spark, tmp_path, feeds, caplog
):
    source_lists = subscriptions.from_lists(spark, comments=["Cats", "silent"])
    options = IngestOptions(comments_topic="talk")
    feeds[POSTS].add(delivery(1, "off"))
    feeds[COMMENTS].add(
        delivery(2, "a", 50, body="second"), delivery(1, "a", 50, body="first")
    )
    crash_after_next_write(
        *FeedIngest(spark, str(tmp_path / "job"), options).stages(
            sources(feeds), source_lists
        )
    )

    feeds[COMMENTS].add(delivery(3, "a", 99), delivery(4, "late", 10))
    job = FeedIngest(spark, str(tmp_path / "job"), options)
    (query,) = run_stages(job.stages(sources(feeds), source_lists))

    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [3, 2]
    assert collect_sorted_tuples(job.read().select("topic", "id", "record_no")) == [
        ("talk", "a", 1),
        ("talk", "late", 4),
    ]
    assert collect_sorted_tuples(job.offsets.read()) == [
        ("comments", "cats", (START_EPOCH_SECONDS + 50) * 1000)
    ]
    assert "'silent'" in caplog.text and "'cats'" not in caplog.text


def test_batch_is_counted_once_for_both_topics(spark, tmp_path, feeds, questions):
    job = FeedIngest(spark, str(tmp_path / "job"))
    stages = job.stages(
        sources(feeds), subscriptions.from_lists(spark, ["all"], ["all"])
    )
    feeds[COMMENTS].add(delivery(1, "a"))
    feeds[POSTS].add(delivery(2, "a"))
    questions.clear()
    drain(stages)
    assert len(questions) == 1
    assert collect_sorted_tuples(job.read().select("topic", "id")) == [
        (COMMENTS, "a"),
        (POSTS, "a"),
    ]


def test_skips_writes_and_mirrors_for_missing_kind_duplicates_and_empty_file(
    spark, tmp_path, feeds
):
    job = FeedIngest(spark, str(tmp_path / "job"))
    mirrored_batches = []
    stages = job.stages(
        sources(feeds),
        subscriptions.from_lists(spark, ["all"], ["all"]),
        mirrors=[mirrored_batches.append],
    )
    feeds[COMMENTS].add(delivery(1, "a", body=None), delivery(2, None))
    feeds[COMMENTS].add(delivery(3, "a"))
    feeds[COMMENTS].add()
    drain(stages)
    assert collect_sorted_tuples(job.read().select("record_no", "id")) == [
        (1, "a"),
        (2, None),
    ]
    assert [len(job.topics[kind].batches()) for kind in KINDS] == [1, 0]
    assert len(mirrored_batches) == len([*tmp_path.glob("job/offsets/batch=*")]) == 1


def test_new_run_starts_from_stored_offsets_with_one_page_of_backfill(
    spark, tmp_path, feeds
):
    source_lists = subscriptions.from_lists(spark, comments=["all"])
    job = FeedIngest(spark, str(tmp_path / "job"), IngestOptions(page_limit=2))
    feeds[COMMENTS].add(delivery(1, "a", 50))
    drain(job.stages(sources(feeds), source_lists))

    feeds[COMMENTS].add(
        *[
            delivery(fetch_no, item_id, 100 + fetch_no)
            for fetch_no, item_id in enumerate(["lost", "b", "c"], 2)
        ],
        delivery(5, "tie", 50, fetched=200),
        delivery(6, "live", 51, fetched=200),
    )
    drain(
        job.stages(
            sources(feeds),
            source_lists,
            run=2,
            downtime=Downtime(
                to_utc_datetime(START_EPOCH_SECONDS + 100),
                to_utc_datetime(START_EPOCH_SECONDS + 200),
            ),
        )
    )

    published = collect_sorted_tuples(job.read().select("run_no", "id", "backfilled"))
    assert published == [
        (1, "a", True),
        (2, "b", True),
        (2, "c", True),
        (2, "live", False),
    ]
    assert collect_sorted_tuples(job.offsets.read()) == [
        ("comments", "cats", (START_EPOCH_SECONDS + 104) * 1000)
    ]
    with pytest.raises(ValueError, match="at least 2"):
        job.stages(sources(feeds), source_lists, run=1)


def test_restart_skips_deliveries_fetched_before_downtime(spark, tmp_path, feeds):
    feeds[COMMENTS].add(delivery(1, "old", 10), delivery(2, "just before", 99))
    feeds[COMMENTS].add(delivery(3, "missed", 100), delivery(4, "live", 200))
    job = FeedIngest(spark, str(tmp_path / "job"))
    downtime = Downtime(
        to_utc_datetime(START_EPOCH_SECONDS + 100),
        to_utc_datetime(START_EPOCH_SECONDS + 200),
    )
    (query,) = run_stages(
        job.stages(
            sources(feeds),
            subscriptions.from_lists(spark, ["all"]),
            run=2,
            downtime=downtime,
        )
    )
    assert collect_sorted_tuples(job.read().select("id", "backfilled")) == [
        ("live", False),
        ("missed", True),
    ]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2


def test_restart_filters_duplicate_null_timestamp_and_out_of_order_deliveries_per_row(
    spark, tmp_path, feeds
):
    feeds[COMMENTS].add(
        delivery(1, "live", 200, body=None),
        delivery(2, "again", 10),
        delivery(3, "undated", fetched_at=None),
        *[delivery(4, "again", 10, fetched=150)] * 2,
        delivery(5, "old", 20),
        delivery(6, "nowhere", 300, subreddit=None),
    )
    job = FeedIngest(spark, str(tmp_path / "job"))
    downtime = Downtime(
        to_utc_datetime(START_EPOCH_SECONDS + 100),
        to_utc_datetime(START_EPOCH_SECONDS + 200),
    )
    drain(
        job.stages(
            sources(feeds),
            subscriptions.from_lists(spark, ["all"], ["all"]),
            run=2,
            downtime=downtime,
        )
    )
    published = collect_sorted_tuples(
        job.read().select("id", "record_no", "backfilled")
    )
    assert published == [("again", 4, True), ("live", 1, False), ("nowhere", 6, False)]


def test_restart_computes_source_list_size_once(spark, tmp_path, feeds, monkeypatch):
    original_size_in_bytes = joins.size_in_bytes
    measured_columns = []

    def size_in_bytes_spy(df):
        measured_columns.extend(df.columns)
        return original_size_in_bytes(df)

    monkeypatch.setattr(joins, "size_in_bytes", size_in_bytes_spy)
    source_lists = subscriptions.from_lists(spark, ["cats"], ["all"])
    downtime = Downtime(
        to_utc_datetime(START_EPOCH_SECONDS), to_utc_datetime(START_EPOCH_SECONDS + 1)
    )
    FeedIngest(spark, str(tmp_path / "job")).stages(
        sources(feeds), source_lists, downtime=downtime
    )
    assert measured_columns.count("_named") == 1


def test_wildcard_subscriptions_skip_join(spark):
    items_df = make_dataframe(
        spark, [{"kind": POSTS, "subreddit": "cats"}], SUBSCRIPTION_SCHEMA
    )
    subscribed_df = subscriptions.filter_subscribed(
        items_df, subscriptions.from_lists(spark, ["all", "cats"], [" ALL "])
    )
    assert (
        count_shuffles(subscribed_df) == 0
        and "Join" not in subscribed_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("post_list", "other_posts"),
    [(["all"], "all"), (["dogs", None], "none"), ([], "none")],
)
def test_selection_handles_null_duplicate_and_unknown_rows(
    spark, post_list, other_posts
):
    expected = [
        (None, "cats", "none"),
        (COMMENTS, None, "all"),
        (COMMENTS, "", "all"),
        *[(COMMENTS, "Cats", "name")] * 2,
        ("polls", "cats", "none"),
        (POSTS, None, other_posts),
        (POSTS, "cats", other_posts),
    ]
    items_df = make_dataframe(
        spark,
        [{"kind": kind, "subreddit": name} for kind, name, _ in expected],
        SUBSCRIPTION_SCHEMA,
    )
    source_lists = subscriptions.from_lists(spark, ["all", "cats", " CATS "], post_list)
    assert (
        collect_sorted_tuples(subscriptions.with_selection(items_df, source_lists))
        == expected
    )
    assert collect_sorted_tuples(
        subscriptions.filter_subscribed(items_df, source_lists)
    ) == [row[:2] for row in expected if row[2] != "none"]


@pytest.mark.parametrize(
    ("whole_backlog", "fate_of_a", "fate_of_b"),
    [(False, "lost", "backfilled"), (True, "live", "live")],
)
def test_initial_run_backfills_one_page_unless_whole_backlog_is_set(
    spark, tmp_path, feeds, whole_backlog, fate_of_a, fate_of_b
):
    source_lists = subscriptions.from_lists(spark, comments=["cats"])
    job = FeedIngest(
        spark,
        str(tmp_path / "job"),
        IngestOptions(page_limit=1, whole_backlog=whole_backlog),
    )
    feeds[COMMENTS].add(
        delivery(1, "a", 10),
        delivery(2, "b", 20),
        delivery(3, "unsubscribed", 30, subreddit="dogs"),
    )
    stages = job.stages(sources(feeds), source_lists)
    feeds[COMMENTS].add(delivery(4, "b", 20), delivery(5, "c", 5))
    drain(stages)

    outcomes_df = job.outcomes(
        feeds[COMMENTS].source.snapshot().selectExpr("*", "'comments' AS kind"),
        source_lists,
    )
    expected = [("a", fate_of_a, 1), ("b", fate_of_b, 2), ("c", "live", 5)]
    assert (
        collect_sorted_tuples(outcomes_df.select("id", "outcome", "fetch_no"))
        == expected
    )


def test_offset_store_recovers_from_crash_and_keeps_offsets_monotonic(spark, tmp_path):
    feed = LandingFolder(spark, tmp_path / "feed", DELIVERY_WITH_KIND_SCHEMA)
    feed.add(delivery(1, "a", 30, kind=POSTS))
    crash_after_next_write(
        *OffsetStore(spark, str(tmp_path / "store")).stages(feed.stream())
    )

    feed.add(delivery(2, "b", 20, kind=POSTS), delivery(3, "c", 5, kind=COMMENTS))
    store = OffsetStore(spark, str(tmp_path / "store"))
    store.seed(
        make_dataframe(
            spark, [{"kind": POSTS, "subreddit": "too late to seed"}], OFFSET_SCHEMA
        )
    )
    drain(store.stages(feed.stream()))
    assert collect_sorted_tuples(store.read()) == [
        (COMMENTS, "cats", (START_EPOCH_SECONDS + 5) * 1000),
        (POSTS, "cats", (START_EPOCH_SECONDS + 30) * 1000),
    ]


def test_offsets_break_timestamp_ties_by_id(spark):
    def make_deliveries(*rows):
        return make_dataframe(
            spark, [{"kind": POSTS, **row} for row in rows], DELIVERY_WITH_KIND_SCHEMA
        )

    positions_df = offsets.get_latest_positions(
        make_deliveries(delivery(1, "z", 5), delivery(2, "m", 9))
    )
    incoming_df = make_deliveries(
        *[
            delivery(fetch_no, item_id, 9)
            for fetch_no, item_id in enumerate(["a", "m", "n", "n"], 3)
        ],
        delivery(7, "b", 10),
        delivery(8, "new", 0, subreddit="Cats"),
    )
    filtered_df = offsets.filter_after_positions(incoming_df, positions_df).select(
        "id", "fetch_no", "rescued"
    )
    assert collect_sorted_tuples(filtered_df) == [
        ("b", 7, False),
        ("n", 5, True),
        ("new", 8, False),
    ]


def test_audit_warns_about_each_unreadable_subreddit(spark, awkward_dir, caplog):
    audit_rows = collect_dicts(plans.source_access_audit(spark, awkward_dir))
    logged_subreddits = [
        entry.args[0]
        for entry in caplog.records
        if entry.name == subscriptions.__name__
    ]
    assert (
        sorted(logged_subreddits)
        == sorted(row["subreddit"] for row in audit_rows if not row["readable"])
        != []
    )


def test_keyed_publish_keeps_each_subreddit_ordered_in_one_partition(spark, data_dir):
    actual = collect_dicts(plans.keyed_order_publish(spark, data_dir))
    columns = ("id", "subreddit", "created_utc")
    expected = [
        (kind, *map(row.get, columns))
        for kind in KINDS
        for row in brute_force.items(data_dir, kind)
    ]
    assert sorted((row["kind"], *map(row.get, columns)) for row in actual) == sorted(
        expected
    )

    assert {row["partition_no"] for row in actual} <= {0, 1, 2}
    assert len({(row["subreddit"], row["partition_no"]) for row in actual}) == len(
        {row["subreddit"] for row in actual}
    )
    assert len(
        {(row["kind"], row["partition_no"], row["log_offset"]) for row in actual}
    ) == len(actual)
    rows_by_key = defaultdict(list)
    for row in sorted(actual, key=lambda row: row["log_offset"]):
        rows_by_key[row["kind"], row["subreddit"]].append(row)
    for key_rows in rows_by_key.values():
        assert key_rows == sorted(
            key_rows, key=lambda row: (row["created_utc"], row["id"])
        )
        assert [row["key_seq"] for row in key_rows] == list(range(1, len(key_rows) + 1))


def test_partitions_are_written_in_log_offset_order(spark, tmp_path):
    items_df = spark.range(500).selectExpr(
        "'posts' AS kind",
        "string(id) AS id",
        "string(id % 7) AS subreddit",
        "-id AS created_utc",
    )
    records.write_topic_partitions(
        records.assign_partitions_and_offsets(items_df), str(tmp_path / "topics")
    )
    offsets_per_partition = [
        [
            offset
            for file in sorted(partition.glob("*.parquet"))
            for offset in pq.read_table(file)["log_offset"].to_pylist()
        ]
        for partition in tmp_path.glob("topics/kind=posts/*")
    ]
    assert sum(map(len, offsets_per_partition)) == 500
    assert all(
        log_offsets == list(range(len(log_offsets)))
        for log_offsets in offsets_per_partition
    )
