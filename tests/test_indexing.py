from __future__ import annotations

import gzip
import hashlib
import json
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import StreamingQueryException

from forumpulse.model.classifier import TERMS_SCHEMA, TextClassifier
from forumpulse.operators import subscriptions
from forumpulse.plans import indexing as plans
from forumpulse.plans.shared_sql import VALIDATED_RECORDS
from forumpulse.schemas import COMMENTS, FEED_SCHEMAS, KINDS, POSTS, RECORD_SCHEMA
from forumpulse.session import overridden
from forumpulse.streaming.chain import TrendingChain
from forumpulse.streaming.indexing import CommentIndexer, ConsumerOptions, PostIndexer
from forumpulse.streaming.stages import drain
from tests import brute_force
from tests.building import (
    LandingFolder,
    make_comment_payload,
    crash_after_next_write,
    delivery,
    make_dataframe,
    to_utc_datetime,
    make_post_payload,
    record,
)
from tests.comparing import (
    collect_dicts,
    count_shuffles,
    query_duckdb,
    collect_sorted_tuples,
)


@pytest.fixture
def topic(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "topic", RECORD_SCHEMA)


def read_gazetteer_names(data_dir):
    return {row["entity"] for row in brute_force.read_table_rows(data_dir, "gazetteer")}


def test_comment_job_indexes_each_distinct_payload(spark, data_dir):
    valid_rows = query_duckdb(
        data_dir,
        f"WITH {VALIDATED_RECORDS} SELECT payload FROM checked WHERE topic = 'comments' AND reason IS NULL",
    )
    expected = {
        hashlib.sha256(row["payload"].encode()).hexdigest(): json.loads(row["payload"])
        for row in valid_rows
    }
    actual = collect_dicts(plans.comment_index_job(spark, data_dir))
    ids_with_body = [
        doc_id for doc_id in expected if expected[doc_id]["body"] is not None
    ]
    assert sorted(row["doc_id"] for row in actual) == sorted(ids_with_body)

    entity_names = read_gazetteer_names(data_dir)
    for row, probability in zip(
        actual,
        brute_force.importance_model(data_dir).importance(
            [row["body"] for row in actual]
        ),
    ):
        source = expected[row["doc_id"]]
        created = (
            None
            if source["created_utc"] is None
            else to_utc_datetime(source["created_utc"])
        )
        assert row["created_utc"] == created
        assert row["created_local"] == (
            created
            and f"{created.astimezone(ZoneInfo('Europe/Rome')):%Y-%m-%d %H:%M:%S}"
        )
        assert all(
            row[name] == source[name] for name in ("subreddit", "author", "body")
        )
        assert brute_force.is_count_within_tolerance(row["prediction"], [probability])
        mentions = brute_force.mentions(row["body"], entity_names)
        assert row["words"] == "(" + ", ".join(mentions) + (
            ",)" if len(mentions) == 1 else ")"
        )


def test_chain_reports_daily_trends_for_published_items(spark, data_dir):
    entity_names = read_gazetteer_names(data_dir)
    comments = [
        row
        for row in brute_force.get_expected_published(data_dir, "comments")
        if row["body"] is not None
    ]
    probabilities = brute_force.importance_model(data_dir).importance(
        [row["body"] for row in comments]
    )
    posts = brute_force.get_expected_published(data_dir, "posts")
    fields = [(row, "title", brute_force.tokens(row["title"]), None) for row in posts]
    for row, probability in zip(comments, probabilities):
        fields.append((row, "body", brute_force.tokens(row["body"]), probability))
        fields.append(
            (
                row,
                "entity",
                brute_force.mentions(row["body"], entity_names),
                probability,
            )
        )
    doc_probabilities = defaultdict(lambda: defaultdict(list))
    for row, field, terms, probability in fields:
        for term in set(terms):
            doc_probabilities[to_utc_datetime(row["created_utc"]).date(), field][
                term
            ].append(probability)
    expected = [
        (*panel, rank, *entry)
        for panel, terms in doc_probabilities.items()
        for rank, entry in enumerate(
            brute_force.best(Counter({term: len(terms[term]) for term in terms})), 1
        )
    ]

    actual = collect_sorted_tuples(plans.feed_to_trending_job(spark, data_dir))
    assert [row[:-1] for row in actual] == sorted(expected)
    for day, field, _, term, _, important_count in actual:
        if field == "title":
            assert important_count is None
        else:
            assert brute_force.is_count_within_tolerance(
                important_count, doc_probabilities[day, field][term]
            )


def test_comment_indexer_recovers_from_crash_between_write_and_commit(
    spark, tmp_path, topic
):
    index_dir = tmp_path / "index"
    topic.add(
        record(2, make_comment_payload("a")),
        record(1, make_comment_payload("a")),
        record(3, "broken"),
    )
    crash_after_next_write(
        *CommentIndexer(spark, str(index_dir)).stages(topic.stream())
    )

    topic.add(
        record(4, make_comment_payload("a")),
        record(5, "broken"),
        record(6, make_comment_payload("", author=None)),
    )
    topic.add()
    topic.add(record(7, make_comment_payload(None)))
    indexer = CommentIndexer(spark, str(index_dir))
    drain(indexer.stages(topic.stream()))
    assert collect_sorted_tuples(indexer.read().select("record_no", "body")) == [
        (1, "a"),
        (6, ""),
    ]
    assert collect_sorted_tuples(indexer.quarantine.read()) == [
        (3, "broken", "malformed", []),
        (5, "broken", "malformed", []),
    ]

    files = sorted(index_dir.glob("documents/batch=*/day=2024-10-21/*.json"))
    documents = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [document["author"] for document in documents] == ["ann", None]
    drain(indexer.stages(topic.stream()))
    assert sorted(index_dir.glob("documents/batch=*/day=2024-10-21/*.json")) == files


def test_post_indexer_keeps_first_record_per_id_and_all_null_ids(
    spark, tmp_path, topic
):
    topic.add(
        record(1, make_post_payload("p", title=5)),
        record(2, make_post_payload(None)),
        record(3, make_post_payload("p")),
    )
    crash_after_next_write(
        *PostIndexer(spark, str(tmp_path / "index")).stages(topic.stream())
    )

    topic.add(
        record(4, make_post_payload("p", title="edited")),
        record(5, make_post_payload(None)),
        record(6, make_post_payload("P")),
    )
    mirrored_counts = []
    options = ConsumerOptions(
        mirrors=[lambda batch_df: mirrored_counts.append(batch_df.count())]
    )
    indexer = PostIndexer(spark, str(tmp_path / "index"), options)
    drain(indexer.stages(topic.stream()))
    assert collect_sorted_tuples(indexer.read().select("record_no", "id")) == [
        (2, None),
        (3, "p"),
        (5, None),
        (6, "P"),
    ]
    assert mirrored_counts == [2, 2]


def test_indexer_reads_records_once_and_keeps_one_state_row_per_id(
    spark, tmp_path, topic
):
    payloads = [
        make_post_payload("p"),
        make_post_payload("p"),
        make_post_payload("q"),
        *[make_post_payload(None), "broken", None] * 5,
    ]
    topic.add(*[record(*indexed_payload) for indexed_payload in enumerate(payloads)])
    (stage,) = PostIndexer(spark, str(tmp_path / "index")).stages(topic.stream())
    with overridden(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        query = stage.start(stop_when_idle=True)
    query.awaitTermination()
    assert query.lastProgress.numInputRows == len(payloads)
    # One state row per id, plus one shared by all records without an id.
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3


def test_batch_is_counted_once_for_index_and_quarantine(
    spark, tmp_path, topic, questions
):
    topic.add(record(1, make_post_payload("p")), record(2, None))
    indexer = PostIndexer(spark, str(tmp_path / "index"))
    drain(indexer.stages(topic.stream()))
    assert len(questions) == 1
    assert collect_sorted_tuples(indexer.read().select("record_no")) == [(1,)]
    assert collect_sorted_tuples(indexer.quarantine.read().select("record_no")) == [
        (2,)
    ]


def test_duplicates_tombstones_and_empty_batches_add_no_documents(
    spark, tmp_path, topic
):
    topic.add(
        record(1, make_post_payload("p", title=None)),
        *[record(2, make_post_payload(None, created_utc=None))] * 2,
    )
    topic.add(record(3, make_post_payload("p")))
    topic.add()
    topic.add(record(4, None), record(5, make_post_payload("p")))
    indexer = PostIndexer(spark, str(tmp_path / "index"))
    drain(indexer.stages(topic.stream()))
    assert collect_sorted_tuples(indexer.read().select("record_no", "id")) == [
        (1, "p"),
        (2, None),
    ]
    assert [
        batch_dir.name for batch_dir in tmp_path.glob("index/documents/batch=*")
    ] == ["batch=0"]
    assert indexer.quarantine.batches() == [3]


def test_comment_scoring_adds_no_shuffle_after_deduplication(
    spark, tmp_path, topic, monkeypatch
):
    terms_df = spark.createDataFrame([("good", 1.0, [0.0, 2.0])], TERMS_SCHEMA)
    indexer = CommentIndexer(
        spark,
        str(tmp_path / "index"),
        TextClassifier(terms_df, (0.0, 1.0), (0.0, -1.0), 2),
    )
    original_append = indexer.index.append
    shuffle_counts = []

    def append_spy(batch_id, documents, size):
        shuffle_counts.append(count_shuffles(documents))
        original_append(batch_id, documents, size)

    monkeypatch.setattr(indexer.index, "append", append_spy)
    payloads = [
        make_comment_payload("good"),
        make_comment_payload("good"),
        "broken",
        make_comment_payload("bad"),
        make_comment_payload(""),
    ]
    topic.add(*[record(*indexed_payload) for indexed_payload in enumerate(payloads)])
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drain(indexer.stages(topic.stream()))
    assert collect_sorted_tuples(indexer.read().select("record_no", "prediction")) == [
        (0, 1.0),
        (3, 0.0),
        (4, 0.0),
    ]
    assert shuffle_counts == [0]


def test_running_indexer_compacts_files_and_writes_no_empty_directories(
    spark, tmp_path, topic
):
    for record_no, body in enumerate(["a", None, "b"]):
        topic.add(record(record_no, make_comment_payload(body)))
    indexer = CommentIndexer(
        spark, str(tmp_path / "index"), options=ConsumerOptions(merge_every=2)
    )
    drain(indexer.stages(topic.stream()))
    assert (indexer.quarantine.batches(), indexer.index.superseded()) == (
        [],
        ["batch=0", "batch=2"],
    )
    assert (indexer.read().count(), len(indexer.read().inputFiles())) == (2, 1)


def test_chain_stages_restart_independently_without_duplicates(spark, tmp_path):
    feeds = {
        kind: LandingFolder(spark, tmp_path / kind, FEED_SCHEMAS[kind])
        for kind in KINDS
    }

    def build_chain():
        chain = TrendingChain(spark, str(tmp_path / "chain"), None, None)
        sources = {kind: landing.source for kind, landing in feeds.items()}
        return chain, chain.stages(
            sources, subscriptions.from_lists(spark, ["all"], ["all"])
        )

    feeds[COMMENTS].add(delivery(1, "a", body="ant"))
    feeds[POSTS].add(delivery(1, "p", title="bee"))
    for stage in build_chain()[1]:
        crash_after_next_write(stage)
    feeds[COMMENTS].add(delivery(2, "a", body="again"), delivery(3, "b", body="ant"))
    chain, stages = build_chain()
    drain(stages)
    assert collect_sorted_tuples(chain.read().select("term", "documents")) == [
        ("ant", 2),
        ("bee", 1),
    ]


def test_chain_compresses_index_and_still_reads_uncompressed_files(spark, tmp_path):
    def append_document(indexer, batch_id):
        document = {
            "record_no": batch_id,
            "created_utc": to_utc_datetime(0),
            "body": "ant",
            "entities": [],
        }
        indexer.index.append(
            batch_id, make_dataframe(spark, [document], indexer.SCHEMA), 1
        )

    append_document(CommentIndexer(spark, str(tmp_path / "comments")), 0)
    chain = TrendingChain(spark, str(tmp_path), None, None)
    append_document(chain.comments, 1)
    (file,) = tmp_path.glob("comments/documents/batch=1/day=1970-01-01/part-*")
    stored = json.loads(gzip.decompress(file.read_bytes()))
    assert (stored["body"], stored["author"]) == ("ant", None)
    assert collect_sorted_tuples(chain.read().select("term", "documents")) == [
        ("ant", 2)
    ]
    chain.comments.index.merge()
    assert [
        name.endswith(".json.gz") for name in chain.comments.read().inputFiles()
    ] == [True]
    assert collect_sorted_tuples(chain.comments.read().select("record_no")) == [
        (0,),
        (1,),
    ]


def test_importance_panels_count_indexed_documents(spark, awkward_dir):
    entity_names = read_gazetteer_names(awkward_dir)
    expected = []
    documents = collect_dicts(plans.comment_index_job(spark, awkward_dir))
    for search in brute_force.read_table_rows(awkward_dir, "saved_searches"):
        panels = defaultdict(lambda: defaultdict(list), total={"all": []})
        for row in documents:
            if brute_force.matches_search(
                search, row, ("body", "author", "subreddit", "words")
            ):
                buckets = {
                    "total": ["all"],
                    "day": (
                        [f"{row['created_utc']:%Y-%m-%d}"] if row["created_utc"] else []
                    ),
                    "entity": set(brute_force.mentions(row["body"], entity_names)),
                    "words": set(brute_force.tokens(row["words"])),
                }
                for panel, bucket in (
                    (panel, bucket) for panel in buckets for bucket in buckets[panel]
                ):
                    panels[panel][bucket].append(row["prediction"])
        for panel, buckets in panels.items():
            bucket_counts = Counter(
                {bucket: len(buckets[bucket]) for bucket in buckets}
            )
            for bucket, hits in brute_force.best(
                bucket_counts, len(bucket_counts) if panel == "day" else 10
            ):
                important_count = buckets[bucket].count(1)
                breakdown = (
                    important_count,
                    hits - important_count,
                    important_count / hits if hits else None,
                )
                expected.append((search["search_id"], panel, bucket, hits, *breakdown))
    assert collect_sorted_tuples(
        plans.entity_importance_dashboard_job(spark, awkward_dir)
    ) == sorted(expected)


def test_strict_indexer_fails_on_first_invalid_record(spark, tmp_path, topic):
    topic.add(
        record(9, None),
        record(7, make_post_payload("p")),
        record(8, make_post_payload("q", created_utc="5")),
    )
    indexer = PostIndexer(spark, str(tmp_path / "index"), ConsumerOptions(strict=True))
    with pytest.raises(
        StreamingQueryException,
        match=r"record 8 is invalid: wrong_type \(created_utc\)",
    ):
        drain(indexer.stages(topic.stream()))
    assert indexer.read().count() == 0


def test_batch_intervals(spark, tmp_path, topic):
    def get_interval(indexer):
        return indexer.stages(topic.stream())[0].interval_seconds

    assert get_interval(CommentIndexer(spark, str(tmp_path / "comments"))) == 3
    assert get_interval(PostIndexer(spark, str(tmp_path / "posts"))) == 5
    assert (
        get_interval(
            PostIndexer(
                spark, str(tmp_path / "posts"), ConsumerOptions(interval_seconds=60)
            )
        )
        == 60
    )
    with pytest.raises(ValueError, match="positive"):
        get_interval(
            PostIndexer(
                spark, str(tmp_path / "posts"), ConsumerOptions(interval_seconds=0)
            )
        )
