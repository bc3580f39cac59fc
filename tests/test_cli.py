"""End-to-end tests that run each CLI command on small hand-written datasets."""

from __future__ import annotations

import json
import shlex

import pytest

from forumpulse.cli import commands
from forumpulse.cli.arguments import main
from forumpulse.model.classifier import TextClassifier
from forumpulse.plans import catalog
from forumpulse.schemas import COMMENTS, FEED_SCHEMAS, POSTS, RECORD_SCHEMA
from forumpulse.sinks.search_service import BulkRequestDirectory
from forumpulse.streaming.indexing import CommentIndexer, PostIndexer
from forumpulse.streaming.ingest import FeedIngest, IngestOptions
from tests.building import (
    START_EPOCH_SECONDS,
    LandingFolder,
    make_comment_payload,
    delivery,
    to_utc_datetime,
    make_post_payload,
    record,
)
from tests.comparing import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: str) -> None:
    main(shlex.split(" ".join(args)))


def read_result(output_dir, *args: str) -> list[dict]:
    run(*args, f"--output {output_dir}/result --output-format json")
    return [
        json.loads(line)
        for file in output_dir.glob("result/*.json")
        for line in file.read_text().splitlines()
    ]


@pytest.fixture
def job(tmp_path) -> str:
    return f"--target {tmp_path}/job --once"


@pytest.fixture
def training_files(tmp_path) -> str:
    (tmp_path / "texts.csv").write_text(
        'text\n"good,\nnews"\nbad news\nNA\ngood\nbad\n'
    )
    (tmp_path / "scores.csv").write_text("score\n1\n0\n1\n1.0\n0.0\n")
    return f"--texts {tmp_path}/texts.csv --scores {tmp_path}/scores.csv"


@pytest.fixture
def feeds(spark, tmp_path) -> str:
    comments = [
        delivery(i, f"c{i}", i, body="good Ada", link_id="t3_p", author="ann")
        for i in range(1, 6)
    ]
    comments.append(delivery(6, "d", 6, subreddit="dogs", body="bad"))
    LandingFolder(spark, tmp_path / COMMENTS, FEED_SCHEMAS[COMMENTS]).add(*comments)
    LandingFolder(spark, tmp_path / POSTS, FEED_SCHEMAS[POSTS]).add(
        delivery(1, "p", title="Hello"), delivery(2, "p", title="Again")
    )
    return f"--comments-feed {tmp_path}/{COMMENTS} --posts-feed {tmp_path}/{POSTS}"


def test_list_prints_all_report_names(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )


def test_report_writes_to_stdout_or_output_path(awkward_dir, tmp_path, capsys):
    run(f"report top_body_terms --data {awkward_dir}")
    stdout = capsys.readouterr().out
    rows = read_result(tmp_path, f"report top_body_terms --data {awkward_dir}")
    assert len(rows) == 10
    assert all(row["token"] in stdout for row in rows)


def test_train_saves_model_and_rejects_overwrite(
    spark, tmp_path, training_files, capsys
):
    run(f"train --model {tmp_path}/model", training_files)
    model = TextClassifier.load(spark, f"{tmp_path}/model")
    assert (model.examples, collect_sorted_tuples(model.terms.select("term"))) == (
        4,
        [("bad",), ("good",), ("news",)],
    )
    with pytest.raises(SystemExit):
        run(f"train --model {tmp_path}/model", training_files)
    assert "exists" in capsys.readouterr().err


def test_ingest_honours_source_lists_topic_names_and_page_limit(
    spark, tmp_path, feeds, job
):
    downtime = " ".join(
        to_utc_datetime(START_EPOCH_SECONDS + offset).isoformat() for offset in (0, 5)
    )
    routing_options = (
        "--comments-from ' CATS,birds' --posts-from '' --comments-topic talk"
    )
    run("ingest", feeds, job, routing_options, f"--page-limit 2 --downtime {downtime}")
    published_df = FeedIngest(
        spark, f"{tmp_path}/job", IngestOptions(comments_topic="talk")
    ).read()
    expected = [("talk", "c3", True), ("talk", "c4", True), ("talk", "c5", False)]
    assert (
        collect_sorted_tuples(published_df.select("topic", "id", "backfilled"))
        == expected
    )


def test_comment_indexer_trains_once_and_resumes(
    spark, awkward_dir, tmp_path, training_files, job
):
    topic = LandingFolder(spark, tmp_path / "topic", RECORD_SCHEMA)
    command = f"index-comments --source {tmp_path}/topic --gazetteer {awkward_dir}/gazetteer.parquet"
    topic.add(record(1, make_comment_payload("good Ada")))
    run(command, job, training_files)
    topic.add(
        record(2, make_comment_payload("good Ada")),
        record(3, make_comment_payload("bad")),
    )
    run(command, job, "--texts no-longer-read --scores no-longer-read")

    indexed_df = CommentIndexer(spark, f"{tmp_path}/job").read()
    assert collect_sorted_tuples(
        indexed_df.select("record_no", "prediction", "words")
    ) == [(1, 1.0, "(Ada,)"), (3, 0.0, "()")]


def test_post_indexer_prints_and_mirrors_batches(spark, tmp_path, job, capsys):
    LandingFolder(spark, tmp_path / "topic", RECORD_SCHEMA).add(
        record(1, make_post_payload("p1"))
    )
    mirror_options = f"--mirror parquet --mirror-option path={tmp_path}/copy"
    run(
        f"index-posts --source {tmp_path}/topic --zone Asia/Tokyo --show",
        job,
        mirror_options,
    )

    indexed_df = PostIndexer(spark, f"{tmp_path}/job").read()
    assert collect_sorted_tuples(indexed_df.select("id", "created_local")) == [
        ("p1", "2024-10-21 09:00:00")
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/copy")
    ) == collect_sorted_tuples(indexed_df)
    assert "A title" in capsys.readouterr().out


def test_chain_reports_trending_terms(
    awkward_dir, tmp_path, feeds, training_files, job
):
    rows = read_result(
        tmp_path,
        "chain",
        feeds,
        job,
        training_files,
        f"--gazetteer {awkward_dir}/gazetteer.parquet",
    )
    assert sorted(
        (row["field"], row["term"], row["documents"], row["important"]) for row in rows
    ) == [
        ("body", "ada", 5, 5),
        ("body", "bad", 1, 0),
        ("body", "good", 5, 5),
        ("entity", "Ada", 5, 5),
        ("title", "hello", 1, None),
    ]


def test_chain_accepts_ingest_and_indexer_options(spark, tmp_path, feeds, job):
    sink_options = f"--external {tmp_path}/inbox --request-size 1 --zone Asia/Tokyo"
    run(
        "chain",
        feeds,
        job,
        "--page-limit 2 --interval 1 --posts-interval 2 --strict",
        sink_options,
    )
    received = dict(
        BulkRequestDirectory(spark, f"{tmp_path}/inbox").received(COMMENTS).collect()
    )
    assert {
        doc_id: json.loads(received[doc_id])["created_utc"] for doc_id in received
    } == {
        "c5": "2024-10-21T09:00:05+09:00",
        "d": "2024-10-21T09:00:06+09:00",
    }


def test_query_commands_return_results_from_indexes(spark, tmp_path):
    topics = {
        COMMENTS: [
            make_comment_payload("Cats are running"),
            make_comment_payload("a cat runs and runs", created_utc=None),
            make_comment_payload("dogs run", subreddit="dogs"),
        ],
        POSTS: [
            make_post_payload("p", title="Dogs"),
            make_post_payload(
                None, url="https://dogs.example", created_utc=START_EPOCH_SECONDS - 1
            ),
        ],
    }
    for kind, payloads in topics.items():
        LandingFolder(spark, tmp_path / kind, RECORD_SCHEMA).add(
            *[record(*numbered_payload) for numbered_payload in enumerate(payloads)]
        )
        run(
            f"index-{kind} --source {tmp_path}/{kind} --target {tmp_path}/{kind}-index --once"
        )
    index_options = " ".join(
        f"--{kind}-index {tmp_path}/{kind}-index" for kind in topics
    )

    rows = read_result(
        tmp_path / "1",
        "search comments --query RUN --analyzer english --subreddit cats",
        index_options,
    )
    assert {row["rank"]: row["body"] for row in rows} == {
        1: "a cat runs and runs",
        2: "Cats are running",
    }
    rows = read_result(
        tmp_path / "2", "search posts --query dogs --until 2024-10-21", index_options
    )
    assert [row["url"] for row in rows] == ["https://dogs.example"]
    rows = read_result(tmp_path / "3", "dashboard", index_options)
    assert {
        row["bucket"]: row["hits"]
        for row in rows
        if row["panel"] in ("total", "author")
    } == {"all": 3, "ann": 3}
    rows = read_result(
        tmp_path / "6", "dashboard importance --query ann", index_options
    )
    assert [
        (row["hits"], row["important"]) for row in rows if row["panel"] == "total"
    ] == [(3, 0)]
    run("merge", index_options)
    assert len([*tmp_path.glob("*-index/documents/batch=0-merged")]) == 2
    rows = read_result(
        tmp_path / "7",
        "find comments 'run* and not (subreddit:dogs or cat)'",
        index_options,
    )
    assert [row["body"] for row in rows] == ["Cats are running"]
    rows = read_result(tmp_path / "4", "trends", index_options)
    assert ("2024-10-21", "title", "dogs") in {
        (row["day"], row["field"], row["term"]) for row in rows
    }

    # Add corrupt files to the adjacent days. The dashboard fails unless its time range prunes those partitions.
    for day in ("2024-10-20", "2024-10-22"):
        (tmp_path / f"posts-index/documents/batch=9/day={day}").mkdir(parents=True)
        (tmp_path / f"posts-index/documents/batch=9/day={day}/damaged.json").write_text(
            "not JSON"
        )
    rows = read_result(
        tmp_path / "5",
        "dashboard posts --query dogs --since 2024-10-21 --until 2024-10-22",
        index_options,
    )
    assert {row["bucket"]: row["hits"] for row in rows} == {
        "all": 1,
        "2024-10-21": 1,
        "cats": 1,
        "dogs": 1,
    }


EXPECTED_PANEL_TOTALS = {
    "hourly-counts": ("comments", 6),
    "activity-spikes": ("comments", 5),
    "trending-terms": ("comments", 3 * 11),
    "daily-terms": ("estimate", 11),
    "predictions": ("important", 5),
    "early-comments": ("early_comments", 5),
    "fresh-deliveries": ("fetch_no", 21 + 1),
}


@pytest.mark.parametrize("name", commands.PANELS)
def test_panel_output_matches_expected_total(
    tmp_path, feeds, training_files, job, name
):
    column, expected_total = EXPECTED_PANEL_TOTALS[name]
    rows = read_result(
        tmp_path, "panel", name, feeds, job, f"--model {tmp_path}/model", training_files
    )
    assert sum(row[column] for row in rows) == expected_total


@pytest.mark.parametrize(
    ("command", "column", "value"),
    [
        ("term-totals --source ", "occurrences", 2),
        ("tail --start earliest talk=", "topic", "talk"),
    ],
)
def test_consumer_commands_read_from_topic(
    spark, tmp_path, job, command, column, value
):
    LandingFolder(spark, tmp_path / "topic", RECORD_SCHEMA).add(
        record(1, make_comment_payload("ant Ant"))
    )
    assert [
        row[column] for row in read_result(tmp_path, f"{command}{tmp_path}/topic", job)
    ] == [value]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("ingest {feeds} --page-limit 0", "at least 1"),
        ("ingest {feeds} --posts-topic comments", "different topics"),
        ("ingest {feeds} --kafka-servers broker.example:9092", "needs a --batch-limit"),
        ("ingest", "--comments-feed is required"),
        ("ingest --comments-from '' --posts-from ''", "nothing to ingest"),
        ("index-posts --source {folder}/absent", "there is no folder"),
        ("index-posts --source {folder} --interval 0", "must be positive"),
        ("index-posts --source {folder} --zone Mars/Olympus", "time zone"),
    ],
)
def test_rejects_invalid_options_before_writing_output(
    tmp_path, feeds, job, capsys, command, complaint
):
    with pytest.raises(SystemExit):
        run(command.format(feeds=feeds, folder=tmp_path), job)
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "job").exists()
