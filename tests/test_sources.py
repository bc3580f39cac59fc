from __future__ import annotations

import csv
import json
import os

import pytest

from forumpulse import scratch
from forumpulse.files import StoragePath
from forumpulse.schemas import COMMENTS, FEED_SCHEMAS, RECORD_SCHEMA
from forumpulse.session import overridden
from forumpulse.sources import training_files
from forumpulse.sources.folders import FolderSource
from forumpulse.sources.kafka import KafkaSource, from_kafka_rows
from forumpulse.streaming.stages import Stage, drain
from tests.building import (
    START_EPOCH_SECONDS,
    LandingFolder,
    make_dataframe,
    to_utc_datetime,
)
from tests.comparing import collect_sorted_tuples

EDGE_CASE_CSV_VALUES = [
    'say "hi", ok',
    "two\nlines",
    "crlf\r\nkept",
    "cr\ronly",
    " NA ",
    "back\\slash\\",
]
EDGE_CASE_CSV_VALUES += ['\\"', '"', "#hash", " ", "\n", "text"]


def write_csv(path, header, rows, line_end="\n"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(
            file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC
        ).writerows([header, *rows])


def test_csv_values_are_read_verbatim_in_file_order(spark, tmp_path):
    # Later files are larger, and Spark reads larger files first.
    write_csv(tmp_path / "texts/a.csv", ["text"], [["NA"], [""]])
    write_csv(tmp_path / "texts/b.csv", ["text"], [])
    write_csv(
        tmp_path / "texts/c.csv", ["text"], [[value] for value in EDGE_CASE_CSV_VALUES]
    )
    texts_df = training_files.read_csv_column(spark, str(tmp_path / "texts"), "text")
    assert collect_sorted_tuples(texts_df) == list(
        enumerate([None, None, *EDGE_CASE_CSV_VALUES], 1)
    )


def test_csv_records_are_paired_by_position(spark, tmp_path):
    texts_path = tmp_path / "texts.csv"
    scores_path = tmp_path / "scores.csv"
    write_csv(
        texts_path,
        ["", "text"],
        enumerate(["a", "null", "c", "d", "e"]),
        line_end="\r\n",
    )
    write_csv(scores_path, ["score"], [[-1.5], [1], ["1e3"], [0]])

    paired_df = training_files.pair_csv_records(
        spark, str(texts_path), str(scores_path)
    )
    expected = [
        (1, "a", -1.5),
        (2, None, 1.0),
        (3, "c", None),
        (4, "d", 0.0),
        (5, "e", None),
    ]
    assert collect_sorted_tuples(paired_df.drop("complete")) == expected
    assert collect_sorted_tuples(
        training_files.read_csv_examples(spark, str(texts_path), str(scores_path))
    ) == [(1, "a", -1.5), (4, "d", 0.0)]


def test_csv_part_files_are_sorted_numerically(spark, tmp_path):
    parts = ["00009", "10001", "99999", "100000"]
    for part in parts:
        write_csv(tmp_path / f"texts/part-{part}-c000.csv", ["text"], [[part]])
    assert collect_sorted_tuples(
        training_files.read_csv_column(spark, str(tmp_path / "texts"), "text")
    ) == [*enumerate(parts, 1)]


def test_start_from_latest_skips_only_files_present_at_first_start_regardless_of_mtime(
    spark, tmp_path
):
    landing = LandingFolder(spark, tmp_path / "a landing", {"id": "bigint"})
    actual = []

    def add_file_and_consume(file_no, mtime):
        landing.add({"id": file_no})
        os.utime(tmp_path / f"a landing/{file_no}.parquet", (mtime, mtime))
        if file_no == 1:
            # This deliberately corrupt file would fail the stream if it read pre-existing files.
            (tmp_path / "a landing/damaged.parquet").write_text("not Parquet")
        stream_df = landing.source.attach(str(tmp_path / "consumer"))
        drain(
            [
                Stage(
                    stream_df,
                    lambda batch_df, _: actual.extend(collect_sorted_tuples(batch_df)),
                    str(tmp_path / "checkpoint"),
                )
            ]
        )

    for file_no, mtime in enumerate(
        [START_EPOCH_SECONDS, START_EPOCH_SECONDS - 1, START_EPOCH_SECONDS], 1
    ):
        add_file_and_consume(file_no, mtime)
    assert actual == [(2,), (3,)]


def test_new_file_with_old_mtime_is_still_read(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "landing", {"id": "bigint"})
    actual = []
    stages = [
        Stage(
            landing.stream(),
            lambda batch_df, _: actual.extend(collect_sorted_tuples(batch_df)),
            str(tmp_path / "checkpoint"),
        )
    ]
    landing.add({"id": 1})
    drain(stages)
    landing.add({"id": 2})
    os.utime(tmp_path / "landing/2.parquet", (START_EPOCH_SECONDS, START_EPOCH_SECONDS))
    drain(stages)
    assert actual == [(1,), (2,)]


def test_folder_source_reads_json_lines_feeds(spark, tmp_path):
    (tmp_path / "1.json").write_text(
        json.dumps({"id": "a", "fetched_at": "1970-01-01T01:00:00.250+01:00"})
    )
    feed_df = FolderSource(
        spark, str(tmp_path), FEED_SCHEMAS[COMMENTS], "json"
    ).snapshot()
    assert collect_sorted_tuples(feed_df.select("id", "fetched_at")) == [
        ("a", to_utc_datetime(0.25))
    ]


def test_source_options_are_validated(spark, tmp_path):
    with pytest.raises(ValueError, match="files_per_batch"):
        FolderSource(spark, str(tmp_path), RECORD_SCHEMA, files_per_batch=0)
    with pytest.raises(ValueError, match="start"):
        KafkaSource("broker.example:9092", "posts", start="middle")


def test_kafka_rows_are_converted_to_topic_records(spark):
    options = KafkaSource(
        "broker.example:9092", "posts", records_per_batch=100
    ).options()
    assert (
        options.items()
        >= {
            "subscribe": "posts",
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": "100",
        }.items()
    )

    schema = {
        "key": "binary",
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    values = ["é".encode(), None]
    rows = [
        {"key": b"k", "value": value, "partition": 2, "offset": offset}
        for offset, value in enumerate(values)
    ]
    records_df = from_kafka_rows(make_dataframe(spark, rows, schema))
    assert dict(records_df.dtypes) == RECORD_SCHEMA
    assert [row.payload for row in records_df.orderBy("record_no").collect()] == [
        "é",
        None,
    ]


def test_intermediate_results_are_written_to_shared_directory(spark, tmp_path):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_replaced_and_short_lived_intermediate_results_are_deleted(spark):
    def file_exists(path):
        return StoragePath(spark, path).exists()

    first_df = scratch.materialize(spark.range(3))
    second_df = scratch.materialize(first_df, replacing=[first_df])
    with scratch.short_lived():
        third_df = scratch.materialize(second_df)
        assert third_df.count() == 3
    assert [
        file_exists(df.inputFiles()[0]) for df in (first_df, second_df, third_df)
    ] == [False, True, False]
