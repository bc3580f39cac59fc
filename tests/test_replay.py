"""Replay must preserve a stored table's record order regardless of file names or modification times."""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from forumpulse.files import StoragePath
from forumpulse.schemas import POSTS, RECORD_SCHEMA, TOPIC_TABLES
from forumpulse.sources.replay import Replay, replay_table, stream_in_place
from forumpulse.streaming.stages import Stage, drain, run_stages
from tests.building import START_EPOCH_SECONDS, make_arrow_table, record
from tests.comparing import count_shuffles, collect_sorted_tuples

TABLE = TOPIC_TABLES[POSTS]
SECONDS_PER_MONTH = 30 * 86_400


def store(data_dir, file_specs):
    """Write one Parquet file per (mtime offset in months, record numbers) pair to the ``partition_no=2`` directory."""
    partition_dir = data_dir / f"{TABLE}.parquet" / "partition_no=2"
    partition_dir.mkdir(parents=True)
    for index, (month_offset, record_nos) in enumerate(file_specs):
        path = partition_dir / f"part-{99_999 + index}.parquet"
        pq.write_table(
            make_arrow_table(
                [record(record_no, "{}") for record_no in record_nos], RECORD_SCHEMA
            ).drop_columns("partition_no"),
            path,
        )
        os.utime(path, (START_EPOCH_SECONDS + month_offset * SECONDS_PER_MONTH,) * 2)


def make_recording_stages(stream_df, tmp_path, batches: list) -> list[Stage]:
    record_nos_df = stream_df.where("partition_no = 2").select("record_no")
    return [
        Stage(
            record_nos_df,
            lambda batch_df, _: batches.append(
                [record_no for (record_no,) in collect_sorted_tuples(batch_df)]
            ),
            f"{tmp_path}/checkpoint",
        )
    ]


@pytest.mark.parametrize(
    "files",
    [
        [(0, [1, 2]), (1, [3, 4])],
        [(1, [1, 2]), (0, [3, 4])],
        [(0, [1, 3]), (0, [2, 4])],
    ],
    ids=["appended in order", "dated out of order", "interleaved"],
)
def test_replay_orders_by_first_column(spark, tmp_path, files):
    store(tmp_path, files)
    source = replay_table(spark, str(tmp_path), TABLE)
    batches = []
    run_stages(make_recording_stages(source.stream(), tmp_path, batches), source)
    assert batches == [[1, 2], [3, 4]]


def test_batches_replay_in_numeric_order_regardless_of_file_names(spark, tmp_path):
    store(tmp_path, [(0, range(130))])
    source = (
        Replay.of(spark, str(tmp_path), TABLE)
        .schedule("record_no < 110", 11)
        .schedule("record_no >= 110", 1)
    )
    for file in [
        *Path(source.path.removeprefix("file:")).glob("_held-*/batch=*/*.parquet")
    ]:
        batch_id = int(file.parent.name.removeprefix("batch="))
        os.utime(
            file.rename(file.with_name(f"part-{99_995 + batch_id}.parquet")),
            (START_EPOCH_SECONDS - batch_id,) * 2,
        )

    batches = []
    run_stages(make_recording_stages(source.stream(), tmp_path, batches), source)
    assert len(batches) == 12
    assert [record_no for batch in batches for record_no in batch] == list(range(130))


def test_large_table_is_ordered_and_compressed_without_shuffle(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    shuffle_counts = []

    def spy_write(writer, *args, **kwargs):
        shuffle_counts.append(count_shuffles(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    store(tmp_path, [(1, [9, 1, 5, 3, 7]), (0, [2, 8, 4, 6, 10])])
    large_table_bytes = spark.sparkContext.defaultParallelism * (100 << 20)
    source = replace(
        Replay.of(spark, str(tmp_path), TABLE), stored_bytes=large_table_bytes
    )
    batches = []
    source.schedule("record_no < 10", 3).schedule("record_no > 10").schedule(
        "record_no = 10", 1
    )
    run_stages(make_recording_stages(source.stream(), tmp_path, batches), source)
    assert batches == [[1, 2, 3], [4, 5, 6], [7, 8, 9], [10]]
    assert shuffle_counts == [0, 0, 0]
    files = Path(source.path.removeprefix("file:")).glob("delivery-*/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_batch_directories_are_sorted_numerically(spark, tmp_path):
    for name in (
        "batch=100000",
        "batch=99999",
        "batch=7-merged",
        "other=1",
        "with space, comma",
    ):
        (tmp_path / name).mkdir()
    assert StoragePath(spark, str(tmp_path)).numbers("batch") == [99_999, 100_000]
    assert sorted(StoragePath(spark, str(tmp_path)).names()) == sorted(
        os.listdir(tmp_path)
    )


def test_stream_in_place_reads_stored_files_without_reordering(spark, tmp_path):
    store(tmp_path, [(0, [1, 3]), (1, [2, 4])])
    batches = []
    drain(
        make_recording_stages(
            stream_in_place(spark, str(tmp_path), TABLE), tmp_path, batches
        )
    )
    assert batches == [[1, 3], [2, 4]]
