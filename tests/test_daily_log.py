from __future__ import annotations

from datetime import date

import pytest

from forumpulse.files import StoragePath, ManagedFolder
from forumpulse.sinks import daily
from forumpulse.sinks.daily import DailyLog
from tests.building import make_dataframe, to_utc_datetime
from tests.comparing import count_shuffles, collect_sorted_tuples

SCHEMA = {"n": "bigint", "at": "timestamp"}
SECONDS_PER_DAY = 86_400


@pytest.fixture
def log(spark, tmp_path):
    return DailyLog(spark, str(tmp_path), SCHEMA, "at")


def add(log, batch_id, *timestamps):
    rows = [
        {
            "n": batch_id,
            "at": None if epoch_seconds is None else to_utc_datetime(epoch_seconds),
        }
        for epoch_seconds in timestamps
    ]
    log.append(batch_id, make_dataframe(log.spark, rows, SCHEMA), len(rows))


def list_partition_files(log_dir, day="*"):
    return sorted(log_dir.glob(f"batch=*/day={day}/*.json"))


def test_merge_preserves_rows_and_rewrites_only_changed_partitions(log, tmp_path):
    log.merge()
    assert collect_sorted_tuples(log.read()) == []
    add(log, 0, SECONDS_PER_DAY - 1, SECONDS_PER_DAY, None)
    add(log, 1, 0, SECONDS_PER_DAY + 5, None)
    original_rows = collect_sorted_tuples(log.read())
    log.merge()
    assert log.tidy() == []
    assert collect_sorted_tuples(log.read()) == original_rows
    assert {row[2] for row in original_rows} == {
        date(1970, 1, 1),
        date(1970, 1, 2),
        None,
    }
    assert len(list_partition_files(tmp_path)) == 3

    unchanged_files = list_partition_files(tmp_path, "1970-01-02")
    add(log, 1, 0, SECONDS_PER_DAY + 5, None)
    add(log, 2, 7)
    log.merge()
    log.tidy()
    assert collect_sorted_tuples(log.read()) == [
        *original_rows,
        (2, to_utc_datetime(7), date(1970, 1, 1)),
    ]
    assert (
        len(list_partition_files(tmp_path)) == 3
        and list_partition_files(tmp_path, "1970-01-02") == unchanged_files
    )


def test_large_batch_is_partitioned_by_day_without_shuffle(log, monkeypatch):
    original_write, shuffle_counts = log._write, []

    def spy_write(name, df, **options):
        shuffle_counts.append(count_shuffles(df))
        original_write(name, df, **options)

    monkeypatch.setattr(daily, "_ROWS_PER_FILE", 2)
    monkeypatch.setattr(log, "_write", spy_write)
    add(log, 0, 0, SECONDS_PER_DAY - 1, SECONDS_PER_DAY, None)
    assert shuffle_counts == [0]
    assert dict(log.read().groupBy("day").count().collect()) == {
        date(1970, 1, 1): 2,
        date(1970, 1, 2): 1,
        None: 1,
    }


def test_late_row_does_not_rewrite_large_partition(log, tmp_path, monkeypatch):
    monkeypatch.setattr(daily, "_FINAL_BYTES", 1)
    for batch_id in range(2):
        add(log, batch_id, 0)
        log.merge()
        log.tidy()
    assert [file.parts[-3] for file in list_partition_files(tmp_path)] == [
        "batch=0-merged",
        "batch=1-merged",
    ]
    assert log.read().count() == 2


def test_interrupted_merge_does_not_lose_or_duplicate_rows(log, monkeypatch):
    add(log, 0, 0, SECONDS_PER_DAY)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoragePath, "write_text", lambda *_: 1 / 0)
        log.merge()
    assert log.tidy() == [] and log.read().count() == 2
    add(log, 1, 0)
    log.merge()
    assert log.superseded() == ["batch=0", "batch=0-merged", "batch=1"]
    assert collect_sorted_tuples(log.read().select("n")) == [(0,), (0,), (1,)]


def test_cleanup_reports_but_does_not_delete_directories_from_other_runs(
    log, tmp_path, monkeypatch
):
    add(log, 0, 0)
    monkeypatch.setattr(ManagedFolder, "_published", set())
    log.merge()
    assert log.tidy() == [f"{tmp_path}/batch=0"]
    assert (tmp_path / "batch=0").exists() and log.read().count() == 1


def test_date_range_read_prunes_partitions(log, tmp_path):
    add(log, 0, 0, SECONDS_PER_DAY, 2 * SECONDS_PER_DAY, None)
    log.merge()
    add(log, 1, 0, SECONDS_PER_DAY, 2 * SECONDS_PER_DAY)
    # Corrupt the other day partitions so that the read fails if it scans any of them.
    for file in {*list_partition_files(tmp_path)} - {
        *list_partition_files(tmp_path, "1970-01-02")
    }:
        file.write_text("not JSON")
    assert collect_sorted_tuples(
        log.read(date(1970, 1, 2), date(1970, 1, 2)).select("n")
    ) == [(0,), (1,)]
