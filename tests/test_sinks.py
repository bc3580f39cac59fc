from __future__ import annotations

import pytest

from forumpulse.files import ManagedFolder
from forumpulse.model.classifier import TERMS_SCHEMA, TextClassifier
from forumpulse.schemas import RECORD_SCHEMA, TABLE_SCHEMAS
from forumpulse.sinks import mirrors
from forumpulse.sinks.indexes import (
    CurrentPosts,
    FeedArchive,
    ReindexedPosts,
    ScoredComments,
)
from forumpulse.sinks.search_service import BulkRequestDirectory
from forumpulse.sinks.tables import BatchLog, MergedTable, SchemaMismatchError, merge_by
from forumpulse.sources.tables import union_kinds, read_feed
from tests.building import make_dataframe, make_post_payload, record
from tests.comparing import collect_sorted_tuples

COUNT_SCHEMA = {"key": "string", "n": "bigint"}


def counts(spark, **counts_by_key):
    return make_dataframe(
        spark, [{"key": key, "n": n} for key, n in counts_by_key.items()], COUNT_SCHEMA
    )


def open_totals_table(spark, table_dir, **options):
    return MergedTable(
        spark, str(table_dir), COUNT_SCHEMA, merge_by("key", n="sum"), **options
    )


def list_data_files(table_dir):
    return sorted(table_dir.rglob("part-*"))


def test_batch_log_append_is_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), COUNT_SCHEMA)
    assert collect_sorted_tuples(log.read()) == []
    log.append(0, counts(spark, a=1))
    log.append(0, counts(spark, retried=1))
    with pytest.raises(Exception, match="disk on fire"):
        log.append(
            1,
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('disk on fire'), 'x') AS key", "id AS n"
            ),
        )
    log.append(1, counts(spark, b=2))
    assert (
        collect_sorted_tuples(log.read())
        == collect_sorted_tuples(log.source().snapshot())
        == [("a", 1), ("b", 2)]
    )


def test_schema_mismatch_raises_and_preserves_stored_schema(spark, tmp_path):
    BatchLog(spark, str(tmp_path), COUNT_SCHEMA)
    original_schema = (tmp_path / "_schema.json").read_text()
    with pytest.raises(SchemaMismatchError):
        BatchLog(spark, str(tmp_path), {"key": "string", "n": "double"})
    assert (tmp_path / "_schema.json").read_text() == original_schema


def test_directory_with_unmanaged_files_is_rejected(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(SchemaMismatchError):
        BatchLog(spark, str(tmp_path), COUNT_SCHEMA)


def test_updates_are_append_only_and_compaction_merges_by_level(spark, tmp_path):
    def list_data_dirs():
        return sorted(path.name for path in tmp_path.glob("*=*"))

    table = open_totals_table(spark, tmp_path, fold_size=2)
    for batch_id in (0, 1, 1, 2):
        table.update(batch_id, counts(spark, a=1, b=10))
    assert list_data_dirs() == ["batch=0", "batch=1", "batch=2"]

    for batch_id in (2, 5, 6, 7, 8):
        table.update(batch_id, counts(spark, a=1))
        open_totals_table(spark, tmp_path, fold_size=2).compact()
    assert collect_sorted_tuples(table.read()) == [("a", 7), ("b", 30)]
    assert list_data_dirs() == ["batch=7", "batch=8", "fold=0-6-2", "fold=7-8-1"]


def test_stale_snapshots_are_deleted_after_reopening_unless_written_by_another_run(
    spark, tmp_path, monkeypatch
):
    open_totals_table(spark, tmp_path).replace(0, counts(spark, a=0))
    monkeypatch.setattr(ManagedFolder, "_published", set())
    for batch_id in (1, 2, 3, 4):
        table = open_totals_table(spark, tmp_path)
        table.replace(batch_id, counts(spark, a=batch_id))

    assert (
        collect_sorted_tuples(table.read()),
        collect_sorted_tuples(table.read(before=4)),
    ) == ([("a", 4)], [("a", 3)])
    assert sorted(path.name for path in tmp_path.glob("*=*")) == [
        "snapshot=0",
        "snapshot=3",
        "snapshot=4",
    ]
    assert table.tidy() == [f"{tmp_path}/snapshot=0"]


def test_current_posts_load_is_order_independent_and_idempotent(spark, tmp_path):
    old_df = make_dataframe(
        spark,
        [
            record(1, make_post_payload("p")),
            record(2, make_post_payload(None)),
            record(3, None),
        ],
        RECORD_SCHEMA,
    )
    new_df = make_dataframe(
        spark,
        [
            record(4, make_post_payload("p", title=None)),
            record(5, make_post_payload("p", url=1)),
        ],
        RECORD_SCHEMA,
    )
    for batch_df in (new_df, old_df, old_df):
        index = CurrentPosts(spark, str(tmp_path))
        index.load(batch_df)
    assert collect_sorted_tuples(
        index.read().select("id", "record_no", "first_record_no", "title")
    ) == [("p", 4, 1, None)]
    reasons = collect_sorted_tuples(
        index.quarantine.read().select("record_no", "reason")
    )
    assert reasons == [(2, "null_id"), (3, "tombstone"), (5, "wrong_type")]


def test_reindexing_is_incremental(spark, tmp_path):
    def load_posts(*dates):
        rows = [
            {"doc_no": doc_no, "created_utc": date} for doc_no, date in enumerate(dates)
        ]
        index.load(make_dataframe(spark, rows, TABLE_SCHEMAS["archived_posts"]))

    index = ReindexedPosts(spark, str(tmp_path))
    load_posts("2024-01-01 00:00:00", "soon")
    original_files = list_data_files(tmp_path)
    load_posts("2024-01-01 00:00:00", "soon")
    assert list_data_files(tmp_path) == original_files

    load_posts("2024-01-01 00:00:00", "soon", "2024-01-01 00:00:00")
    assert collect_sorted_tuples(index.read().select("doc_no", "copies", "status")) == [
        (0, 2, "indexed"),
        (1, 1, "rejected"),
    ]
    assert collect_sorted_tuples(index.rejected.read().select("created_text")) == [
        ("soon",)
    ]


def test_rescoring_updates_by_id_and_is_idempotent(spark, tmp_path):
    def make_classifier(positive_term):
        terms_df = spark.createDataFrame(
            [(positive_term, 1.0, [0.0, 9.0])], TERMS_SCHEMA
        )
        return TextClassifier(terms_df, (0.0, 1.0), (0.0, -1.0), 1)

    comments_df = spark.createDataFrame(
        [("a", "s", "ant"), ("b", "s", "ant bee")], ["id", "subreddit", "body"]
    )
    index = ScoredComments(spark, str(tmp_path))
    index.add(comments_df, make_classifier("ant"), version=1)
    index.rescore(make_classifier("bee"), version=2)
    original_files = list_data_files(tmp_path)
    index.rescore(make_classifier("bee"), version=2)

    assert list_data_files(tmp_path) == original_files
    assert collect_sorted_tuples(index.read()) == [
        ("a", "s", "ant", 2, 1.0, 0.0, True),
        ("b", "s", "ant bee", 2, 1.0, 1.0, False),
    ]


def test_archive_rebuild_is_idempotent(spark, tmp_path, awkward_dir):
    archive = FeedArchive(spark, str(tmp_path))
    results = []
    for _ in range(2):
        archive.rebuild(union_kinds(lambda kind: read_feed(spark, awkward_dir, kind)))
        results.append(collect_sorted_tuples(archive.read()))
    assert results[0] == results[1] != []


def test_mirrors_write_batch_to_console_and_connector(spark, tmp_path, capsys):
    mirrors.console_mirror()(counts(spark, shown=1))
    mirrors.connector_mirror("json", {"path": str(tmp_path)})(counts(spark, sent=2))
    assert "shown" in capsys.readouterr().out
    assert collect_sorted_tuples(spark.read.json(str(tmp_path))) == [("sent", 2)]


def test_bulk_request_directory_limits_request_size_and_keeps_latest_document_per_id(
    spark, tmp_path
):
    def make_documents(doc_ids, document):
        return make_dataframe(
            spark,
            [{"id": doc_id, "document": document} for doc_id in doc_ids],
            {"id": "string", "document": "string"},
        )

    sink = BulkRequestDirectory(spark, str(tmp_path), request_size=2)
    sink.declare("posts", {"title": {"type": "text"}})
    sink.declare("posts", {})
    sink.send("posts", make_documents(["a", 'b"\n', "c"], "{}").coalesce(1))
    sink.send("posts", make_documents(["a"], '{"title":null}'))

    assert "title" in (tmp_path / "posts/_mapping.json").read_text()
    assert sorted(
        file.read_text().count("_id")
        for file in tmp_path.glob("posts/delivery=1/part-*")
    ) == [1, 2]
    assert collect_sorted_tuples(sink.received("posts")) == [
        ("a", '{"title":null}'),
        ('b"\n', "{}"),
        ("c", "{}"),
    ]


def test_kafka_rows_preserve_per_key_order(spark):
    batch_df = make_dataframe(
        spark,
        [record(record_no, str(record_no)) for record_no in (3, 1, 2)],
        RECORD_SCHEMA,
    ).selectExpr("*", "'t' AS topic")
    kafka_rows = [tuple(row) for row in mirrors.to_kafka_rows(batch_df).collect()]
    assert kafka_rows == [("t", '{"subreddit": "cats"}', value) for value in "123"]
