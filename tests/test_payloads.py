"""Tests for strict JSON payload handling. All corrupted payloads here are synthetic."""

from __future__ import annotations

import json

from forumpulse.operators import payloads, records
from forumpulse.plans import records as plans
from forumpulse.schemas import COMMENTS, RECORD_SCHEMA
from forumpulse.sinks.exports import write_typed_records
from tests import brute_force
from tests.building import make_dataframe, to_utc_datetime, record
from tests.comparing import collect_dicts, collect_sorted_tuples

OTHER_FIELDS_JSON = '"subreddit": "s", "author": null, "body": "b"'
VALIDATION_CASES = {
    None: ("tombstone", []),
    "": ("malformed", []),
    f'{{"created_utc": 1, {OTHER_FIELDS_JSON}}} trailing': ("malformed", []),
    f'{{"created_utc": 1, {OTHER_FIELDS_JSON}}}]': ("malformed", []),
    f'{{"created_utc": 1, {OTHER_FIELDS_JSON}}}, 5': ("malformed", []),
    f'{{"created_utc": 1, {OTHER_FIELDS_JSON},}}': ("malformed", []),
    f'{{"created_utc": NaN, {OTHER_FIELDS_JSON}}}': ("malformed", []),
    f'{{"created_utc": 01, {OTHER_FIELDS_JSON}}}': ("malformed", []),
    f"{{'created_utc': 1, {OTHER_FIELDS_JSON}}}": ("malformed", []),
    f'{{"created_utc": 1, "x": "raw\nline", {OTHER_FIELDS_JSON}}}': ("malformed", []),
    "[" * 5000: ("malformed", []),
    " null ": ("not_object", []),
    '"{}"': ("not_object", []),
    '{"Body": "b", "created_utc": "1", "x": {"author": "a"}}': (
        "missing_key",
        ["author", "body", "subreddit"],
    ),
    f'{{"created_utc": 1.0, {OTHER_FIELDS_JSON}}}': ("wrong_type", ["created_utc"]),
    f'{{"created_utc": 1e2, {OTHER_FIELDS_JSON}}}': ("wrong_type", ["created_utc"]),
    f'{{"created_utc": 2147483648, {OTHER_FIELDS_JSON}}}': (
        "wrong_type",
        ["created_utc"],
    ),
    f'{{"created_utc": true, {OTHER_FIELDS_JSON}, "body": 5}}': (
        "wrong_type",
        ["body", "created_utc"],
    ),
    f'{{"body": 5, "created_utc": -2147483648, {OTHER_FIELDS_JSON}}}': (None, []),
    f'\n{{"\\u0063reated_utc": null, "x": {{"a": 1, "a": 2}}, {OTHER_FIELDS_JSON}}}\t': (
        None,
        [],
    ),
}


def topic_of(spark, *raw_payloads):
    return make_dataframe(
        spark,
        [record(record_no, payload) for record_no, payload in enumerate(raw_payloads)],
        RECORD_SCHEMA,
    )


def test_validation_reports_first_matching_rejection_reason(spark):
    validated_df = payloads.validate_records(
        topic_of(spark, *VALIDATION_CASES), payloads.REQUIRED_FIELDS[COMMENTS]
    )
    assert {
        row["payload"]: (row["reason"], row["bad_keys"])
        for row in collect_dicts(validated_df)
    } == VALIDATION_CASES


def test_profile_fields_uses_last_duplicate_key_and_counts_empty_objects(spark):
    topic_df = topic_of(
        spark,
        '{"a": 1, "a": [], "a.b": {"c": 1}}',
        "{}",
        '{"": null, "A": 1e400}',
        "{}",
        "[]",
        "{",
    )
    profile_df = payloads.profile_fields(
        topic_df.selectExpr("*", "'t' AS topic")
    ).select("field", "json_type", "share")
    expected_types = {"": "null", "A": "number", "a": "array", "a.b": "object"}
    assert collect_sorted_tuples(profile_df) == [
        (field, json_type, 0.25) for field, json_type in expected_types.items()
    ]


def test_typed_export_quarantines_non_object_payloads(spark, tmp_path):
    topic_df = topic_of(
        spark, {"n": 2**63 - 1, "b": "true"}, {"n": 2**63, "b": False}, "[]", None
    )
    result = write_typed_records(
        topic_df,
        {"n": "bigint", "b": "boolean"},
        ["mistyped_keys"],
        str(tmp_path / "typed"),
    )
    assert collect_sorted_tuples(result.typed) == [
        (0, 2**63 - 1, None, ["b"]),
        (1, None, False, ["n"]),
    ]
    assert collect_sorted_tuples(result.quarantined) == [
        (2, "[]", "not_object"),
        (3, None, "tombstone"),
    ]


def test_compaction_applies_only_final_tombstones_and_is_idempotent(spark):
    log = [
        record(1, None, "kept"),
        record(2, "", "kept"),
        record(3, "x", "gone"),
        record(4, None, "gone"),
    ]
    compacted_df = records.compacted(make_dataframe(spark, log, RECORD_SCHEMA))
    assert collect_sorted_tuples(
        compacted_df.select("record_no", "payload", "removed")
    ) == [(2, "", 1)]
    assert collect_sorted_tuples(
        records.compacted(compacted_df).drop("removed")
    ) == collect_sorted_tuples(compacted_df.drop("removed"))


def test_comment_json_export_round_trips(spark, data_dir):
    expected = {
        row["id"]: {
            **{name: row[name] for name in ("id", "subreddit", "author", "body")},
            "created_utc": f"{to_utc_datetime(row['created_utc']):%Y-%m-%d %H:%M:%S}",
        }
        for row in brute_force.comments(data_dir)
    }
    actual = collect_dicts(plans.comment_json_export(spark, data_dir))
    assert sorted(row["id"] for row in actual) == sorted(expected)
    assert all(
        json.loads(row.pop("document")) == row == expected[row["id"]] for row in actual
    )


def test_building_plan_does_not_modify_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    payloads.profile_fields(topic_of(session, "{}").selectExpr("*", "'t' AS topic"))
    assert session.conf.getAll == original_conf
