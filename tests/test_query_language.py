from __future__ import annotations

import pytest

from forumpulse.operators.query_language import QueryError, match_queries
from tests.building import make_dataframe
from tests.comparing import collect_sorted_tuples

SCHEMA = {"id": "string", "body": "string", "author": "string", "created_utc": "bigint"}
ROWS = [
    ("a", "Lost kitten, grey", "Bo-Bot", 0),
    ("b", "kitten lost and found", None, 3600),
    ("c", "", "lost", None),
]
EXPECTED_MATCHES = {
    "LOST": "abc",
    '"lost kitten"': "a",
    '"grey bo"': "",
    "Body:kitt* AND NOT author:bot": "b",
    "itten* or kitt": "",
    "author:bo-b*": "a",
    "not author:*": "b",
    "* and body : *": "abc",
    "grey or found and author:lost": "a",
    "(grey or found) and not not kitten": "ab",
    '"and"': "b",
    "?!": "",
    'created_utc>"1970-01-01 00:00:00"': "b",
    'not created_utc <= "1970-01-01T01:00+01:00"': "bc",
}


@pytest.fixture
def documents(spark):
    return make_dataframe(spark, [dict(zip(SCHEMA, row)) for row in ROWS], SCHEMA)


def test_queries_match_expected_documents(documents):
    matches = collect_sorted_tuples(
        match_queries(documents, ["body", "author"], list(EXPECTED_MATCHES)).select(
            "query_no", "id"
        )
    )
    actual = {
        query: "".join(doc_id for query_no, doc_id in matches if query_no == index)
        for index, query in enumerate(EXPECTED_MATCHES, 1)
    }
    assert actual == EXPECTED_MATCHES


@pytest.mark.parametrize(
    ("query", "complaint"),
    [
        ("", "not the end"),
        ("a and", "not the end"),
        ("a b", "not 'b'"),
        ("(a or b", r"expected '\)'"),
        ('"open', "expected a word"),
        ("title:a", "unknown field 'title'"),
        ('score>"2024-01-01"', "unknown time field"),
        ("created_utc>2024-01-01", "quoted time"),
        ('created_utc>"soon"', "quoted time"),
    ],
)
def test_malformed_queries_raise_query_error(documents, query, complaint):
    with pytest.raises(QueryError, match=complaint):
        match_queries(documents, ["body", "author"], [query])
