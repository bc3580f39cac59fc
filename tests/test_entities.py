from __future__ import annotations

import zlib
from collections import Counter

import pytest

from forumpulse.model.recognisers import (
    ModelEntityExtractor,
    fit_capitalisation_extractor,
)
from forumpulse.operators.gazetteer import Gazetteer
from forumpulse.plans import entities as plans
from forumpulse.schemas import TABLE_SCHEMAS
from tests import brute_force
from tests.building import make_dataframe
from tests.comparing import collect_dicts, collect_sorted_tuples


def make_gazetteer(spark, *names):
    rows = [
        {"entity_id": entity_id, "entity": name} for entity_id, name in enumerate(names)
    ]
    return Gazetteer(make_dataframe(spark, rows, TABLE_SCHEMAS["gazetteer"]))


@pytest.fixture(params=["pattern", "join"])
def either_way(request):
    if request.param == "join":
        request.getfixturevalue("nothing_is_small")


@pytest.mark.usefixtures("either_way")
def test_mentions_use_leftmost_longest_match_on_word_boundaries(spark):
    gazetteer = make_gazetteer(
        spark, "New", "New Oz", "Oz Port", "Port", "C++", None, ""
    )
    texts = ["🙂 New Oz Port", "New Ozzy, 𠀀New New_ C++x C++", "new oz", None]
    documents_df = spark.createDataFrame(list(enumerate(texts)), "id int, body string")

    mentions_df = gazetteer.mentions(documents_df, "id", "body").drop("entity_type")
    assert collect_sorted_tuples(mentions_df) == [
        (0, 1, 2, "New Oz"),
        (0, 2, 9, "Port"),
        (1, 1, 0, "New"),
        (1, 2, 25, "C++"),
    ]
    entities_df = gazetteer.with_entities(documents_df, "id", "body").drop("body")
    assert collect_sorted_tuples(entities_df) == [
        (0, ["New Oz", "Port"]),
        (1, ["New", "C++"]),
        (2, []),
        (3, []),
    ]


@pytest.mark.usefixtures("either_way")
def test_empty_gazetteer_matches_no_entities(spark):
    documents_df = spark.createDataFrame([(1, "New Oz")], "id int, body string")
    assert collect_sorted_tuples(
        make_gazetteer(spark).with_entities(documents_df, "id", "body")
    ) == [(1, "New Oz", [])]


def test_custom_extractor_populates_entities_and_words_columns(spark, awkward_dir):
    uppercase_extractor = ModelEntityExtractor(
        lambda: lambda texts: [
            [word for word in text.split() if word.isupper()] for text in texts
        ]
    )
    actual = {
        row["id"]: row
        for row in collect_dicts(
            plans.entity_model_mentions(spark, awkward_dir, uppercase_extractor)
        )
    }
    comments = brute_force.comments(awkward_dir)
    assert len(actual) == len(comments)
    for comment in comments:
        expected = [word for word in comment["body"].split() if word.isupper()]
        assert actual[comment["id"]]["entities"] == expected
        assert actual[comment["id"]]["words"] == "(" + ", ".join(expected) + (
            ",)" if len(expected) == 1 else ")"
        )


def test_capitalisation_extractor_distinguishes_words_with_colliding_hashes(spark):
    name = "Avqlis"
    assert zlib.crc32(name.lower().encode()) % 2**22 == zlib.crc32(b"the") % 2**22
    texts = [
        f"we met {name} Oz-Port and the the the end",
        f"The {name} The Oz, Port.\nOz",
        "nobody",
        None,
    ]
    documents_df = spark.createDataFrame(list(enumerate(texts)), "id int, body string")
    result_df = (
        fit_capitalisation_extractor(documents_df, "body")
        .with_entities(documents_df, "id", "body")
        .drop("body")
    )
    assert collect_sorted_tuples(result_df) == [
        (0, [f"{name} Oz-Port"]),
        (1, [name, "Oz", "Port", "Oz"]),
        (2, []),
        (3, []),
    ]


def test_capitalisation_extractor_meets_recall_and_precision_thresholds(
    spark, sample_dir
):
    names = {
        row["entity"] for row in brute_force.read_table_rows(sample_dir, "gazetteer")
    }
    comments = brute_force.comments(sample_dir)
    tagged_rows = collect_dicts(plans.entity_model_mentions(spark, sample_dir))
    expected = Counter(
        (row["id"], name)
        for row in comments
        for name in brute_force.mentions(row["body"], names)
    )
    predicted = Counter(
        (row["id"], name) for row in tagged_rows for name in row["entities"]
    )
    true_positives = (expected & predicted).total()
    assert true_positives / expected.total() > 0.8
    # The texts contain names missing from the gazetteer, so some correct predictions count as false positives.
    assert true_positives / predicted.total() > 0.6
