from __future__ import annotations

import numpy as np
import pytest

from forumpulse.model import evaluation, mllib_solver, training
from forumpulse.model.classifier import TextClassifier
from forumpulse.plans import training as plans
from forumpulse.session import BROADCAST_BYTES, overridden
from tests import brute_force
from tests.brute_force import TOLERANCE
from tests.building import make_dataframe
from tests.comparing import collect_dicts

EXAMPLE_SCHEMA = {"row_no": "bigint", "text": "string", "score": "float"}
TEXTS = [
    "good good news",
    "bad news",
    "Good!",
    "so bad, so sad",
    "",
    "x",
    "news of 𠀀𠀁",
    "sad good",
    "bad news",
]


def make_example_rows(scores, texts=TEXTS):
    return [
        {"row_no": row_no, "text": text, "score": score}
        for row_no, (text, score) in enumerate(zip(texts, scores))
    ]


def probabilities(model, examples_df):
    scored_df = model.score(examples_df, "row_no", "text").orderBy("row_no")
    return np.array([row["probabilities"] for row in collect_dicts(scored_df)])


def compute_log_losses(model, rows):
    probs = model.importance([row["text"] for row in rows])
    return [
        -np.log(prob if row["score"] else 1 - prob) for row, prob in zip(rows, probs)
    ]


def test_saved_weights_minimise_objective(spark, data_dir):
    reference_model = brute_force.importance_model(data_dir)
    saved_rows = collect_dicts(plans.importance_training_job(spark, data_dir))

    assert sorted(row["term"] for row in saved_rows) == sorted(reference_model.column)
    assert {
        row["term"]: row["idf"] for row in saved_rows if row["idf"] is not None
    } == pytest.approx(reference_model.idf)
    weights = np.zeros_like(reference_model.weights)
    for row in saved_rows:
        weights[reference_model.column[row["term"]], 1] = row["weight"]
    assert reference_model.objective(weights) == pytest.approx(
        reference_model.objective(reference_model.weights), rel=1e-6
    )


@pytest.mark.parametrize(
    ("scores", "options"),
    [
        ([1, 0, 1, 0, 0, 1, 1, 0, 1], {"c": 10.0}),
        ([7, -1, 7, -1, 0.5, 0.5, 7, 0.5, -1], {"multinomial": True}),
    ],
)
@pytest.mark.parametrize("solver", ["mllib", "joins"])
def test_both_solvers_converge_to_optimum(spark, request, solver, scores, options):
    if solver == "joins":
        request.getfixturevalue("nothing_is_small")
    rows = make_example_rows(scores)
    examples_df = make_dataframe(spark, rows, EXAMPLE_SCHEMA)
    expected = brute_force.fit_reference_model(rows, **options).probabilities(TEXTS)
    assert probabilities(
        training.fit(examples_df, **options), examples_df
    ) == pytest.approx(expected, abs=TOLERANCE)


def test_fit_matches_reference_when_only_frequent_terms_can_be_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(mllib_solver, "solve", pytest.fail)
    rows = make_example_rows([1, 0, 1, 0, 0, 1, 1, 0, 1])
    examples_df = make_dataframe(spark, rows, EXAMPLE_SCHEMA)
    with overridden(spark, {BROADCAST_BYTES.key: "300"}):
        actual = probabilities(training.fit(examples_df), examples_df)
    assert actual == pytest.approx(
        brute_force.fit_reference_model(rows).probabilities(TEXTS), abs=TOLERANCE
    )


def test_logs_and_refits_when_mllib_does_not_converge(spark, monkeypatch, caplog):
    monkeypatch.setattr(mllib_solver, "MOST_STEPS", 1)
    rows = make_example_rows([1, 0, 1, 0, 0, 1, 1, 0, 1])
    examples_df = make_dataframe(spark, rows, EXAMPLE_SCHEMA)
    expected = brute_force.fit_reference_model(rows).probabilities(TEXTS)
    assert probabilities(training.fit(examples_df), examples_df) == pytest.approx(
        expected, abs=TOLERANCE
    )
    assert "stopped short" in caplog.text


def test_iteration_aggregates_at_most_one_gradient_per_core(spark, monkeypatch):
    original_regress = mllib_solver._regress
    partition_counts = []

    def spy_regress(problem, vectors_df, *args):
        partition_counts.append(vectors_df.rdd.getNumPartitions())
        return original_regress(problem, vectors_df, *args)

    monkeypatch.setattr(mllib_solver, "_regress", spy_regress)
    num_cores = spark.sparkContext.defaultParallelism
    texts = [f"{text} " * 50 * num_cores for text in TEXTS]
    rows = make_example_rows([2, 0, 2, 0, 1, 1, 2, 1, 0], texts)
    examples_df = make_dataframe(spark, rows, EXAMPLE_SCHEMA)
    with overridden(spark, {"spark.sql.shuffle.partitions": str(2 * num_cores)}):
        model = training.fit(examples_df)
    assert 0 < max(partition_counts) <= num_cores
    expected = brute_force.fit_reference_model(rows, multinomial=True).probabilities(
        texts
    )
    assert probabilities(model, examples_df) == pytest.approx(expected, abs=TOLERANCE)


def test_multinomial_fit_supports_two_classes(spark):
    rows = make_example_rows([2, 0, 2, 0, 0, 2, 2, 0, 2])
    examples_df = make_dataframe(spark, rows, EXAMPLE_SCHEMA)
    expected = brute_force.fit_reference_model(rows, multinomial=True).probabilities(
        TEXTS
    )
    assert probabilities(
        training.fit(examples_df, multinomial=True), examples_df
    ) == pytest.approx(expected, abs=TOLERANCE)


def test_save_and_load_preserve_predictions(spark, tmp_path):
    examples_df = make_dataframe(
        spark, make_example_rows([1, 0, 1, 0, 0, 1]), EXAMPLE_SCHEMA
    )
    model = training.fit(examples_df)
    path = str(tmp_path / "model")
    model.save(path)

    assert (
        probabilities(TextClassifier.load(spark, path), examples_df)
        == probabilities(model, examples_df)
    ).all()
    assert (
        training.load_or_fit_model(spark, path, examples=pytest.fail).intercepts
        == model.intercepts
    )
    with pytest.raises(FileExistsError):
        model.save(path)


def test_single_class_yields_constant_model_without_weights(spark):
    examples_df = make_dataframe(spark, make_example_rows([1, 1, 1]), EXAMPLE_SCHEMA)
    model = training.fit(examples_df)
    assert model.weights_of().count() == 0
    assert {
        row["prediction"]
        for row in collect_dicts(model.score(examples_df, "row_no", "text"))
    } == {1.0}


def test_texts_without_terms_yield_intercept_only_model(spark):
    examples_df = make_dataframe(
        spark, make_example_rows([1, 0, 0, 0], ["a", "!", " ", "🙂"]), EXAMPLE_SCHEMA
    )
    assert probabilities(training.fit(examples_df), examples_df)[:, 1] == pytest.approx(
        0.25, abs=TOLERANCE
    )


def test_regularisation_parameter_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        training.fit(make_dataframe(spark, [], EXAMPLE_SCHEMA), c=0)


def test_auc_counts_ties_as_half(spark):
    predictions = [
        (True, 0.9),
        (True, 0.5),
        (False, 0.5),
        (False, 0.5),
        (False, 0.1),
        (True, 0.0),
    ]
    auc_df = evaluation.area_under_roc(
        spark.createDataFrame(predictions, "actual boolean, probability double")
    )
    assert auc_df.first().auc == pytest.approx((3 + 2 + 0) / 9)


def test_holdout_report_matches_reference_model(spark, data_dir):
    rows = brute_force.examples(data_dir)
    holdout_rows = [row for row in rows if row["row_no"] % 5 == 0]
    reference_model = brute_force.fit_reference_model(
        [row for row in rows if row["row_no"] % 5]
    )
    probs = reference_model.importance([row["text"] for row in holdout_rows])
    is_positive = np.array([row["score"] == 1 for row in holdout_rows])

    (report,) = collect_dicts(plans.importance_holdout_report(spark, data_dir))
    assert (report["train_rows"], report["test_rows"]) == (
        len(rows) - len(holdout_rows),
        len(holdout_rows),
    )
    assert (
        report["true_positives"] + report["false_negatives"]
        == report["test_positives"]
        == is_positive.sum()
    )
    assert report["false_positives"] + report["true_negatives"] == (~is_positive).sum()
    assert brute_force.is_count_within_tolerance(
        report["true_positives"], probs[is_positive]
    )
    assert brute_force.is_count_within_tolerance(
        report["false_positives"], probs[~is_positive]
    )
    assert report["accuracy"] == pytest.approx(
        (report["true_positives"] + report["true_negatives"]) / len(holdout_rows)
    )
    assert report["log_loss"] == pytest.approx(
        np.mean(compute_log_losses(reference_model, holdout_rows)), rel=1e-3
    )
    pairwise_concordance = (
        np.sign(np.subtract.outer(probs[is_positive], probs[~is_positive])) + 1
    ) / 2
    assert report["auc"] == pytest.approx(pairwise_concordance.mean(), abs=0.005)
    assert report["auc"] > 0.7


def test_penalty_search_matches_reference_cross_validation(spark, awkward_dir):
    rows = brute_force.examples(awkward_dir)
    expected = {}
    for exponent in (-1, 0, 1):
        losses = []
        for fold in range(3):
            reference_model = brute_force.fit_reference_model(
                [row for row in rows if row["row_no"] % 3 != fold], c=10.0**exponent
            )
            losses += compute_log_losses(
                reference_model, [row for row in rows if row["row_no"] % 3 == fold]
            )
        expected[exponent] = np.mean(losses)

    actual = collect_dicts(plans.importance_penalty_search(spark, awkward_dir))
    assert {row["c_exponent"]: row["log_loss"] for row in actual} == pytest.approx(
        expected, rel=1e-3
    )
    assert {row["test_rows"] for row in actual} == {len(rows)}
    assert [row["c_exponent"] for row in actual if row["best"]] == [
        min(expected, key=expected.get)
    ]


def test_vote_bands_match_reference_model(spark, data_dir):
    scored_comments = [
        row for row in brute_force.comments(data_dir) if row["score"] is not None
    ]
    band_by_id = {
        row["id"]: (row["score"] >= 1) + (row["score"] >= 10) for row in scored_comments
    }
    train_cutoff = plans.VOTE_TRAINING_END.timestamp()
    train_rows = [
        {"text": row["body"], "score": band_by_id[row["id"]]}
        for row in scored_comments
        if row["created_utc"] < train_cutoff
    ]
    test_rows = sorted(
        (row for row in scored_comments if row["created_utc"] >= train_cutoff),
        key=lambda row: row["id"],
    )
    expected = brute_force.fit_reference_model(
        train_rows, multinomial=True
    ).probabilities([row["body"] for row in test_rows])

    actual = collect_dicts(plans.vote_band_model(spark, data_dir).orderBy("id"))
    assert [(row["id"], row["band"]) for row in actual] == [
        (row["id"], band_by_id[row["id"]]) for row in test_rows
    ]
    assert np.array([row["probabilities"] for row in actual]) == pytest.approx(
        expected, abs=TOLERANCE
    )
    assert all(row["prediction"] == np.argmax(row["probabilities"]) for row in actual)
