from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from forumpulse.llm import plans
from forumpulse.llm.arrays import RaggedArray
from forumpulse.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingOptions,
)
from forumpulse.llm.quality import fit_quality_model, filter_by_quality, score_quality
from forumpulse.llm.quality_features import NUM_FEATURES, document_features
from tests.comparing import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    make_dataframe,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
SPARSE_ROWS = SparseRows(
    RaggedArray(np.array([0, 2, 3, 5, 1, 2]), np.array([0, 4, 4, 6])),
    np.array([1, 0.5, 2, -1, 3, 1]),
)


def make_random_model() -> FactorisationMachine:
    return FactorisationMachine(np.random.default_rng(0).normal(0, 0.5, (6, 4)))


def test_linear_time_logits_match_pairwise_sum():
    model = make_random_model()
    for row, logit in enumerate(model.logits(SPARSE_ROWS)):
        example = SPARSE_ROWS.take(np.array([row]))
        terms = model.parameters[example.features.values] * example.values[:, None]
        assert logit == pytest.approx(
            terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )


def test_gradient_matches_log_loss_finite_difference():
    model = make_random_model()
    labels = np.array([1, 0, 0])
    perturbation = np.random.default_rng(1).normal(0, 1e-6, model.parameters.shape)

    def compute_log_loss(parameters):
        return np.logaddexp(
            0, (1 - 2 * labels) * FactorisationMachine(parameters).logits(SPARSE_ROWS)
        ).sum()

    active_features, gradient = model.gradient(SPARSE_ROWS, labels)
    loss_delta = compute_log_loss(model.parameters + perturbation) - compute_log_loss(
        model.parameters
    )
    assert loss_delta == pytest.approx(
        (gradient * perturbation[active_features]).sum(), rel=1e-4
    )


def test_feature_interactions_learn_xor():
    rows = SparseRows(
        RaggedArray(np.array([0, 2, 0, 3, 1, 2, 1, 3] * 50), np.arange(201) * 2),
        np.ones(400, np.float32),
    )
    labels = np.array([0, 1, 1, 0] * 50)
    model = FactorisationMachine.fit([(rows, labels)], 200, 4, TrainingOptions())
    assert np.abs(model.probabilities(rows) - labels).max() < 0.1


def test_word_features_separate_structurally_similar_documents():
    labels = np.arange(400) % 2
    texts = pa.array(
        [
            f"{generate_text(row, 40, 300)} {('spam', 'news')[label]}"
            for row, label in enumerate(labels)
        ]
    )
    features = document_features(
        texts, RaggedArray(np.empty(0, np.int64), np.zeros(401, np.int64))
    )
    model = FactorisationMachine.fit(
        [(features.take(np.arange(300)), labels[:300])],
        300,
        NUM_FEATURES,
        TrainingOptions(),
    )
    assert np.array_equal(
        model.probabilities(features.take(np.arange(300, 400))) > 0.5, labels[300:]
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in collect_dicts(plans.quality_scores(spark, sample_dir))
        if row["held_out"]
    ]
    is_correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in rows
        if row["doc_id"] in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.93


def test_handles_edge_case_documents_and_labels(spark):
    clean_texts = [(100 + i, generate_text(i, 80)) for i in range(30)]
    spam_texts = [(200 + i, f"BUY{i}!!! $$$ " * 40) for i in range(30)]
    labels = [(doc_id, 1) for doc_id, _ in clean_texts[:20]] + [
        (doc_id, 0) for doc_id, _ in spam_texts[:20]
    ]
    labels += [(None, 1), (1, None), (2, 0), (7, 1), (7, 1), (100, 1), (999, 0)]
    docs_df = documents(spark, EDGE_CASE_TEXTS + clean_texts + spam_texts).selectExpr(
        "*", "length(text) AS n_chars"
    )
    model = fit_quality_model(
        docs_df,
        make_dataframe(spark, labels, LABEL_SCHEMA),
        ["n_chars", "site"],
        most_examples=35,
    )

    rows = collect_dicts(score_quality(docs_df, model))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 60
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        row.doc_id for row in filtered_df.where("doc_id BETWEEN 100 AND 999").collect()
    ) == [*range(100, 130)]


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, []), make_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert {
        row.score
        for row in score_quality(documents(spark, EDGE_CASE_TEXTS[:6]), model).collect()
    } == {0.5}
    assert score_quality(documents(spark, []), model).collect() == []
