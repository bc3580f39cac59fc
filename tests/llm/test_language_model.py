import math
import pickle
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forumpulse.llm import language_model, plans, vocabulary
from forumpulse.llm.arrays import RaggedArray
from forumpulse.llm.language_model import (
    ModelOptions,
    score_documents,
    train_language_model,
)
from forumpulse.llm.maxent import SUFFIX_BUCKETS, SYMBOLS, MaxEnt, mean_update
from tests.comparing import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    split_words,
)


def assert_counts_match(rows: list[dict], texts, train_texts) -> None:
    counts = Counter(
        token for _, text in train_texts for token in [*split_words(text), None]
    )
    total = counts.total()
    expected = sorted(
        (str(doc_id), len(split_words(text)), doc_id, [*split_words(text), None])
        for doc_id, text in texts
    )
    sorted_rows = sorted(rows, key=lambda row: (str(row["doc_id"]), row["n_tokens"]))
    for row, (_, _, doc_id, tokens) in zip(sorted_rows, expected, strict=True):
        num_known = sum(token in counts for token in tokens)
        assert (
            row["doc_id"],
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
        ) == (doc_id, len(tokens), num_known, total)
        unigram_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-10)
        assert -math.inf < row["score"] < 0


def train_model(seed: int) -> tuple[MaxEnt, MaxEnt]:
    initial = MaxEnt.untrained(1 / np.arange(1, SYMBOLS + 1), hash_bits=12)
    model = initial.copy()
    model.learn(
        RaggedArray(
            np.random.default_rng(seed).integers(0, 50, 20_000), np.arange(201) * 100
        )
    )
    return initial, model


def test_next_symbol_probabilities_sum_to_one():
    texts = RaggedArray(
        np.array([[3, 1, 4, symbol] for symbol in range(SYMBOLS)]).ravel(),
        np.arange(SYMBOLS + 1) * 4,
    )
    assert (
        10 ** train_model(0)[1].log10_probabilities(texts)[3::4]
    ).sum() == pytest.approx(1, abs=1e-5)


def test_model_averaging_is_weighted_by_visit_count():
    (initial, model_a), (_, model_b) = train_model(1), train_model(2)
    rows = range(len(initial.weights))
    merged = initial.after(
        mean_update(
            [model_a.change_since(initial, rows), model_b.change_since(initial, rows)],
            rows,
        )
    )
    assert np.array_equal(merged.visits, model_a.visits + model_b.visits)
    weighted_sum = sum(
        model.weights * model.visits[:, None] for model in (model_a, model_b)
    )
    # Weight deltas are serialized in half precision, hence the tolerance.
    assert np.allclose(
        merged.weights, weighted_sum / np.maximum(merged.visits, 1)[:, None], atol=1e-3
    )


@pytest.mark.parametrize("hash_bits", [4, 12, 16])
def test_batch_update_accumulates_all_gradients_per_weight_row(hash_bits):
    texts = RaggedArray(
        np.random.default_rng(0).zipf(1.3, 5000) % SYMBOLS, np.arange(51) * 100
    )
    initial = MaxEnt.untrained(1 / np.arange(1, SYMBOLS + 1), hash_bits)
    model, expected = initial.copy(), initial.copy()
    model.learn(texts)
    for _, nodes, rows, outcomes in expected._decisions(texts, None, mixed=True):
        exp_logits = np.exp(
            expected.tree.priors[nodes] + expected.weights[rows].sum(axis=0)
        )
        gradient = -exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient.ravel()[outcomes] += 1
        np.add.at(expected.visits, rows, 1)
        step_sizes = expected.rate / (expected.patience + expected.visits[rows])
        np.add.at(expected.weights, rows, step_sizes[:, :, None] * gradient)
    assert np.array_equal(model.visits, expected.visits)
    assert np.allclose(model.weights, expected.weights, atol=1e-5)


@pytest.mark.parametrize("hash_bits", [4, 12, 19])
@pytest.mark.parametrize(
    "tokens, symbols", [(0, 1), (1, 1), (1500, 1), (3501, SYMBOLS)]
)
def test_batch_update_rounding_matches_sequential_updates(hash_bits, tokens, symbols):
    texts = RaggedArray(
        np.random.default_rng(0).zipf(1.3, tokens) % symbols, np.array([0, tokens])
    )
    initial = MaxEnt.untrained(1 / np.arange(1, SYMBOLS + 1), hash_bits)
    model, expected = initial.copy(), initial.copy()
    model.learn(texts)
    for _, nodes, rows, outcomes in expected._decisions(texts, None, mixed=True):
        exp_logits = np.exp(
            sum(expected.weights[rows], expected.tree.priors[nodes]).clip(-60, 60)
        )
        gradient = -exp_logits / np.einsum("ij->i", exp_logits)[:, None]
        gradient.ravel()[outcomes] += 1
        np.add.at(expected.visits, rows, 1)
        for feature_rows in rows:
            for row in np.unique(feature_rows):
                step_size = np.float32(
                    expected.rate / (expected.patience + expected.visits[row])
                )
                for decision in np.roll(np.flatnonzero(feature_rows == row), 1):
                    expected.weights[row] += step_size * gradient[decision]
    assert np.array_equal(model.weights, expected.weights)


def test_weight_row_used_once_in_a_batch_is_fetched_once():
    fetched_rows = []

    class SpyArray(np.ndarray):
        def take(self, rows, **kwargs):
            fetched_rows.extend(rows.ravel().tolist())
            return np.asarray(self).take(rows, **kwargs)

    initial = MaxEnt.untrained(1 / np.arange(1, SYMBOLS + 1), hash_bits=16)
    model = MaxEnt(initial.tree, initial.weights.view(SpyArray), initial.visits)
    model.learn(
        RaggedArray(
            np.random.default_rng(0).integers(0, SYMBOLS, 1000), np.array([0, 1000])
        )
    )
    assert set(
        np.bincount(fetched_rows, minlength=len(model.visits))[model.visits == 1]
    ) == {1}


def test_pickled_model_preserves_dtype_identity_and_memory_alignment():
    original = train_model(0)[1]
    unpickled = pickle.loads(pickle.dumps(original))
    for model in (unpickled, unpickled.copy()):
        assert np.array_equal(model.weights, original.weights) and np.array_equal(
            model.visits, original.visits
        )
        # The np.add.at fast path requires this exact dtype object; an equal dtype is not enough.
        assert model.visits.dtype is np.dtype(np.float64)
        assert model.weights.ctypes.data % model.weights.strides[0] == 0


def test_stored_update_count_is_bounded_by_cores_with_many_small_partitions(
    spark, monkeypatch
):
    original_store = language_model.store
    update_counts = []

    def spy_store(df, **kwargs):
        stored_df = original_store(df, **kwargs)
        update_counts.append(stored_df.where("update IS NOT NULL").count())
        return stored_df

    monkeypatch.setattr(language_model, "store", spy_store)
    num_cores = spark.sparkContext.defaultParallelism
    docs_df = documents(
        spark,
        [(doc_id, generate_text(doc_id, 20, 50)) for doc_id in range(30 * num_cores)],
    ).repartition(3 * num_cores)
    train_language_model(docs_df, ModelOptions(hash_bits=10, merges=1))
    assert 0 < max(update_counts) <= num_cores


def test_model_beats_unigram_baseline_on_held_out_sample_documents(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    rows = collect_dicts(plans.language_model_scores(spark, sample_dir))
    train_texts = [
        (doc_id, text)
        for doc_id, text in texts
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    assert_counts_match(rows, texts, train_texts)
    held_out = [row for row in rows if row["held_out"]]
    assert len(held_out) == len(texts) - len(train_texts)
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0.1 * sum(
        row["n_tokens"] for row in held_out
    )


def test_skip_gram_features_learn_non_adjacent_dependencies(spark):
    rng = random.Random(0)

    def make_text(shift: int) -> str:
        pairs = rng.choices(range(8), k=100)
        return " ".join(
            f"open{pair} {generate_text(rng.random(), 1, 200)} close{(pair + shift) % 8}"
            for pair in pairs
        )

    model = train_language_model(
        documents(spark, [(doc_id, make_text(0)) for doc_id in range(200)])
    )
    scores = dict(
        score_documents(
            documents(spark, [(0, make_text(0)), (1, make_text(1))]), model
        )["doc_id", "score"].collect()
    )
    assert scores[0] > scores[1] + 100


@pytest.mark.parametrize("most_common", [ModelOptions.most_common, 0])
def test_learns_bigrams_of_rare_words_with_shared_suffix(spark, most_common):
    def make_bigram(i: int, shift: int) -> str:
        return f"open{i % 8}ing clos{(i + shift) % 8}ing"

    frequent_words = " ".join(f"w{i}" for i in range(SYMBOLS))
    texts = [*[frequent_words] * 201, *(make_bigram(i, 0) for i in range(8 * 200))]
    model = train_language_model(
        documents(spark, [*enumerate(texts)]), ModelOptions(most_common=most_common)
    )
    eval_df = documents(
        spark, [(shift, make_bigram(i, shift)) for shift in (0, 1) for i in range(8)]
    )
    scores = dict(
        score_documents(eval_df, model).groupBy("doc_id").avg("score").collect()
    )
    assert scores[0] > scores[1] + 1


def test_word_probabilities_sum_to_one_across_shards_and_match_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(vocabulary, "_SHARD_WORDS", 1000)
    texts = [
        (doc_id, generate_text(doc_id, 200, 3000).replace(" ", "ing "))
        for doc_id in range(50)
    ]
    model = train_language_model(
        documents(spark, texts), ModelOptions(hash_bits=10, most_common=700)
    )
    vocab = model.vocabulary
    rare_counts = np.array(
        vocabulary.filter_rare_counts(model.counts, model.vocabulary.counts).collect()
    )
    assert vocab.shards > SUFFIX_BUCKETS
    shards = [
        vocabulary.Shard.of(
            shard_id, *rare_counts[rare_counts[:, 0] % vocab.shards == shard_id].T
        )
        for shard_id in range(vocab.shards)
    ]

    def compute_log10_probabilities(eval_texts: list[str]) -> np.ndarray:
        keys, leaves = vocab.encode(pa.array(eval_texts))
        log_probs = model.maxent.log10_probabilities(keys, leaves)
        for leaf in np.unique(leaves[leaves >= len(vocab.common)]):
            shard = shards[leaf - len(vocab.common)]
            shard_leaves = np.where(leaves == leaf, shard.leaves(keys.values), -1)
            log_probs += model.maxent.over(shard.tree).log10_probabilities(
                keys, shard_leaves
            )
        return log_probs

    oov_words = [
        f"x{generate_text(i, 1, 1 << 40)}{chr(0x4E00 + i % 20_000)}"
        for i in range(60_000)
    ]
    oov_word_by_shard = dict(
        zip(
            vocabulary.token_keys(pa.array(oov_words)).values[::2] % vocab.shards,
            oov_words,
        )
    )
    words = {
        "",
        *(word for _, text in texts for word in text.split()),
        *oov_word_by_shard.values(),
    }
    log_probs = compute_log10_probabilities(
        [f"w1ing w2ing {word}" for word in sorted(words, reverse=True)]
    )
    assert (10 ** log_probs[2::4]).sum() == pytest.approx(1, abs=1e-5)
    score = score_documents(documents(spark, texts[:1]), model).first()["score"]
    assert score == pytest.approx(compute_log10_probabilities([texts[0][1]]).sum())


def test_scores_edge_case_documents_when_most_counts_require_a_join(
    spark, nothing_is_small
):
    texts = [*EDGE_CASE_TEXTS, (10, "never seen before")]
    model = train_language_model(
        documents(spark, EDGE_CASE_TEXTS), ModelOptions(hash_bits=10, most_common=700)
    )
    assert 0 < len(model.vocabulary.common) <= 700 < model.vocabulary.distinct
    assert_counts_match(
        collect_dicts(score_documents(documents(spark, texts), model)),
        texts,
        EDGE_CASE_TEXTS,
    )


def test_model_trained_on_empty_corpus_can_score_documents(spark):
    model = train_language_model(documents(spark, []), ModelOptions(hash_bits=10))
    assert_counts_match(
        collect_dicts(score_documents(documents(spark, EDGE_CASE_TEXTS[:6]), model)),
        EDGE_CASE_TEXTS[:6],
        [],
    )
    assert score_documents(documents(spark, []), model).count() == 0
