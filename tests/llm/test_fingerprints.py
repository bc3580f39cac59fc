import numpy as np
import pytest

from forumpulse.llm import plans
from forumpulse.llm.fingerprints import FingerprintGenerator, fingerprint_documents
from tests.comparing import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    get_shingles,
    make_dataframe,
)


@pytest.mark.parametrize(
    "fingerprinter", [FingerprintGenerator(), FingerprintGenerator(bins=512, bits=1)]
)
def test_jaccard_estimate_is_unbiased_across_text_lengths(spark, fingerprinter):
    word_counts = [
        (num_shared, num_unique)
        for num_shared in (6, 12, 60, 1500)
        for num_unique in (num_shared // 6, num_shared // 2)
    ]
    pairs = [
        (
            generate_text(seed, num_shared)
            + " "
            + generate_text((seed, 1), num_unique),
            generate_text(seed, num_shared)
            + " "
            + generate_text((seed, 2), num_unique),
        )
        for num_shared, num_unique in word_counts
        for seed in range(40)
    ]
    fingerprints_df = make_dataframe(spark, pairs, "a string, b string").select(
        *[fingerprinter.of(name).alias(name) for name in "ab"]
    )
    estimates = (
        fingerprints_df.select(fingerprinter.likeness("a", "b")).toArrow()[0].to_numpy()
    )
    shingle_pairs = [(get_shingles(a, 5), get_shingles(b, 5)) for a, b in pairs]
    errors = (estimates - [len(a & b) / len(a | b) for a, b in shingle_pairs]).reshape(
        len(word_counts), -1
    )
    assert np.abs(errors.mean(axis=1)).max() < 0.025
    assert errors.std(axis=1).max() < 0.065


def test_unrelated_texts_have_low_similarity_even_with_a_single_shingle(spark):
    pairs = [
        (generate_text(seed, num_words), generate_text(-seed, num_words))
        for seed in range(1, 50)
        for num_words in (2, 200)
    ]
    fingerprinter = FingerprintGenerator()
    similarity = fingerprinter.likeness(fingerprinter.of("a"), fingerprinter.of("b"))
    estimates = (
        make_dataframe(spark, pairs, "a string, b string")
        .select(similarity)
        .toArrow()[0]
        .to_numpy()
    )
    assert 0 <= estimates.min() and estimates.max() < 0.08


def test_fingerprints_edge_case_documents(spark):
    rows = collect_dicts(fingerprint_documents(documents(spark, EDGE_CASE_TEXTS)))
    fingerprints = {row["doc_id"]: tuple(row["fingerprint"]) for row in rows}
    assert [len(row["fingerprint"]) for row in rows] == [16] * len(EDGE_CASE_TEXTS)
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3]
        and fingerprints[4] == fingerprints[5]
        and fingerprints[7] == fingerprints[2**63 - 1]
    )
    assert len({fingerprints[doc_id] for doc_id in (1, 4, 6, 7, 8, 9)}) == 6
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_identical_sample_texts_share_fingerprints_and_plan_has_no_python_udfs(
    spark, sample_dir, capsys
):
    result_df = plans.document_fingerprints(spark, sample_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))
    fingerprints = dict(result_df.collect())
    texts = read_sample_texts(sample_dir)
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {256}
    assert len({(text, fingerprints[doc_id]) for doc_id, text in texts}) == len(
        {text for _, text in texts}
    )


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        FingerprintGenerator(bins=100)
