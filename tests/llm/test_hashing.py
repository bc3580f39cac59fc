import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forumpulse.llm.arrays import RaggedArray, merge_spans, sliced
from forumpulse.llm.hashing import Words, shingle_sets
from tests.llm.corpus import get_shingles, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé\x00 \t\n\x0b ", max_size=60), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = Words.of(pa.array(["sliced off", *texts])[1:]).hashes()
    words = [word for text in texts for word in split_words(text)]
    assert hashes.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


@given(TEXTS_STRATEGY, st.integers(1, 5))
@settings(deadline=None)
def test_hashed_shingle_sets_preserve_size_and_overlap(texts, shingle_size):
    sets = shingle_sets(pa.array(texts, pa.string()), shingle_size)
    for row, text in enumerate(texts):
        assert len(sets[row]) == len(get_shingles(text, shingle_size))
        assert len({*sets[row]} & {*sets[0]}) == len(
            get_shingles(text, shingle_size) & get_shingles(texts[0], shingle_size)
        )


def test_similar_long_words_have_distinct_hashes():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)] + [
        "a" * size for size in range(1, 42)
    ]
    assert len(set(Words.of(pa.array(words)).hashes().values)) == len(words)


def test_spans_merge_only_within_a_row():
    first_indices, ends = merge_spans(
        np.array([0, 0, 0, 0, 1]),
        np.array([0, 1, 9, 13, 0]),
        np.array([9, 3, 12, 20, 2]),
    )
    assert (first_indices.tolist(), ends.tolist()) == ([0, 3, 4], [12, 20, 2])


def test_reduce_returns_zero_for_empty_rows():
    rows = RaggedArray.of_lists(pa.array([[], [1, 2], None, [5], []]))
    assert rows.reduce(rows.values).tolist() == [0, 3, 0, 5, 0]


def test_slicing_splits_batches_by_byte_size_and_preserves_rows():
    texts = ["aaaa", None, "bb", "c" * 50, "", "d"]
    slices = [
        batch["text"].to_pylist()
        for batch in sliced([pa.record_batch({"text": texts})], limit=5)
    ]
    assert slices == [["aaaa", None, "bb"], ["c" * 50], ["", "d"]]
