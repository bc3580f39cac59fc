"""Extract features for the quality classifier: hashed words, text statistics and hashed metadata."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from forumpulse.llm.arrays import RaggedArray, sizes_to_offsets
from forumpulse.llm.factorisation import SparseRows
from forumpulse.llm.hashing import Words, shingles

_PROSE_PUNCTUATION = ".,;:?'\"()-"
# Byte classes whose relative frequencies are used as features. Lowercase letters and spaces make up the remainder.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PROSE_PUNCTUATION.encode(),
    bytes(ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION),
    b"\n",
    bytes(range(128, 256)),
)
_BYTE_CLASS_LOOKUP = bytes(
    next((i for i, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3

_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
_NUM_BINS = 16
_NUM_HASHED_FEATURES = 1 << 18
# Feature layout: bias, continuous statistics, one-hot bins for each statistic, then hashed words and metadata.
_HASHED_FEATURE_OFFSET = 1 + _NUM_STATISTICS * (1 + _NUM_BINS)
NUM_FEATURES = _HASHED_FEATURE_OFFSET + _NUM_HASHED_FEATURES


def document_features(texts: pa.Array, metadata: RaggedArray) -> SparseRows:
    """Build a sparse feature vector for each text. ``metadata`` must have the same number of hashes in every row."""
    words = Words.of(texts)
    hashes = words.hashes()
    vocabulary, counts = hashes.counted()
    statistics = np.column_stack(
        [
            _byte_class_features(texts),
            *_word_statistics(words, hashes, vocabulary, counts),
        ]
    )

    bins = np.minimum(statistics * _NUM_BINS, _NUM_BINS - 1).astype(np.int64)
    metadata_hashes = metadata.values.reshape(len(texts), -1)
    fixed_features = np.column_stack(
        [
            np.tile(np.arange(1 + _NUM_STATISTICS), (len(texts), 1)),
            1 + _NUM_STATISTICS + np.arange(_NUM_STATISTICS) * _NUM_BINS + bins,
            _HASHED_FEATURE_OFFSET + metadata_hashes % _NUM_HASHED_FEATURES,
        ]
    )
    fixed_values = np.ones(fixed_features.shape)
    fixed_values[:, 1 : 1 + _NUM_STATISTICS] = statistics

    # Scale each text's word features to the same L2 norm as the one-hot statistic bins.
    word_values = np.sqrt(
        _NUM_STATISTICS * counts / vocabulary.spread(hashes.sizes)
    ).astype(np.float32)
    word_features = _HASHED_FEATURE_OFFSET + (
        vocabulary.values & np.uint64(_NUM_HASHED_FEATURES - 1)
    ).astype(np.int32)
    insert_positions = np.repeat(vocabulary.offsets[:-1], fixed_features.shape[1])
    offsets = sizes_to_offsets(vocabulary.sizes + fixed_features.shape[1])
    features = RaggedArray(
        np.insert(word_features, insert_positions, fixed_features.ravel()), offsets
    )
    return SparseRows(
        features, np.insert(word_values, insert_positions, fixed_values.ravel())
    )


def _byte_class_features(texts: pa.Array) -> np.ndarray:
    """Return the square root of each byte class's relative frequency, to better separate small values."""
    data = RaggedArray.of_bytes(texts)
    class_ids = np.frombuffer(
        data.values.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    classified = RaggedArray(class_ids, data.offsets).where(class_ids > 0)
    flat_indices = (
        classified.spread(np.arange(len(texts)) * len(_BYTE_CLASSES))
        + classified.values
        - 1
    )
    counts = np.bincount(
        flat_indices, minlength=len(texts) * len(_BYTE_CLASSES)
    ).reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(data.sizes, 1)[:, None])


def _word_statistics(
    words: Words, hashes: RaggedArray, vocabulary: RaggedArray, counts: np.ndarray
) -> list[np.ndarray]:
    """Compute word count, word length and repetition statistics, each scaled to [0, 1]."""
    num_words = np.maximum(hashes.sizes, 1)
    lengths = words.ends - words.starts
    trigrams = shingles(hashes, 3)
    return [
        np.minimum(np.log2(num_words) / _NUM_BINS, 1),
        np.minimum(hashes.reduce(lengths) / num_words / _NUM_BINS, 1),
        hashes.reduce(lengths <= _SHORT_WORD_BYTES) / num_words,
        hashes.reduce(lengths == 1) / num_words,
        vocabulary.sizes / num_words,
        np.sqrt(vocabulary.reduce(counts, np.maximum) / num_words),
        1 - trigrams.distinct().sizes / np.maximum(trigrams.sizes, 1),
    ]
