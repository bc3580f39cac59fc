"""A maximum-entropy next-word model with hashed n-gram and skip-gram features and a class-factored softmax.

Based on Goodman, "Classes for fast maximum entropy training" (2001), and Mikolov et al., "Strategies for training large
scale neural network language models" (2011). A word's probability is the product of the branch probabilities on its
path through a class tree, so each token needs a few softmaxes of size :data:`WIDTH` rather than one over the whole
vocabulary. At each node, a feature of the preceding words is hashed to a row with one weight per outcome. The weights
are added to the unigram log-probabilities, so an untrained model is the unigram model. Each context produces two
features: one from its exact words, and one from their symbols, which generalizes to words that are rare or unseen in
that context.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice, pairwise, product

import numpy as np

from forumpulse.llm.arrays import (
    RaggedArray,
    ragged_arange,
    sizes_to_offsets,
    run_start_mask,
)
from forumpulse.llm.hashing import GOLDEN_GAMMA, mix64
from forumpulse.llm.word_tree import WIDTH, WordTree

# Number of word classes distinguished by the first two tree levels. A key below SYMBOLS is its own symbol; any other
# key uses the symbol of its suffix, which is the key modulo SUFFIX_BUCKETS.
SYMBOLS = WIDTH * WIDTH
SUFFIX_BUCKETS = SYMBOLS // 2
# Lookback offsets of the words in each feature: bigram, trigram, and two skip bigrams.
CONTEXTS = ((1,), (1, 2), (2,), (3,))

_NUM_FEATURES = 2 * len(CONTEXTS)
_MAX_LOOKBACK = max(map(max, CONTEXTS))
_START_PADDING = -1
_BATCH_DECISIONS = 2048
_MAX_LOGIT = 60
# Hash tokens in chunks of this size so that they stay in the CPU cache.
_HASH_CHUNK_TOKENS = 8192
# The weight rows for this many decisions stay in the CPU cache between being read and written back.
_CACHED_DECISIONS = 512
# Weight updates evict everything else from the cache, so weight-independent work is precomputed for this many batches.
_LOOKAHEAD_BATCHES = 32
_ROW_DTYPE = np.dtype((np.void, WIDTH * np.dtype(np.float32).itemsize))

# Sparse weight update, with one record per row touched during training.
UPDATE_DTYPE = np.dtype([("row", "<i4"), ("visits", "<f4"), ("change", "<f2", WIDTH)])


def _pack_update(
    rows: np.ndarray, visits: np.ndarray, deltas: np.ndarray
) -> np.ndarray:
    update = np.empty(len(rows), UPDATE_DTYPE)
    update["row"], update["visits"], update["change"] = rows, visits, deltas
    return update


def mean_update(updates: Iterable[np.ndarray], rows: range) -> np.ndarray:
    """Average several tasks' updates to ``rows``, weighting each delta by the task's visit count for that row."""
    visits = np.zeros(len(rows))
    sums = np.zeros((len(rows), WIDTH))
    for update in updates:
        indices = update["row"] - rows.start
        visits[indices] += update["visits"]
        sums[indices] += update["change"] * update["visits"][:, None]
    touched = np.flatnonzero(visits)
    return _pack_update(
        touched + rows.start, visits[touched], sums[touched] / visits[touched, None]
    )


def context_windows(texts: RaggedArray, token_indices: np.ndarray) -> np.ndarray:
    """Return one row per token: the preceding keys that its features use, followed by its own key."""
    padded = np.insert(
        texts.values, np.repeat(texts.offsets[:-1], _MAX_LOOKBACK), _START_PADDING
    )
    starts = (
        token_indices
        + texts.spread(np.arange(len(texts)) * _MAX_LOOKBACK)[token_indices]
    )
    return np.stack([padded[offset:][starts] for offset in range(_MAX_LOOKBACK + 1)]).T


def _feature_hashes(texts: RaggedArray, token_indices: np.ndarray) -> np.ndarray:
    """Return a matrix of hashes with one row per token and one column per feature."""
    hashes = np.empty((len(token_indices), _NUM_FEATURES), np.uint32)
    history = context_windows(texts, token_indices).T[:_MAX_LOOKBACK]
    for start in range(0, len(token_indices), _HASH_CHUNK_TOKENS):
        chunk = slice(start, start + _HASH_CHUNK_TOKENS)
        keys = history[:, chunk]
        is_symbol = (keys - _START_PADDING).view(np.uint64) < SYMBOLS - _START_PADDING
        symbols = keys & (-is_symbol.astype(np.int64) | SUFFIX_BUCKETS - 1)
        for seed, (context, values) in enumerate(product(CONTEXTS, (keys, symbols))):
            words = (values[_MAX_LOOKBACK - lag].view(np.uint64) for lag in context)
            hashes[chunk, seed] = mix64(
                reduce(lambda acc, word: acc * GOLDEN_GAMMA + word, words), seed
            )
    return hashes


def _allocate_aligned(rows: int) -> np.ndarray:
    """Allocate uninitialized rows aligned to cache lines, since moving rows dominates the model's runtime."""
    buffer = np.empty((rows + 1) * WIDTH, np.float32)
    offset = -buffer.ctypes.data % _ROW_DTYPE.itemsize // buffer.itemsize
    return buffer[offset : offset + rows * WIDTH].reshape(rows, WIDTH)


def _copy_aligned(weights: np.ndarray) -> np.ndarray:
    copy = _allocate_aligned(len(weights))
    copy[:] = weights
    return copy


def _gather_rows(table: np.ndarray, rows: np.ndarray, buffer: np.ndarray) -> np.ndarray:
    """Copy ``table[rows]`` to the start of ``buffer``. Wrap mode avoids the temporary that ``take`` uses by default."""
    return table.take(
        rows, axis=0, out=buffer[: rows.size].reshape(*rows.shape, WIDTH), mode="wrap"
    )


def _sort_with_indices(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort values below ``bound``, also returning their original indices. Several times faster than stable argsort."""
    index_bits = (len(values) - 1).bit_length()
    packed = values.astype(np.uint32 if bound << index_bits <= 1 << 32 else np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=packed.dtype)
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _schedule_duplicate_rows(rows: np.ndarray, bound: int) -> RaggedArray:
    """Group the flat indices of a batch's duplicate ``rows`` into rounds. Round n holds each row's nth occurrence.

    Rows are ordered by descending frequency, so every round covers a prefix of the rows in round 0.
    """
    sorted_rows, indices = _sort_with_indices(rows.ravel(), bound)
    is_duplicate = ~run_start_mask(sorted_rows)
    is_duplicate[:-1] |= is_duplicate[1:]
    duplicates = np.flatnonzero(is_duplicate)
    is_row_start = run_start_mask(sorted_rows.take(duplicates))
    indices = indices.take(duplicates)

    # Summation order affects rounding. Order a row's occurrences by feature, with each feature's last occurrence first.
    run_offsets = np.flatnonzero(
        np.append(is_row_start | run_start_mask(indices // rows.shape[1]), True)
    )
    ordered = np.empty(len(indices), np.intp)
    ordered[1:] = indices[:-1]
    ordered[run_offsets[:-1]] = indices.take(run_offsets[1:] - 1)

    row_offsets = np.flatnonzero(np.append(is_row_start, True))
    counts = np.diff(row_offsets)
    _, by_count = _sort_with_indices(counts, len(indices) + 1)
    round_sizes = len(counts) - np.bincount(counts)[:-1].cumsum()
    schedule = row_offsets.take(by_count[::-1]).take(
        ragged_arange(round_sizes)
    ) + np.arange(len(round_sizes)).repeat(round_sizes)
    return RaggedArray(ordered.take(schedule), sizes_to_offsets(round_sizes))


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model over the leaves of a word tree.

    Texts are rows of 64-bit word keys, from which the features are computed. ``leaves`` holds each key's target leaf
    in ``tree``, or -1 for a key that is only used as context. By default, the keys are used as leaf indices.

    A row's step size is ``rate / (patience + visits)``, like a running mean initialized with ``patience``
    observations. The weights of rare features therefore stay near zero, while those of frequent features converge.
    """

    tree: WordTree
    weights: np.ndarray
    visits: np.ndarray
    rate: float = 6.0
    patience: float = 100.0

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, hash_bits: int, symbols: np.ndarray | None = None
    ) -> MaxEnt:
        """Create a unigram model from positive leaf ``frequencies``. Leaves with equal ``symbols`` share a class."""
        tree = WordTree.of(frequencies, symbols)
        return cls(
            tree,
            np.zeros((1 << hash_bits, WIDTH), np.float32),
            np.zeros(1 << hash_bits),
        )

    def __setstate__(self, state: dict) -> None:
        """Restore memory alignment and the built-in dtype after unpickling.

        Unpickled arrays may be unaligned and carry a copy of their dtype, which makes ``np.add.at`` much slower.
        """
        self.__dict__.update(
            state,
            weights=_copy_aligned(state["weights"]),
            visits=state["visits"].view(np.float64),
        )

    def log10_probabilities(
        self, texts: RaggedArray, leaves: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log10 probability of each word given the preceding words in its text."""
        result, (odds_buffer, row_buffer) = np.zeros(len(texts.values)), np.split(
            _allocate_aligned(2 * _BATCH_DECISIONS), 2
        )
        for token_indices, nodes, rows, outcomes in self._decisions(
            texts, leaves, mixed=False
        ):
            odds, totals = self._odds(
                nodes,
                (_gather_rows(self.weights, feature, row_buffer) for feature in rows),
                odds_buffer,
            )
            np.add.at(
                result,
                token_indices,
                np.log10(odds.take(outcomes) / totals.astype(np.float64)),
            )
        return result

    def learn(self, texts: RaggedArray, leaves: np.ndarray | None = None) -> None:
        """Run one epoch of mini-batch gradient ascent on the texts' likelihood, updating the model in place.

        Gradients are computed from the weights at the start of each batch. Most rows occur once per batch and are
        updated while still in the CPU cache. Updates to duplicate rows are deferred to the end of the batch.
        """
        row_buffer, steps, gradients = (
            _allocate_aligned(count * _BATCH_DECISIONS)
            for count in (_NUM_FEATURES, _NUM_FEATURES, 1)
        )
        for nodes, rows, outcomes, step_sizes, duplicates in self._counted_batches(
            texts, leaves
        ):
            deferred_step_sizes = step_sizes.take(duplicates.values)
            step_sizes.ravel()[duplicates.values] = 0
            for chunk_start in range(0, len(nodes), _CACHED_DECISIONS):
                chunk = slice(chunk_start, chunk_start + _CACHED_DECISIONS)
                row_indices = rows[:, chunk].astype(np.intp)
                row_weights = _gather_rows(self.weights, row_indices, row_buffer)
                gradient, totals = self._odds(
                    nodes[chunk], row_weights, gradients[chunk]
                )
                gradient /= -totals[:, None]
                gradients.ravel()[outcomes[chunk]] += 1
                row_weights += np.multiply(
                    step_sizes[:, chunk, None],
                    gradient,
                    out=steps[: row_indices.size].reshape(row_weights.shape),
                )
                self._write(row_indices, row_weights)
            if len(duplicates):
                deferred_steps = _gather_rows(
                    gradients,
                    duplicates.values - duplicates.values // len(nodes) * len(nodes),
                    steps,
                )
                deferred_steps *= deferred_step_sizes[:, None]
                row_indices = rows.take(duplicates[0])
                row_weights = _gather_rows(self.weights, row_indices, row_buffer)
                for start, end in pairwise(duplicates.offsets.tolist()):
                    round_weights = row_weights[: end - start]
                    round_weights += deferred_steps[start:end]
                self._write(row_indices, row_weights)

    def over(self, tree: WordTree) -> MaxEnt:
        """Return a model for another tree that reads and updates the same weight arrays."""
        return replace(self, tree=tree)

    def copy(self) -> MaxEnt:
        return replace(
            self, weights=_copy_aligned(self.weights), visits=self.visits.copy()
        )

    def change_since(self, baseline: MaxEnt, rows: range) -> np.ndarray:
        """Return the delta from ``baseline`` to this model for ``rows``, as an :data:`UPDATE_DTYPE` array."""
        row_indices = np.arange(rows.start, rows.stop, rows.step)
        touched = row_indices[self.visits[row_indices] > baseline.visits[row_indices]]
        visits = self.visits[touched] - baseline.visits[touched]
        deltas = self.weights[touched] - baseline.weights[touched]
        return _pack_update(touched, visits, deltas)

    def after(self, update: np.ndarray) -> MaxEnt:
        model = self.copy()
        model.weights[update["row"]] += update["change"]
        model.visits[update["row"]] += update["visits"]
        return model

    def _odds(
        self, nodes: np.ndarray, features: Iterable[np.ndarray], buffer: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        logits = _gather_rows(self.tree.priors, nodes, buffer)
        for weights in features:
            logits += weights
        odds = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
        return odds, np.einsum("ij->i", odds)

    def _write(self, rows: np.ndarray, weights: np.ndarray) -> None:
        self.weights.view(_ROW_DTYPE).put(rows, weights.view(_ROW_DTYPE))

    def _visit(self, rows: np.ndarray) -> np.ndarray:
        """Increment the visit counts of a batch's rows and return the step size for each occurrence."""
        rows = rows.astype(np.intp)
        np.add.at(self.visits, rows.ravel(), 1.0)
        return (self.rate / (self.patience + self.visits.take(rows))).astype(np.float32)

    def _counted_batches(
        self, texts: RaggedArray, leaves: np.ndarray | None
    ) -> Iterator[tuple]:
        """Yield the nodes, rows and outcomes of interleaved :meth:`_decisions` batches.

        Each batch also includes its step sizes and its schedule from :func:`_schedule_duplicate_rows`.
        """
        batches = self._decisions(texts, leaves, mixed=True)
        while prefetched := list(islice(batches, _LOOKAHEAD_BATCHES)):
            _, nodes, rows, outcomes = zip(*prefetched)
            step_sizes = [self._visit(batch_rows) for batch_rows in rows]
            duplicates = [
                _schedule_duplicate_rows(batch_rows, len(self.weights))
                for batch_rows in rows
            ]
            yield from zip(nodes, rows, outcomes, step_sizes, duplicates)

    def _decisions(
        self, texts: RaggedArray, leaves: np.ndarray | None, mixed: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of token indices, nodes, feature rows and outcomes for the decisions on each leaf's path.

        Outcomes are indices into the batch's flattened odds matrix.
        """
        leaves = texts.values if leaves is None else leaves
        token_indices = np.flatnonzero(leaves >= 0)
        row_mask = len(self.weights) - 1
        hashes = _feature_hashes(texts, token_indices)
        positions, branches = self.tree.paths(leaves[token_indices])
        odds_offsets = np.arange(_BATCH_DECISIONS) * WIDTH

        num_batches = -(-len(positions) // _BATCH_DECISIONS)
        for batch_index, start in enumerate(range(0, len(positions), _BATCH_DECISIONS)):
            # A strided slice interleaves decisions from all texts in each batch.
            batch_slice = (
                slice(batch_index, None, num_batches)
                if mixed
                else slice(start, start + _BATCH_DECISIONS)
            )
            batch_positions = positions[batch_slice].copy()
            batch_branches = branches[batch_slice].astype(np.uint32)
            nodes = batch_branches // WIDTH
            rows = hashes.take(batch_positions, axis=0).T.copy()
            rows += nodes + np.uint32(self.tree.salt)
            rows &= row_mask
            yield token_indices.take(batch_positions), nodes, rows, odds_offsets[
                : len(batch_positions)
            ] + (batch_branches - nodes * WIDTH)
