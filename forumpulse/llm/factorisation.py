"""A factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from forumpulse.llm.arrays import RaggedArray, run_start_mask

_BATCH_ROWS = 32
_INIT_SCALE = 0.01
_INITIAL_ACCUMULATOR = 1.0


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR layout: each row's feature indices and the corresponding values."""

    features: RaggedArray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        indices = self.features.places_of(rows)
        return SparseRows(
            RaggedArray(self.features.values[indices.values], indices.offsets),
            self.values[indices.values],
        )


# Feature rows and their labels in [0, 1].
LabelledRows = tuple[SparseRows, np.ndarray]


@dataclass(frozen=True)
class TrainingOptions:
    """Options for AdaGrad on the log loss. Runs ``epochs`` epochs, or more if that is under ``least_steps`` batches.

    Factors use a lower learning rate than weights, because each one interacts with every other feature.
    """

    rank: int = 8
    epochs: int = 2
    least_steps: int = 500
    weight_rate: float = 0.4
    factor_rate: float = 0.02
    penalty: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one row of ``parameters`` per feature: its linear weight, followed by its latent factors.

    The interaction weight of two features is the dot product of their factors. The bias is a feature that is always 1.
    """

    parameters: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rank: int) -> FactorisationMachine:
        """Return a zero-initialized model, which predicts 0.5 for every input."""
        return cls(np.zeros((num_features, 1 + rank), np.float32))

    @classmethod
    def fit(
        cls,
        chunks: Iterable[LabelledRows],
        examples: int,
        num_features: int,
        options: TrainingOptions,
    ) -> FactorisationMachine:
        """Train on ``examples`` rows, which must be in random order. Only one chunk is held in memory at a time."""
        model = cls.untrained(num_features, options.rank)
        rng = np.random.default_rng(options.seed)
        model.parameters[:, 1:] = _INIT_SCALE * rng.standard_normal(
            (num_features, options.rank), np.float32
        )

        learning_rates = np.array(
            [options.weight_rate, *[options.factor_rate] * options.rank], np.float32
        )
        accumulator = np.full_like(model.parameters, _INITIAL_ACCUMULATOR)
        seen = np.zeros(num_features, bool)
        epochs = max(options.epochs, options.least_steps // -(-examples // _BATCH_ROWS))
        for rows, labels in chunks:
            seen[rows.features.values] = True
            for _ in range(epochs):
                for batch in np.array_split(
                    rng.permutation(len(labels)), -(-len(labels) // _BATCH_ROWS)
                ):
                    feature_ids, gradient = model.gradient(
                        rows.take(batch), labels[batch]
                    )
                    gradient += options.penalty * model.parameters[feature_ids]
                    accumulator[feature_ids] += gradient**2
                    model.parameters[feature_ids] -= (
                        learning_rates * gradient / np.sqrt(accumulator[feature_ids])
                    )
        model.parameters[~seen] = 0
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.logits(rows).astype(np.float64))

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices present in ``rows`` and the summed log loss gradient for their parameters."""
        logits, terms, sums = self._forward(rows)
        gradients = rows.features.spread(sums) - terms
        gradients[:, 0] = 1
        gradients *= (rows.features.spread(_sigmoid(logits) - labels) * rows.values)[
            :, None
        ]

        order = np.argsort(rows.features.values, kind="stable")
        sorted_features = rows.features.values[order]
        run_starts = np.flatnonzero(run_start_mask(sorted_features))
        return sorted_features[run_starts], np.add.reduceat(
            gradients.take(order, axis=0), run_starts
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, summing pairwise interactions in linear time as (squared sum - sum of squares) / 2."""
        terms = (
            self.parameters.take(rows.features.values, axis=0) * rows.values[:, None]
        )
        sums = rows.features.reduce(terms)
        sum_of_squares = rows.features.reduce(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
        )
        return (
            sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2,
            terms,
            sums,
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
