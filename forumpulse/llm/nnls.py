"""Non-negative least squares for a wide count matrix, using the Lawson-Hanson active-set method."""

from __future__ import annotations

import numpy as np

_RELATIVE_TOLERANCE = 1e-7
# The method converges in about two iterations per row. This limit only guards against cycling from rounding errors.
_MAX_STEPS_PER_ROW = 30


def solve(columns: np.ndarray, target: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``sum(weights * (A x - target) ** 2)``.

    ``A[i, j]`` is the number of times row index ``i`` occurs in ``columns[j]``. The solution has no more positive
    entries than ``A`` has rows, so those entries are large and rounding them introduces little error.
    """
    active = np.empty(0, np.int64)
    coeffs = np.empty(0)
    gram = np.empty((0, 0))
    rhs = (weights * target)[columns].sum(axis=1)

    for _ in range(_MAX_STEPS_PER_ROW * len(target)):
        fitted = np.bincount(
            columns[active].ravel(), np.repeat(coeffs, columns.shape[1]), len(target)
        )
        weighted_residual = weights * (target - fitted)
        neg_gradient = sum(weighted_residual[rows] for rows in columns.T)
        neg_gradient[active] = 0
        best = neg_gradient.argmax()
        if neg_gradient[best] <= _RELATIVE_TOLERANCE * rhs.max():
            break

        active = np.append(active, best)
        coeffs = np.append(coeffs, 0)
        gram = np.pad(gram, (0, 1))
        weighted_column = weights * np.bincount(columns[best], minlength=len(target))
        gram[-1] = gram[:, -1] = weighted_column[columns[active]].sum(axis=1)
        while (unconstrained := np.linalg.solve(gram, rhs[active])).min() < 0:
            # Step towards the unconstrained solution until a coefficient hits zero, then drop it from the active set.
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = coeffs[infeasible] / (
                coeffs[infeasible] - unconstrained[infeasible]
            )
            keep_mask = np.arange(len(active)) != infeasible[step_sizes.argmin()]
            coeffs = np.maximum(
                coeffs + step_sizes.min() * (unconstrained - coeffs), 0
            )[keep_mask]
            active = active[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        coeffs = unconstrained

    solution = np.zeros(len(columns))
    solution[active] = coeffs
    return solution
