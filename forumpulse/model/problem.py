"""Solver inputs and convergence criteria."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# A solver has converged when the objective is within roughly this relative tolerance of its minimum.
TOLERANCE = 1e-8
MOST_STEPS = 1000


class NotConvergedError(RuntimeError):
    """Raised when a solver stops before reaching the optimum."""


@dataclass(frozen=True)
class TrainingProblem:
    """Solver input. ``examples`` has columns ``row_no``, ``text``, ``terms`` and ``label`` (an index into ``classes``).

    ``size`` is the number of examples, and ``occurrences`` is the total number of term occurrences across them.
    """

    examples: DataFrame
    classes: tuple[float, ...]
    size: int
    occurrences: int
    multinomial: bool

    @property
    def slots(self) -> range:
        """The index of each class."""
        return range(len(self.classes))

    @property
    def free_slots(self) -> range:
        """The indices of classes with trainable weights. A binary model fixes the first class's weights at zero."""
        return self.slots if self.multinomial else self.slots[1:]
