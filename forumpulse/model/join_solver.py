"""Training for vocabularies of any size, with weights, gradients and optimizer history stored in one DataFrame.

This is vector-free L-BFGS (Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce", 2014). The search
direction is a linear combination of a few basis vectors. Its coefficients depend only on their dot products,
so only that small Gram matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.model.classifier import INTERCEPT_TERM, TextClassifier
from forumpulse.model.features import compute_tfidf, vocabulary
from forumpulse.model.problem import (
    MOST_STEPS,
    TOLERANCE,
    NotConvergedError,
    TrainingProblem,
)
from forumpulse.operators.joins import (
    find_hot_keys,
    build_frequent_row_filter,
    salted_join,
)
from forumpulse.scratch import cached, discard, materialize

# Number of (step, gradient difference) pairs kept in the optimizer history.
_LBFGS_HISTORY_SIZE = 6
# Armijo condition: a step must achieve this fraction of the decrease predicted by its slope, or it is halved.
_SUFFICIENT_DECREASE = 1e-4
_MAX_LINE_SEARCH_STEPS = 60


def solve(problem: TrainingProblem, c_values: Sequence[float]) -> list[TextClassifier]:
    vocab = vocabulary(problem.examples)
    # Model the intercept as the weight of an extra term that is present in every example.
    values = materialize(
        compute_tfidf(problem.examples, "row_no", "text", vocab)
        .selectExpr("row_no", "term", "weight AS value")
        .union(problem.examples.select("row_no", F.lit(INTERCEPT_TERM), F.lit(1.0)))
    )
    with cached(
        values.repartition("row_no").sortWithinPartitions("row_no")
    ) as values_by_example:
        features = _FeatureMatrix(values_by_example, problem)
        models = [
            _build_classifier(
                _minimise(_Objective(problem, features, c)), vocab, problem
            )
            for c in c_values
        ]
    discard(values, *features.tables)
    return models


class _FeatureMatrix:
    """A sparse example-by-term matrix, partitioned to minimize shuffling during multiplication.

    Its ``values`` stay partitioned by example, and the weights of common terms are broadcast. Only the
    few entries for rare terms need a shuffle join.
    """

    def __init__(self, values: DataFrame, problem: TrainingProblem):
        self._values = values
        self._slots = problem.slots
        term_stats = values.groupBy("term").agg(
            F.expr("sum(value * value) squares"), F.expr("-ln(count(*)) rarity")
        )
        # One row per trainable weight, at least as wide as the rows broadcast in each iteration.
        self.unknowns = materialize(
            term_stats.withColumn("slot", F.explode(F.lit(list(problem.free_slots))))
        )
        self._is_common = build_frequent_row_filter(self.unknowns, "rarity")
        self._rare = materialize(
            values.join(
                F.broadcast(self.unknowns.where(self._is_common)), "term", "left_anti"
            )
        )
        self._hot = find_hot_keys(self._rare, ["term"])
        self.tables = (self.unknowns, self._rare, self._hot)

    def margins(self, weights: DataFrame) -> DataFrame:
        """Compute each example's per-class margins, given the rows of ``unknowns`` with a ``weight`` column."""
        common_weights, rare_weights = (
            weights.where(condition).select("term", "slot", "weight")
            for condition in (self._is_common, ~self._is_common)
        )
        joined = self._values.join(F.broadcast(common_weights), "term").unionByName(
            salted_join(self._rare, rare_weights, ["term"], hot=self._hot)
        )
        margins_sql = ", ".join(
            f"sum(if(slot = {slot}, value * weight, 0))" for slot in self._slots
        )
        return joined.groupBy("row_no").agg(F.expr(f"array({margins_sql}) AS margins"))

    def pulls(self, outcomes: DataFrame) -> DataFrame:
        """Sum the feature-weighted ``residuals`` (the loss gradient) and the examples' ``loss`` per term and class."""
        return (
            self._values.join(outcomes, "row_no")
            .selectExpr(
                "term", "value", "loss", "posexplode(residuals) AS (slot, residual)"
            )
            .groupBy("term", "slot")
            .agg(F.expr("sum(value * residual) AS pull"), F.sum("loss").alias("loss"))
        )


class _EvaluatedPoint(NamedTuple):
    """A materialized point with its gradient and basis, its objective value, and the Gram matrix of the basis."""

    point: DataFrame
    value: float
    dots: np.ndarray


class _Objective:
    """The L2-regularized loss, evaluated on DataFrames with one row per ``term`` and class index (``slot``).

    Each weight is ``scale * x``. The optimizer works on ``x``, with ``scale`` acting as a diagonal preconditioner.
    """

    def __init__(self, problem: TrainingProblem, features: _FeatureMatrix, c: float):
        self._labels = problem.examples.select("row_no", "label")
        self._features = features
        self._c = c

    def origin(self) -> DataFrame:
        penalty_mask = (F.col("term") != INTERCEPT_TERM).cast("double")
        curvature = self._c * F.col("squares") / 4 + penalty_mask
        initial_cols = {
            "penalised": penalty_mask,
            "scale": F.pow(curvature, -0.5),
            "x": F.lit(0.0),
        }
        return self._features.unknowns.withColumns(initial_cols).drop("squares")

    def evaluate(
        self, point: DataFrame, basis_sql: str, basis_size: int
    ) -> _EvaluatedPoint:
        """Materialize the point, gradient and basis, then compute the objective and Gram matrix in one more job."""
        outcomes = (
            self._features.margins(point.withColumn("weight", F.expr("scale * x")))
            .join(self._labels, "row_no")
            .selectExpr("*", "array_max(margins) AS top")
            .selectExpr(
                "*",
                "top + ln(aggregate(margins, 0D, (sum, m) -> sum + exp(m - top))) AS log_total",
            )
            .selectExpr(
                "row_no",
                "log_total - margins[label] AS loss",
                "transform(margins, (m, slot) -> exp(m - log_total) - int(slot = label)) AS residuals",
            )
        )
        gradient = F.col("scale") * (
            self._c * F.col("pull") + F.expr("penalised * scale * x")
        )
        joined = point.drop("loss").join(
            self._features.pulls(outcomes), ["term", "slot"]
        )
        state = materialize(
            joined.withColumn("gradient", gradient)
            .withColumn("basis", F.expr(basis_sql))
            .drop("pull")
        )

        # Every example contains the intercept term, so the maximum per-term loss equals the total loss.
        objective_sql = (
            f"{self._c!r}D * max(loss) + sum(penalised * pow(scale * x, 2)) / 2"
        )
        pairs = list(combinations_with_replacement(range(basis_size), 2))
        value, *dots = state.selectExpr(
            objective_sql, *[f"sum(basis[{i}] * basis[{j}])" for i, j in pairs]
        ).first()
        gram = np.empty((basis_size, basis_size))
        for (i, j), dot in zip(pairs, dots, strict=True):
            gram[i, j] = gram[j, i] = dot
        return _EvaluatedPoint(state, value, gram)


def _minimise(objective: _Objective) -> DataFrame:
    """Minimize the objective using L-BFGS with a backtracking line search.

    Each row's ``basis`` holds its component of the gradient, then of the most recent steps and gradient differences.
    """
    basis_sql = f"concat(array(gradient, step, gradient - basis[0]), slice(basis, 2, {2 * _LBFGS_HISTORY_SIZE - 2}))"
    current = objective.evaluate(objective.origin(), "array(gradient)", 1)
    for iteration in range(1, MOST_STEPS + 1):
        direction = _descent_direction(current.dots)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            predicted_decrease = -direction @ current.dots[0]
            if not np.isfinite(predicted_decrease):
                raise NotConvergedError("the classifier's gradient is not a number")
            if predicted_decrease <= TOLERANCE * current.value:
                return current.point
            step_sql = " + ".join(
                f"{coef!r}D * basis[{i}]" for i, coef in enumerate(direction.tolist())
            )
            trial_point = current.point.withColumn("step", F.expr(step_sql)).withColumn(
                "x", F.expr("x + step")
            )
            trial = objective.evaluate(
                trial_point, basis_sql, 1 + 2 * min(iteration, _LBFGS_HISTORY_SIZE)
            )
            if current.value - trial.value >= _SUFFICIENT_DECREASE * predicted_decrease:
                break
            discard(trial.point)
            direction /= 2
        else:
            raise NotConvergedError(
                "no step along the search direction improves the classifier"
            )
        discard(current.point)
        current = trial
    raise NotConvergedError(f"the classifier did not converge in {MOST_STEPS} steps")


def _descent_direction(gram: np.ndarray) -> np.ndarray:
    """Run the L-BFGS two-loop recursion on basis coefficients instead of full vectors."""
    direction = -np.eye(len(gram))[0]
    pairs_newest_first = [(step, step + 1) for step in range(1, len(gram), 2)]
    alphas = {}
    for step, grad_diff in pairs_newest_first:
        alphas[step] = direction @ gram[step] / gram[step, grad_diff]
        direction[grad_diff] -= alphas[step]
    if pairs_newest_first:
        direction *= gram[1, 2] / gram[2, 2]
    for step, grad_diff in reversed(pairs_newest_first):
        direction[step] += (
            alphas[step] - direction @ gram[grad_diff] / gram[step, grad_diff]
        )
    return direction


def _build_classifier(
    point: DataFrame, vocab: DataFrame, problem: TrainingProblem
) -> TextClassifier:
    weights_sql = ", ".join(
        f"sum(if(slot = {slot}, scale * x, 0))" for slot in problem.slots
    )
    weights = point.groupBy("term").agg(F.expr(f"array({weights_sql}) AS weights"))
    intercepts = weights.where(F.col("term") == INTERCEPT_TERM).first().weights
    terms = materialize(vocab.join(weights, "term").select("term", "idf", "weights"))
    discard(point)
    return TextClassifier(terms, problem.classes, tuple(intercepts), problem.size)
