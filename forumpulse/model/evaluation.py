"""Holdout evaluation and cross-validation for the importance classifier."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.concurrency import parallel_map
from forumpulse.model.classifier import IMPORTANT, TextClassifier
from forumpulse.model.training import fit, fit_models
from forumpulse.operators.ranking import top_per_group
from forumpulse.operators.scans import with_preceding_sum
from forumpulse.scratch import materialize


def _in_fold(fold: int, folds: int) -> Column:
    return F.pmod("row_no", F.lit(folds)) == fold


def _predict_outcomes(model: TextClassifier, examples: DataFrame) -> DataFrame:
    return model.score(examples, "row_no", "text", ["score"]).select(
        (F.col("score") == IMPORTANT).alias("actual"),
        (F.col("prediction") == IMPORTANT).alias("predicted"),
        model.probability().alias("probability"),
    )


def _mean_log_loss() -> Column:
    """Return the mean log loss, or null if any example's true class has a predicted probability of zero."""
    loss = F.expr("-ln(if(actual, probability, 1 - probability))")
    return F.when(F.count(loss) == F.count("*"), F.avg(loss))


def area_under_roc(outcomes: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC: the probability that a positive outranks a negative (ties count half)."""
    class_counts = outcomes.groupBy("probability").agg(
        F.expr("count_if(actual) AS positives"),
        F.expr("count_if(NOT actual) AS negatives"),
    )
    ranked = with_preceding_sum(
        class_counts, "below", F.col("negatives"), [], ["probability"]
    )
    return ranked.selectExpr(
        "try_divide(sum(positives * (below + negatives / 2)), double(sum(positives)) * sum(negatives)) AS auc"
    )


def evaluate_holdout(examples: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Evaluate on examples whose ``row_no`` is a multiple of ``holdout_every``, after training on the rest."""
    is_held_out = _in_fold(0, holdout_every)
    train_examples = examples.where(~is_held_out)
    outcomes = materialize(
        _predict_outcomes(fit(train_examples), examples.where(is_held_out))
    )
    metrics = outcomes.agg(
        F.count("*").alias("test_rows"),
        F.expr("count_if(actual) AS test_positives"),
        F.expr("count_if(actual AND predicted) AS true_positives"),
        F.expr("count_if(NOT actual AND predicted) AS false_positives"),
        F.expr("count_if(actual AND NOT predicted) AS false_negatives"),
        F.expr("count_if(NOT actual AND NOT predicted) AS true_negatives"),
        F.expr("avg(int(actual = predicted)) AS accuracy"),
        _mean_log_loss().alias("log_loss"),
    )
    train_rows = train_examples.agg(F.count("*")).scalar()
    return metrics.select(
        train_rows.alias("train_rows"),
        "*",
        area_under_roc(outcomes).scalar().alias("auc"),
    )


def cross_validate_regularization(
    examples: DataFrame, exponents: Sequence[int] = (-1, 0, 1), folds: int = 3
) -> DataFrame:
    """Return the cross-validated ``log_loss`` for each ``c = 10 ** c_exponent``, flagging the ``best`` one.

    The vocabulary and IDF are fitted separately for each fold to avoid leakage from the held-out examples.
    """

    def evaluate_fold(fold: int) -> DataFrame:
        is_held_out = _in_fold(fold, folds)
        models = fit_models(
            examples.where(~is_held_out), [10.0**exponent for exponent in exponents]
        )
        outcomes = [
            _predict_outcomes(model, examples.where(is_held_out)).withColumn(
                "c_exponent", F.lit(exponent)
            )
            for exponent, model in zip(exponents, models, strict=True)
        ]
        return reduce(DataFrame.union, outcomes)

    outcomes = reduce(
        DataFrame.union,
        parallel_map(examples.sparkSession, evaluate_fold, range(folds)),
    )
    losses = outcomes.groupBy("c_exponent").agg(
        F.count("*").alias("test_rows"), _mean_log_loss().alias("log_loss")
    )
    one_row = examples.sparkSession.range(1, numPartitions=1)
    param_grid = one_row.select(F.explode(F.lit(list(exponents))).alias("c_exponent"))
    losses = param_grid.join(losses, "c_exponent", "left").fillna({"test_rows": 0})
    ranked = top_per_group(
        losses, [], [F.asc_nulls_last("log_loss"), "c_exponent"], len(exponents)
    )
    return ranked.selectExpr("c_exponent", "test_rows", "log_loss", "rank = 1 AS best")
