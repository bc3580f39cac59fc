"""Text classifier training.

The model minimises ``c`` times the summed log loss plus half the sum of squared weights, on L2-normalised
TF-IDF features, with unpenalised intercepts. The vocabulary is not pruned. Training examples have ``row_no``,
``text`` and ``score`` columns, and each distinct score is a class.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.files import StoragePath
from forumpulse.functions.text import model_terms
from forumpulse.model import join_solver, mllib_solver
from forumpulse.model.classifier import TextClassifier
from forumpulse.model.features import vocabulary
from forumpulse.model.problem import NotConvergedError, TrainingProblem
from forumpulse.operators.joins import fits_broadcast
from forumpulse.scratch import cached
from forumpulse.session import MAX_CLASSES

log = logging.getLogger(__name__)


def fit(
    examples: DataFrame, c: float = 1.0, multinomial: bool = False
) -> TextClassifier:
    """Fit a model with one weight vector per class, or a single vector for two classes unless ``multinomial``."""
    return fit_models(examples, [c], multinomial)[0]


def fit_models(
    examples: DataFrame, c_values: Sequence[float], multinomial: bool = False
) -> list[TextClassifier]:
    """Fit one model per value in ``c_values``, computing the features only once.

    Uses MLlib if the model is small enough to broadcast. Otherwise the weights stay in a DataFrame and
    each optimizer step runs as a join.
    """
    if min(c_values) <= 0:
        raise ValueError(f"c must be positive, got {min(c_values)}")
    tokenized = examples.repartition("row_no").select(
        "row_no", "text", "score", model_terms("text").alias("terms")
    )
    with cached(tokenized):
        problem = _build_training_problem(tokenized, multinomial)
        if len(problem.classes) < 2:
            return [_constant_model(problem)] * len(c_values)
        # MLlib cannot fit an empty vocabulary.
        if problem.occurrences and _can_broadcast_model(problem):
            try:
                return mllib_solver.solve(problem, c_values)
            except NotConvergedError as error:
                log.warning("%s; fitting with joins instead", error)
        return join_solver.solve(problem, c_values)


def load_or_fit_model(
    spark: SparkSession, model_path: str, examples: Callable[[], DataFrame]
) -> TextClassifier:
    """Load the model at ``model_path``, or fit and save one if the path does not exist."""
    if StoragePath(spark, model_path).exists():
        return TextClassifier.load(spark, model_path)
    return fit(examples()).save(model_path)


def _build_training_problem(tokenized: DataFrame, multinomial: bool) -> TrainingProblem:
    score_counts = tokenized.groupBy("score").agg(
        F.count("*").alias("texts"), F.sum(F.size("terms")).alias("terms")
    )
    max_classes = MAX_CLASSES.of(tokenized.sparkSession)
    class_stats = score_counts.limit(max_classes + 1).collect()
    if len(class_stats) > max_classes:
        raise ValueError(
            f"the scores take more than {max_classes} values; group them into bands or raise {MAX_CLASSES.key}"
        )
    classes = sorted(float(row.score) for row in class_stats)
    label = (
        F.array_position(
            F.lit(classes).cast("array<double>"), F.col("score").cast("double")
        )
        - 1
    )
    return TrainingProblem(
        tokenized.withColumn("label", label),
        tuple(classes),
        size=sum(row.texts for row in class_stats),
        occurrences=sum(row.terms for row in class_stats),
        multinomial=multinomial or len(classes) > 2,
    )


def _can_broadcast_model(problem: TrainingProblem) -> bool:
    terms = problem.examples.select(F.explode("terms").alias("term")).distinct()
    numeric_columns = ["idf", *(f"weight_{slot}" for slot in problem.slots)]
    return fits_broadcast(terms.withColumns(dict.fromkeys(numeric_columns, F.lit(0.0))))


def _constant_model(problem: TrainingProblem) -> TextClassifier:
    """Build a model that always predicts the only class in the training data, or 0 if there is none."""
    terms = vocabulary(problem.examples).selectExpr(
        "term", "idf", "array(0D) AS weights"
    )
    return TextClassifier(terms, problem.classes or (0.0,), (0.0,), problem.size)
