"""Training with MLlib, for vocabularies known to fit in memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.concurrency import parallel_map
from forumpulse.model.classifier import TERMS_SCHEMA, TextClassifier
from forumpulse.model.problem import (
    MOST_STEPS,
    TOLERANCE,
    NotConvergedError,
    TrainingProblem,
)
from forumpulse.scratch import cached

_EVERY_TERM = (1 << 31) - 1
# Each task returns a full gradient per iteration. To amortize that, it should process this many occurrences per weight.
_TASK_OCCURRENCES_PER_WEIGHT = 8
# Pre-aggregate vectors into this many groups so that no single task has to merge the output of every task.
_MERGE_GROUPS = 256
_NEGLIGIBLE = 1e-100
_BALLAST_VALUE = 1e10
# Amount the preconditioning row adds to each feature's sum of squares at c = 1. Values from 4 to 64 perform similarly.
_BALLAST_SPREAD = 16.0


def solve(problem: TrainingProblem, c_values: Sequence[float]) -> list[TextClassifier]:
    """Fit one model per value of ``c``. Raises :class:`NotConvergedError` if MLlib fails to converge."""
    spark = problem.examples.sparkSession
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="counts", vocabSize=_EVERY_TERM
    ).fit(problem.examples)
    terms = pa.array(vectorizer.vocabulary, pa.string())
    # Add 1 to MLlib's IDF so that terms present in every document keep a nonzero weight.
    idf = (
        IDF(inputCol="counts").fit(vectorizer.transform(problem.examples)).idf.toArray()
        + 1
    )
    featurizer = PipelineModel(
        [
            vectorizer,
            ElementwiseProduct(
                scalingVec=Vectors.dense(idf), inputCol="counts", outputCol="products"
            ),
            Normalizer(inputCol="products", outputCol="features"),
        ]
    )

    with cached(
        featurizer.transform(problem.examples).select("features", "label")
    ) as vectors:
        rows = vectors.coalesce(_num_gradient_tasks(problem, len(terms)))
        observed = _feature_sums_by_class(
            rows, [F.col("label") == slot for slot in problem.slots]
        )

        def fit(c: float) -> TextClassifier:
            weights, intercepts = _regress(problem, rows, observed, c)
            term_weights = pa.ListArray.from_arrays(
                np.arange(len(terms) + 1) * weights.shape[1], weights.ravel()
            )
            table = spark.createDataFrame(
                pa.table({"term": terms, "idf": idf, "weights": term_weights}),
                TERMS_SCHEMA,
            )
            return TextClassifier(
                table, problem.classes, tuple(intercepts.tolist()), problem.size
            )

        return parallel_map(spark, fit, c_values)


def _num_gradient_tasks(problem: TrainingProblem, num_terms: int) -> int:
    """Return the task count, capped at one per core: extra tasks add gradients to each iteration with no speedup."""
    num_tasks = math.ceil(
        problem.occurrences
        / (num_terms * len(problem.free_slots))
        / _TASK_OCCURRENCES_PER_WEIGHT
    )
    return min(num_tasks, problem.examples.sparkSession.sparkContext.defaultParallelism)


def _feature_sums_by_class(
    rows: DataFrame, memberships: Sequence[Column]
) -> np.ndarray:
    """Return a term-by-class matrix of feature sums, weighting each row by its class membership."""
    # Add an epsilon because MLlib cannot sum a group whose weights are all zero.
    aggs = [
        Summarizer.sum(F.col("features"), weight.cast("double") + _NEGLIGIBLE)
        for weight in memberships
    ]
    partial = rows.groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("group")).agg(
        F.array(*aggs).alias("sums")
    )
    sums = partial.agg(*[Summarizer.sum(F.col("sums")[i]) for i in range(len(aggs))])
    return np.column_stack([total.toArray() for total in sums.first()])


def _regress(
    problem: TrainingProblem, rows: DataFrame, observed: np.ndarray, c: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression and return its term-by-class weights and per-class intercepts."""
    model = LogisticRegression(
        regParam=1 / (c * problem.size),
        standardization=False,
        weightCol="weight",
        family="multinomial" if problem.multinomial else "binomial",
        maxIter=MOST_STEPS,
        # MLlib's tolerance applies to the gradient; the error in the objective is roughly its square.
        tol=math.sqrt(TOLERANCE) / 2,
    ).fit(
        rows.withColumn("weight", F.lit(1.0)).union(
            _build_preconditioning_row(rows.sparkSession, observed, c)
        )
    )
    weights = np.zeros_like(observed)
    intercepts = np.zeros(len(problem.classes))
    weights[:, problem.free_slots] = model.coefficientMatrix.toArray().T
    intercepts[problem.free_slots] = model.interceptVector.toArray()

    # MLlib returns its current solution when the line search fails, so check the gradient to verify convergence.
    probabilities = vector_to_array(F.col("probability"))
    expected = _feature_sums_by_class(
        model.transform(rows), [probabilities[slot] for slot in problem.free_slots]
    )
    gradient = (
        c * (expected - observed[:, problem.free_slots])
        + weights[:, problem.free_slots]
    )
    curvature = 1 + c * observed.sum(axis=1, keepdims=True)
    if not np.sum(gradient**2 / curvature) / 2 <= TOLERANCE * c * problem.size * len(
        problem.classes
    ):
        raise NotConvergedError(f"MLlib stopped short of the optimum for c = {c}")
    return weights, intercepts


def _build_preconditioning_row(
    spark: SparkSession, observed: np.ndarray, c: float
) -> DataFrame:
    """Build a synthetic row that lets MLlib reach the same optimum in about 15 iterations instead of 1000.

    MLlib always divides each feature by its standard deviation. For a rare term that is almost zero, which
    inflates the term's penalty and makes the problem very ill-conditioned. This row has a very large value for
    every term and a near-zero sample weight, so it adds the same weight * value^2 to every variance.

    Each value's sign indicates whether the term is associated with the row's class. Any reasonable model then
    predicts that class with certainty, so the row adds nothing to the loss.
    """
    class_totals = observed.sum(axis=0)
    label = int(class_totals.argmax())
    favors_label = (
        observed[:, label] / observed.sum(axis=1)
        > class_totals[label] / class_totals.sum()
    )
    values = pa.table(
        {"values": [np.where(favors_label, _BALLAST_VALUE, -_BALLAST_VALUE)]}
    )
    return spark.createDataFrame(values).select(
        array_to_vector(F.col("values")).alias("features"),
        F.lit(label).alias("label"),
        F.lit(_BALLAST_SPREAD / c / _BALLAST_VALUE**2).alias("weight"),
    )
