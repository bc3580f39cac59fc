"""A fitted logistic regression over TF-IDF features: scoring, saving and loading."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.files import StoragePath
from forumpulse.functions.text import model_terms
from forumpulse.operators.bags import term_counts
from forumpulse.operators.joins import TermLookup

IMPORTANT = 1.0
INTERCEPT_TERM = "(intercept)"
TERMS_SCHEMA = "term string, idf double, weights array<double>"

# Doubles quantized at this scale sum without rounding error, so scores do not depend on summation order
# and identical texts get identical scores.
_QUANTIZATION_SCALE = 1 << 26


def _quantize_sql(expr: str) -> str:
    return f"rint({expr} * {_QUANTIZATION_SCALE}) / {_QUANTIZATION_SCALE}"


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model. ``terms`` holds each term's IDF and per-class weights, as a DataFrame joined to the texts.

    ``examples`` is the number of training examples.
    """

    terms: DataFrame
    classes: tuple[float, ...]
    intercepts: tuple[float, ...]
    examples: int

    @cached_property
    def _contributions(self) -> TermLookup:
        weight_exprs = [
            f"{_quantize_sql(f'idf * weights[{i}]')} AS weighted_{i}"
            for i in range(len(self.classes))
        ]
        return TermLookup(
            self.terms.selectExpr(
                "term", "idf", f"{_quantize_sql('idf * idf')} AS squared", *weight_exprs
            )
        )

    def score(
        self,
        documents: DataFrame,
        key_col: str,
        text_col: str,
        keep_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return each document's ``known_terms``, class ``probabilities`` and most likely class as ``prediction``.

        ``keep_cols`` are copied to every term row, so they should be small. See :meth:`with_scores`.
        """
        counts = self._contributions.join(
            term_counts(documents, model_terms(text_col), [key_col, *keep_cols]), "left"
        )
        norm_sql = "sqrt(sum(occurrences * occurrences * squared))"
        margins_sql = ", ".join(
            f"{intercept!r}D + nvl(sum(occurrences * weighted_{i}) / {norm_sql}, 0)"
            for i, intercept in enumerate(self.intercepts)
        )
        classes_sql = ", ".join(f"{label!r}F" for label in self.classes)
        return (
            counts.groupBy(key_col, *keep_cols)
            .agg(
                F.expr("CAST(count(squared) AS int) AS known_terms"),
                F.expr(f"array({margins_sql}) AS margins"),
            )
            .selectExpr(
                "*",
                "transform(margins, margin -> exp(margin - array_max(margins))) AS odds",
            )
            .selectExpr(
                "*",
                "transform(odds, x -> x / aggregate(odds, 0D, (sum, y) -> sum + y)) AS probabilities",
            )
            .selectExpr(
                "* EXCEPT (margins, odds)",
                f"element_at(array({classes_sql}), int(array_position(probabilities, array_max(probabilities))))"
                " AS prediction",
            )
        )

    def with_scores(
        self,
        documents: DataFrame,
        key_col: str,
        text_col: str,
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Return the documents with the output columns of :meth:`score` added.

        The join avoids shuffling the documents if they are already partitioned by ``key_col`` and ``extra_keys``.
        These join keys must not be null.
        """
        return documents.join(
            self.score(documents, key_col, text_col, extra_keys), [key_col, *extra_keys]
        )

    def probability(self, label: float = IMPORTANT) -> Column:
        """Return the probability of ``label`` for scored rows, or 0 if the class was not seen in training."""
        return (
            F.col("probabilities")[self.classes.index(label)]
            if label in self.classes
            else F.lit(0.0)
        )

    def weights_of(self, label: float = IMPORTANT) -> DataFrame:
        """Return one class's ``weight`` for each ``term``, including the intercept.

        The result is empty if the class was not seen in training or was the only class.
        """
        class_index = self.classes.index(label) if label in self.classes else 0
        intercept = self.terms.sparkSession.range(1, numPartitions=1).select(
            F.lit(INTERCEPT_TERM), F.lit(None), F.lit(self.intercepts[class_index])
        )
        weights = self.terms.selectExpr(
            "term", "idf", f"weights[{class_index}] AS weight"
        ).union(intercept)
        return weights.where(F.lit(label in self.classes and len(self.classes) > 1))

    def save(self, path: str) -> TextClassifier:
        """Atomically save the model to a new directory and return the reloaded model."""

        def write_model(staging_dir: StoragePath) -> None:
            self.terms.write.parquet((staging_dir / "terms").path)
            metadata = {
                "classes": self.classes,
                "intercepts": self.intercepts,
                "examples": self.examples,
            }
            (staging_dir / "model.json").write_text(json.dumps(metadata))

        spark = self.terms.sparkSession
        if not StoragePath(spark, path).publish(write_model):
            raise FileExistsError(
                f"{path} exists; save each model version to a new folder"
            )
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        model_dir = StoragePath(spark, path)
        metadata = json.loads((model_dir / "model.json").read_text())
        terms = spark.read.schema(TERMS_SCHEMA).parquet((model_dir / "terms").path)
        return cls(
            terms,
            tuple(metadata["classes"]),
            tuple(metadata["intercepts"]),
            metadata["examples"],
        )
