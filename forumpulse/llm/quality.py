"""Classify document quality with a factorisation machine trained on labelled examples."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from forumpulse.llm.arrays import Batches, RaggedArray, sliced
from forumpulse.llm.corpus import attach, store
from forumpulse.llm.factorisation import (
    FactorisationMachine,
    LabelledRows,
    SparseRows,
    TrainingOptions,
)
from forumpulse.llm.quality_features import NUM_FEATURES, document_features
from forumpulse.llm.sharing import CachedBroadcast

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses in addition to ``text``."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> Column:
        """Return each row's probability of being high quality. Empty texts and null metadata are scored normally."""
        broadcast_model = CachedBroadcast(docs.sparkSession, self.machine)

        @F.arrow_udf("double")
        def probability(text: pa.Array, metadata: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": text, "metadata": metadata})
            return pa.array(
                np.concatenate(
                    [
                        broadcast_model.value.probabilities(rows)
                        for _, rows in _featurize_batches([batch])
                    ]
                )
            )

        return probability(*_input_columns(docs, self.metadata))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    most_examples: int = MAX_EXAMPLES,
    training: TrainingOptions = TrainingOptions(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 for high quality, 0 for low), joined to ``docs`` on ``doc_id``.

    At most ``most_examples`` documents are sampled by a hash of their id. Features are computed in parallel and
    streamed through a single training task, and only the fitted parameters are collected to the driver. Null labels
    and ids are ignored, and multiple labels for an id are averaged. With no training examples, every score is 0.5.
    """
    targets = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = targets.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = store(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples)
    )
    if not (count := sampled_labels.count()):
        return QualityModel(
            FactorisationMachine.untrained(NUM_FEATURES, training.rank), tuple(metadata)
        )

    def featurize(batches: Batches) -> Batches:
        for batch, rows in _featurize_batches(batches):
            feature_columns = [
                rows.features.to_lists(),
                RaggedArray(rows.values, rows.features.offsets).to_lists(),
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["label"], *feature_columns],
                ["doc_id", "label", "features", "values"],
            )

    inputs = docs.select(
        F.col("doc_id").cast("bigint"), *_input_columns(docs, metadata)
    )
    examples = attach(inputs, sampled_labels, how="inner").dropDuplicates(["doc_id"])
    schema = "doc_id bigint, label double, features array<int>, values array<float>"
    train_set = (
        examples.mapInArrow(featurize, schema)
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("doc_id"))
    )
    ((parameters,),) = store(
        train_set.mapInArrow(partial(_fit, count, training), "parameters binary"),
        [sampled_labels],
    ).collect()
    return QualityModel(
        FactorisationMachine(
            np.frombuffer(parameters, np.float32).reshape(NUM_FEATURES, -1)
        ),
        tuple(metadata),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score every row, regardless of its id.

    Return ``doc_id``, ``score`` and ``predicted``, which is 1 if the score is at least ``min_score`` and 0 otherwise.
    """
    scored = docs.select("doc_id", model.score(docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns. No shuffle is required."""
    return docs.where(model.score(docs) >= min_score)


def _input_columns(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    """Return the text and an array with one hash per metadata column. Numeric values are binned by order of magnitude."""

    def hash_column(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        return F.xxhash64(
            F.lit(name), F.rint(F.asinh(name)) if is_numeric else F.col(name)
        )

    metadata_hashes = F.array(*map(hash_column, metadata)).cast("array<bigint>")
    return [
        F.expr("coalesce(CAST(text AS string), '') AS text"),
        metadata_hashes.alias("metadata"),
    ]


def _fit(examples: int, training: TrainingOptions, batches: Batches) -> Batches:
    def to_labelled_rows(batch: pa.RecordBatch) -> LabelledRows:
        rows = SparseRows(
            RaggedArray.of_lists(batch["features"]),
            RaggedArray.of_lists(batch["values"]).values,
        )
        return rows, batch["label"].to_numpy()

    model = FactorisationMachine.fit(
        map(to_labelled_rows, batches), examples, NUM_FEATURES, training
    )
    yield pa.record_batch({"parameters": [model.parameters.tobytes()]})


def _featurize_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, SparseRows]]:
    for batch in sliced(batches):
        yield batch, document_features(
            batch["text"], RaggedArray.of_lists(batch["metadata"])
        )
