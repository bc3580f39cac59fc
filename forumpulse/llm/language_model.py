"""Score documents by their probability under a language model trained on the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.arrays import (
    Batches,
    RaggedArray,
    replace_column,
    sliced,
    run_start_mask,
)
from forumpulse.llm.corpus import select_id_and_text, store
from forumpulse.llm.maxent import UPDATE_DTYPE, MaxEnt, mean_update, context_windows
from forumpulse.llm.sharing import CachedBroadcast
from forumpulse.llm.vocabulary import (
    Shard,
    Vocabulary,
    count_tokens,
    filter_rare_counts,
    build_vocabulary,
)
from forumpulse.scratch import discard

_SUMS = "known bigint, log_counts double, log_probability double"
_TEXT_SUMS = f"doc_id bigint, n_tokens bigint, {_SUMS}, rare array<array<bigint>>"
# Updates are shuffled in slices of this many weight rows, each keyed by the index of its first row.
_SLICE_ROWS = 4096
_UPDATES = "first_row int, update binary"
_LESSONS = pa.schema(
    {"first_row": pa.int32(), "update": pa.binary(), "window": pa.list_(pa.int64())}
)
_LEARNERS_PER_MEAN = 128
# Even a small input updates nearly every weight row, so a training task should process this many tokens per row.
_LEARNER_TOKENS_PER_ROW = 8


@dataclass(frozen=True)
class ModelOptions:
    """Model size and training options.

    The weight matrix has ``2 ** hash_bits`` rows of 128 bytes and is averaged across tasks ``merges`` times.

    The ``most_common`` words are broadcast to the executors. All other tokens are shuffled to the task that holds
    their vocabulary shard, where training and scoring use the same features.
    """

    hash_bits: int = 17
    merges: int = 2
    most_common: int = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the materialized ``counts`` of all words, plus the fixed-size vocabulary and weights."""

    counts: DataFrame
    vocabulary: Vocabulary
    maxent: MaxEnt


def train_language_model(
    docs: DataFrame, options: ModelOptions = ModelOptions()
) -> LanguageModel:
    """Count the words in all rows, then train on their tokens for one epoch.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The rows are divided among
    ``merges`` rounds. In each round, every task trains on its partition starting from the broadcast weights, and the
    updates are averaged by tree aggregation (iterative parameter mixing; McDonald, Hall and Mann, 2010). The weights
    therefore depend slightly on the partitioning; the counts do not. Small partitions are coalesced so that the total
    size of the updates scales with the amount of text rather than the number of partitions.
    """
    texts = select_id_and_text(docs)
    counts = count_tokens(texts)
    vocabulary = build_vocabulary(counts, options.most_common)
    maxent = MaxEnt.untrained(
        vocabulary.leaf_masses(), options.hash_bits, vocabulary.leaf_symbols()
    )
    vocabulary_broadcast = CachedBroadcast(docs.sparkSession, vocabulary)
    tasks_by_size = (
        vocabulary.tokens
        // max(options.merges, 1)
        // (len(maxent.weights) * _LEARNER_TOKENS_PER_ROW)
    )
    num_tasks = max(docs.sparkSession.sparkContext.defaultParallelism, tasks_by_size)
    for round_index in range(options.merges):
        model_broadcast = CachedBroadcast(docs.sparkSession, maxent)
        round_texts = texts.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(options.merges)) == round_index
        )
        coalesced = round_texts.select("text").coalesce(num_tasks)
        outputs = store(
            coalesced.mapInArrow(
                partial(_train_top_level, model_broadcast, vocabulary_broadcast),
                f"{_UPDATES}, window array<bigint>",
            )
        )
        rare = _partition_by_shard(
            outputs.select("window").dropna(), counts, vocabulary
        ).coalesce(num_tasks)
        updates = (
            outputs.drop("window")
            .dropna()
            .union(rare.mapInArrow(partial(_train_rare, model_broadcast), _UPDATES))
        )
        for merge_group in (
            F.expr(f"spark_partition_id() div {_LEARNERS_PER_MEAN}"),
            F.lit(0),
        ):
            shuffled = updates.withColumn("team", merge_group).repartition(
                "first_row", "team"
            )
            updates = shuffled.sortWithinPartitions("first_row").mapInArrow(
                _average_updates, _UPDATES
            )
        averaged = store(updates, replacing=[outputs])
        maxent = maxent.after(
            RaggedArray.of_bytes(
                averaged.toArrow()["update"].combine_chunks(), UPDATE_DTYPE
            ).values
        )
        discard(averaged)
        model_broadcast.release()
    vocabulary_broadcast.release()
    return LanguageModel(counts, vocabulary, maxent)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each text's log10 probability under the model (``score``) and a unigram baseline (``base_score``).

    Every row is scored, regardless of its id. The baseline probability of a token is
    ``(count + 1) / (train_tokens + distinct + 1)``. The output also includes ``doc_id``, ``n_tokens``, ``n_known``
    (tokens seen in training) and ``train_tokens``. An empty text consists of just the end token.
    """
    vocabulary = model.vocabulary
    model_broadcast = CachedBroadcast(docs.sparkSession, (vocabulary, model.maxent))
    sums = select_id_and_text(docs).mapInArrow(
        partial(_score_top_level, model_broadcast), _TEXT_SUMS
    )
    sums = store(sums.withColumn("row", F.monotonically_increasing_id()))
    rare = _partition_by_shard(
        sums.select("row", F.explode("rare").alias("window")), model.counts, vocabulary
    )
    rare = rare.mapInArrow(
        partial(_score_rare, model_broadcast), f"row bigint, {_SUMS}"
    ).groupBy("row")
    rare = store(
        rare.sum("known", "log_counts", "log_probability").toDF(
            "row", "rare_known", "rare_logs", "in_shards"
        )
    )
    model_broadcast.release()

    log_counts = "log_counts + coalesce(rare_logs, 0)"
    return (
        sums.drop("rare")
        .join(rare, "row", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "known + coalesce(rare_known, 0) AS n_known",
            f"{vocabulary.tokens}L AS train_tokens",
            f"{log_counts} - n_tokens * log10({vocabulary.tokens + vocabulary.distinct + 1}L) AS base_score",
            "log_probability + coalesce(in_shards, 0) AS score",
        )
    )


def _partition_by_shard(
    tokens: DataFrame, counts: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Co-locate each rare token's ``window`` with the words of its vocabulary shard.

    ``part`` is 2n for the words of shard n and 2n + 1 for its tokens.
    """
    words = filter_rare_counts(counts, vocabulary.counts).selectExpr(
        "array(key) AS window", "count"
    )
    part = F.expr(
        f"2 * pmod(element_at(window, -1), {vocabulary.shards}) + int(count IS NULL)"
    )
    rows = words.unionByName(tokens, allowMissingColumns=True).withColumn("part", part)
    # Sorting by hash gives a shard's tokens a pseudo-random order that is independent of their arrival order.
    return rows.repartition(F.expr("part div 2")).sortWithinPartitions(
        F.expr("shiftleft(part, 32) + hash(window)")
    )


def _iter_shard_batches(
    batches: Batches,
) -> Iterator[tuple[Shard, pa.RecordBatch, RaggedArray, np.ndarray]]:
    """Yield the shard, rows, windows and target leaves for each token batch from :func:`_partition_by_shard`."""

    def split_by_part() -> Iterator[tuple[int, int, pa.RecordBatch]]:
        for batch in batches:
            part = batch["part"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(part)), len(part)]
            ):
                yield *divmod(part[start], 2), batch[start:end]

    for shard_id, group in groupby(split_by_part(), lambda part: part[0]):
        shard = None
        word_counts = [np.zeros((2, 0), np.int64)]
        for _, has_tokens, rows in group:
            keys = RaggedArray.of_lists(rows["window"])
            if has_tokens:
                shard = shard or Shard.of(shard_id, *np.hstack(word_counts))
                leaves = np.full(len(keys.values), -1)
                target_indices = keys.offsets[1:] - 1
                leaves[target_indices] = shard.leaves(keys.values[target_indices])
                yield shard, rows, keys, leaves
            else:
                word_counts.append(np.stack([keys.values, rows["count"].to_numpy()]))


def _rare_windows(keys: RaggedArray, is_rare: np.ndarray) -> pa.ListArray:
    """Return the :func:`context_windows` of the rare tokens in each text."""
    tokens = np.flatnonzero(is_rare)
    windows = context_windows(keys, tokens)
    window_lists = RaggedArray(
        windows.ravel(), np.arange(len(windows) + 1) * windows.shape[1]
    ).to_lists()
    return pa.ListArray.from_arrays(
        pa.array(tokens.searchsorted(keys.offsets), pa.int32()), window_lists
    )


def _train_top_level(
    start: CachedBroadcast[MaxEnt], words: CachedBroadcast[Vocabulary], batches: Batches
) -> Batches:
    """Train the top-level tree. Yield the windows of tokens whose paths continue into a shard, then the updates."""
    model = None
    for batch in sliced(batches):
        model = model or start.value.copy()
        keys, leaves = words.value.encode(batch["text"])
        model.learn(keys, leaves)
        yield _to_training_output(
            pa.record_batch(
                {
                    "window": _rare_windows(
                        keys, leaves >= len(words.value.common)
                    ).values
                }
            )
        )
    yield from map(_to_training_output, _emit_weight_updates(start, model))


def _train_rare(start: CachedBroadcast[MaxEnt], batches: Batches) -> Batches:
    model = None
    for shard, _, keys, leaves in _iter_shard_batches(batches):
        model = model or start.value.copy()
        model.over(shard.tree).learn(keys, leaves)
    yield from _emit_weight_updates(start, model)


def _to_training_output(rows: pa.RecordBatch) -> pa.RecordBatch:
    null_columns = {field.name: pa.nulls(len(rows), field.type) for field in _LESSONS}
    return pa.record_batch(null_columns | dict(zip(rows.schema.names, rows.columns)))


def _emit_weight_updates(
    start: CachedBroadcast[MaxEnt], model: MaxEnt | None
) -> Batches:
    for first_row in range(0, len(model.weights) if model else 0, _SLICE_ROWS):
        rows = range(first_row, min(first_row + _SLICE_ROWS, len(model.weights)))
        yield _serialize_update(first_row, model.change_since(start.value, rows))


def _average_updates(batches: Batches) -> Batches:
    keyed_updates = (
        row
        for batch in batches
        for row in zip(batch["first_row"].to_pylist(), batch["update"])
    )
    for first_row, group in groupby(keyed_updates, lambda row: row[0]):
        updates = (np.frombuffer(update.as_py(), UPDATE_DTYPE) for _, update in group)
        yield _serialize_update(
            first_row, mean_update(updates, range(first_row, first_row + _SLICE_ROWS))
        )


def _serialize_update(first_row: int, update: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"first_row": pa.array([first_row], pa.int32()), "update": [update.tobytes()]}
    )


def _score_top_level(
    shared: CachedBroadcast[tuple[Vocabulary, MaxEnt]], batches: Batches
) -> Batches:
    """Score each token's path through the top-level tree: to its word if common, otherwise to its shard."""
    vocabulary, maxent = shared.value
    log_counts = np.append(np.log10(vocabulary.counts + 1), np.zeros(vocabulary.shards))
    for batch in sliced(batches):
        keys, leaves = vocabulary.encode(batch["text"])
        is_rare = leaves >= len(vocabulary.common)
        yield replace_column(
            batch,
            "text",
            n_tokens=keys.sizes,
            known=keys.sizes - keys.where(is_rare).sizes,
            log_counts=keys.reduce(log_counts[leaves]),
            log_probability=keys.reduce(maxent.log10_probabilities(keys, leaves)),
            rare=_rare_windows(keys, is_rare),
        )


def _score_rare(
    shared: CachedBroadcast[tuple[Vocabulary, MaxEnt]], batches: Batches
) -> Batches:
    """Score the rest of each rare token's path, from the root of its shard to its word."""
    for shard, rows, keys, leaves in _iter_shard_batches(batches):
        counts = shard.counts[leaves[leaves >= 0]]
        log_probs = (
            shared.value[1]
            .over(shard.tree)
            .log10_probabilities(keys, leaves)[leaves >= 0]
        )
        columns = [rows["row"], np.sign(counts), np.log10(counts + 1), log_probs]
        yield pa.record_batch(
            columns, ["row", "known", "log_counts", "log_probability"]
        )
