"""Deduplicate runs of consecutive lines across the corpus by winnowing over line hashes.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003). Every window
of lines that meets the length threshold selects its minimum line hash as a fingerprint. Identical windows select the
same line, so every duplicate is guaranteed to share a fingerprint with its first occurrence. Positions that share a
fingerprint are expanded in both directions to each window that selected them. Matching windows are grouped rather
than compared pairwise, which keeps the cost linear even when a third of the documents share a run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.corpus import attach, select_id_and_text, store
from forumpulse.operators.joins import lookup

_WHITE_SPACE = r"' \t\r\u000B\u000C'"
# Line numbers are specific to one text, and several texts may share an id, so the key includes the text hash.
_TEXT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class RunThreshold:
    """Minimum length of a run to deduplicate: either ``lines`` lines or ``words`` words.

    Shorter repeats, such as greetings, are normal and are kept.
    """

    lines: int = 3
    words: int = 50

    def __post_init__(self):
        if min(self.lines, self.words) < 1:
            raise ValueError(f"lines and words must be at least 1, got {self}")


def find_repeated_lines(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` (``xxhash64``) and sorted, 0-based ``lines`` for each text with lines to remove.

    A line is listed if and only if it belongs to a run that also starts earlier, either in a document with a smaller
    id or earlier in the same document. Runs are detected on the original input. Lines are trimmed before comparison;
    blank lines neither interrupt a run nor belong to it. Rows with a null id are ignored. Different texts with the
    same id are treated as separate documents, ordered by hash.
    """
    fingerprints = store(
        _select_fingerprints(
            _explode_lines_with_context(docs, threshold.lines - 1), threshold
        )
    )
    shared_fingerprints = store(
        fingerprints.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    candidates = lookup(
        fingerprints, shared_fingerprints, ["fingerprint"], "left_semi"
    ).selectExpr(*_TEXT_KEY, "inline(windows)")

    position = F.struct(*_TEXT_KEY, "lines")
    runs = candidates.groupBy("run").agg(
        F.min(position).alias("source"), F.count("*").alias("places")
    )
    first_occurrences = store(runs.where("places > 1").drop("places"))
    duplicates = lookup(candidates, first_occurrences, ["run"]).where(
        position > F.col("source")
    )
    lines = duplicates.selectExpr(*_TEXT_KEY, "explode(lines) AS line").groupBy(
        *_TEXT_KEY
    )
    return store(
        lines.agg(F.sort_array(F.collect_set("line")).alias("lines")),
        replacing=[fingerprints, shared_fingerprints, first_occurrences],
    )


def remove_repeated_lines(
    docs: DataFrame,
    threshold: RunThreshold = RunThreshold(),
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the lines found by :func:`find_repeated_lines` from ``text``, preserving all other columns.

    Null texts and texts with no repeated lines are unchanged. Duplicate rows all have the same lines removed. With
    ``drop_emptied``, a document is dropped if the removal leaves only whitespace.
    """
    repeated = find_repeated_lines(docs, threshold)
    same_text = F.xxhash64(docs["text"].cast("string")) == repeated["text_hash"]
    joined = attach(docs, repeated, (docs["doc_id"] == repeated["doc_id"]) & same_text)
    text = _remove_lines(docs["text"], repeated["lines"])
    if drop_emptied:
        joined = joined.where(repeated["lines"].isNull() | text.rlike(r"\S"))
    return joined.select(
        *[
            text.alias(name) if name == "text" else docs[f"`{name}`"]
            for name in docs.columns
        ]
    )


def report_repeated_lines(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_lines``, ``n_removed`` and ``removed_lines`` per row."""
    removed_lines = F.coalesce("lines", F.array())
    return attach(
        _with_text_hash(docs), find_repeated_lines(docs, threshold), _TEXT_KEY
    ).select(
        "doc_id",
        _remove_lines(F.col("text"), F.col("lines")).alias("text"),
        F.size(F.split("text", "\n")).alias("n_lines"),
        F.size(removed_lines).alias("n_removed"),
        removed_lines.alias("removed_lines"),
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))


def _explode_lines_with_context(docs: DataFrame, radius: int) -> DataFrame:
    """Return one row per non-blank line, with a ``context`` array centred on it and null-padded at text boundaries."""
    lines = f"""transform(
        transform(split(text, '\\n'), line -> btrim(line, {_WHITE_SPACE})),
        (line, number) -> struct(number, xxhash64(line) AS hash, regexp_count(line, r'\\S+') AS words))"""
    padding = f"array_repeat(NULL, {radius})"
    padded = f"concat({padding}, filter({lines}, line -> line.words > 0), {padding})"
    width = 2 * radius + 1
    contexts = f"transform(array({padded}), lines -> transform(lines, (_, at) -> slice(lines, at + 1, {width})))"
    exploded = (
        _with_text_hash(docs)
        .where("doc_id IS NOT NULL")
        .selectExpr(*_TEXT_KEY, f"explode({contexts}[0]) AS context")
    )
    return exploded.where(f"size(context) = {width}")


def _select_fingerprints(lines: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Select the lines whose hash is the rightmost minimum of a window.

    ``windows`` holds the hash and line numbers of each window that selected the line.
    """
    middle = threshold.lines - 1
    line_hash = f"context[{middle}].hash"

    def build_window_expr(span: range) -> str:
        def field_exprs(field: str) -> list[str]:
            return [f"context[{i}].{field}" for i in span]

        conditions = [
            f"{line_hash} {'<=' if i <= middle else '<'} context[{i}].hash"
            for i in span
        ]
        if len(span) < threshold.lines:
            conditions.append(
                f"{' + '.join(field_exprs('words'))} >= {threshold.words}"
            )
        window_struct = f"struct(xxhash64({', '.join(field_exprs('hash'))}) AS run, array({', '.join(field_exprs('number'))}) AS lines)"
        return f"if({' AND '.join(conditions)}, array({window_struct}), array())"

    spans = [
        range(first, last + 1)
        for first in range(threshold.lines)
        for last in range(middle, first + threshold.lines)
    ]
    windows = f"concat({', '.join(map(build_window_expr, spans))}) AS windows"
    return lines.selectExpr(*_TEXT_KEY, f"{line_hash} AS fingerprint", windows).where(
        "size(windows) > 0"
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    )
