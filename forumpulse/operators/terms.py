"""Term rankings: the words, names or entities with the highest document frequency, overall or per group.

All counts use partial aggregation over (group, term), so stop words and very large groups do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.english import english_words, stems
from forumpulse.operators.joins import lookup
from forumpulse.operators.ranking import PANEL_SIZE, top_per_group
from forumpulse.scratch import materialize

# Minimum document frequency for a term to qualify as rising or significant.
MIN_DOCUMENTS = 3


def document_counts(
    documents: DataFrame, terms: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the ``documents`` containing each ``term``, per group."""
    exploded = documents.select(
        *group_cols, F.explode(F.array_distinct(terms)).alias("term")
    )
    return exploded.groupBy(*group_cols, "term").agg(F.count("*").alias("documents"))


def _counts_and_totals(
    documents: DataFrame, terms: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Count documents per term and per group in one pass. Group totals are the rows with a null term."""
    return document_counts(
        documents, F.array_append(terms, F.lit(None).cast("string")), group_cols
    )


def rank_by_frequency(
    counts: DataFrame, group_cols: Sequence[str] = (), size: int = PANEL_SIZE
) -> DataFrame:
    """Return the top ``size`` rows per group by ``documents``, breaking ties by ascending ``term``."""
    return top_per_group(
        counts, group_cols, [F.desc("documents"), F.asc_nulls_first("term")], size
    )


def top_terms(
    documents: DataFrame,
    terms: Column,
    group_cols: Sequence[str] = (),
    size: int = PANEL_SIZE,
) -> DataFrame:
    """Return the most frequent terms per group as ``rank``, ``term``, ``documents`` and ``group_documents``."""
    ranked = rank_by_frequency(
        _counts_and_totals(documents, terms, group_cols), group_cols, size + 1
    )
    return ranked.select(
        *group_cols,
        (F.col("rank") - 1).alias("rank"),
        "term",
        "documents",
        F.max("documents")
        .over(Window.partitionBy(*group_cols))
        .alias("group_documents"),
    ).where("term IS NOT NULL")


def top_terms_with_other_count(
    documents: DataFrame,
    terms: Column,
    group_cols: Sequence[str],
    size: int = PANEL_SIZE,
) -> DataFrame:
    """Return the most frequent terms per group, with the remaining terms' counts summed in ``other_documents``."""
    counts = document_counts(documents, terms, group_cols)
    totals = counts.groupBy(*group_cols).agg(F.sum("documents").alias("_all"))
    top_terms_total = F.sum("documents").over(Window.partitionBy(*group_cols))
    return (
        rank_by_frequency(counts, group_cols, size)
        .withColumn("_listed", top_terms_total)
        .join(totals, list(group_cols))
        .selectExpr(
            *group_cols,
            "rank",
            "term",
            "documents",
            "_all - _listed AS other_documents",
        )
    )


def with_previous_day(counts: DataFrame) -> DataFrame:
    """Add ``previous_documents``: each ``term``'s ``documents`` on the previous ``day``, or 0 if absent."""
    # A term has at most one row per calendar day, which bounds the window partition size.
    previous_day = (
        Window.partitionBy("term").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    return counts.withColumn(
        "previous_documents",
        F.coalesce(F.sum("documents").over(previous_day), F.lit(0)),
    )


def top_rising_terms(
    documents: DataFrame, terms: Column, size: int = PANEL_SIZE
) -> DataFrame:
    """Return the terms with the highest day-over-day ``growth`` for each ``day``."""
    candidates = (
        with_previous_day(document_counts(documents, terms, ["day"]))
        .withColumn("growth", F.expr("documents / (previous_documents + 1)"))
        .where(f"documents >= {MIN_DOCUMENTS} AND growth > 1")
    )
    return top_per_group(
        candidates, ["day"], [F.desc("growth"), F.desc("documents"), "term"], size
    )


def top_significant_terms(
    documents: DataFrame, terms: Column, group_col: str, size: int = PANEL_SIZE
) -> DataFrame:
    """Return the terms most overrepresented in each group relative to the whole corpus.

    ``score`` is the JLH score: the absolute increase from background to foreground rate, times their ratio.
    """
    counts = materialize(_counts_and_totals(documents, terms, [group_col]))
    group_sizes = counts.where("term IS NULL").selectExpr(
        group_col, "documents AS group_documents"
    )
    term_counts = counts.where("term IS NOT NULL")
    background_counts = (
        term_counts.groupBy("term")
        .agg(F.sum("documents").alias("all_documents"))
        .where(f"all_documents >= {MIN_DOCUMENTS}")
    )
    candidates = term_counts.where(f"documents >= {MIN_DOCUMENTS}")
    # A term has at most one row per group, so only the join on the group key needs skew handling.
    joined = lookup(candidates, group_sizes, [group_col]).join(
        background_counts, "term"
    )

    fg_rate = F.col("documents") / F.col("group_documents")
    bg_rate = (
        F.col("all_documents") / group_sizes.agg(F.sum("group_documents")).scalar()
    )
    scored = joined.withColumn("score", (fg_rate - bg_rate) * fg_rate / bg_rate).where(
        "score > 0"
    )
    return top_per_group(
        scored, [group_col], [F.round("score", 9).desc(), "term"], size
    )


def top_stems(
    documents: DataFrame,
    text_col: str,
    group_cols: Sequence[str],
    size: int = PANEL_SIZE,
) -> DataFrame:
    """Return the top English stems per group, each with its most frequent surface form as ``display_word``."""
    analysed = documents.select(
        *group_cols, english_words(text_col).alias("words")
    ).withColumn("stems", stems("words"))
    # One row per occurrence, plus one per distinct stem. The latter have a null word and give the document count.
    pairs = F.arrays_zip(F.concat("stems", F.array_distinct("stems")), "words")
    grouped = analysed.select(
        *group_cols, F.inline(pairs).alias("term", "word")
    ).groupBy(*group_cols, "term", "word")
    stem_counts = (
        grouped.count()
        .groupBy(*group_cols, "term")
        .agg(
            F.expr("max(count) FILTER (WHERE word IS NULL) AS documents"),
            F.expr(
                "min_by(word, struct(-count, word)) FILTER (WHERE word IS NOT NULL) AS display_word"
            ),
        )
    )
    return rank_by_frequency(stem_counts, group_cols, size)
