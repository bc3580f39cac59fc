"""TF-IDF features as DataFrames, so neither the texts nor the vocabulary have to fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.text import model_terms
from forumpulse.operators.bags import term_counts
from forumpulse.operators.joins import TermLookup
from forumpulse.scratch import materialize


def vocabulary(examples: DataFrame, text_col: str = "text") -> DataFrame:
    """Return each ``term`` with its ``occurrences``, document frequency ``df`` and smoothed ``idf``."""
    counts = materialize(
        term_counts(examples, model_terms(text_col))
        .groupBy("term")
        .agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("df"))
    )
    # Every document has a null-term row, which gives the document count without a second pass.
    num_docs = sum(row.df for row in counts.where("term IS NULL").collect())
    return counts.where("term IS NOT NULL").withColumn(
        "idf", F.ln((1 + num_docs) / (1 + F.col("df"))) + 1
    )


def compute_tfidf(
    documents: DataFrame, key_col: str, text_col: str, vocab: DataFrame
) -> DataFrame:
    """Return the TF-IDF ``weight`` of each in-vocabulary ``term`` in each document, L2-normalized per document."""
    # Repartition documents by key (unless they already are) to avoid shuffling the far more numerous term rows.
    counts = term_counts(
        documents.repartition(key_col), model_terms(text_col), [key_col]
    )
    tfidf = F.col("occurrences") * F.col("idf")
    norm = F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(key_col)))
    counts_with_idf = TermLookup(vocab.select("term", "idf")).join(counts)
    return counts_with_idf.select(
        key_col, "term", "occurrences", (tfidf / norm).alias("weight")
    )


def compute_vocabulary_coverage(
    documents: DataFrame, key_col: str, text_col: str, group_col: str, vocab: DataFrame
) -> DataFrame:
    """Return out-of-vocabulary statistics per group, including the number of documents with no known terms."""
    counts = term_counts(documents, model_terms(text_col), [key_col, group_col])
    counts_with_idf = TermLookup(vocab.select("term", "idf")).join(counts, "left")
    # Known occurrences are summed per document and unknown ones per term, in the same aggregation.
    subtotals = (
        counts_with_idf.withColumn("unknown", F.expr("if(idf IS NULL, term, NULL)"))
        .groupBy(
            group_col,
            "unknown",
            F.expr(f"if(unknown IS NULL, {key_col}, NULL) AS document"),
        )
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    totals = subtotals.groupBy(group_col).agg(
        F.count("document").alias("documents"),
        F.sum("occurrences").alias("occurrences"),
        F.expr("sum(if(unknown IS NULL, 0, occurrences)) AS unknown_occurrences"),
        F.count("unknown").alias("unknown_terms"),
        F.expr("count_if(occurrences = 0) AS blind_documents"),
    )
    return totals.withColumn(
        "unknown_share", F.try_divide("unknown_occurrences", "occurrences")
    )
