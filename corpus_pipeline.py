"""Convert raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.llm.corpus import read_corpus, store
from forumpulse.llm.decontamination import decontaminate
from forumpulse.llm.line_dedup import remove_repeated_lines
from forumpulse.llm.near_duplicates import drop_near_duplicates
from forumpulse.llm.packing import pack
from forumpulse.llm.plans import train_quality_classifier, read_benchmark, with_checksum
from forumpulse.llm.quality import filter_by_quality
from forumpulse.llm.tokens import BroadcastTokenizer


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If no documents are labelled, keep them all."""
    return filter_by_quality(docs, train_quality_classifier(docs, data_dir))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate line spans (keeping the first occurrence), drop emptied documents and recompute ``n_chars``."""
    deduped_df = remove_repeated_lines(docs, drop_emptied=True)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_benchmark(spark, data_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each chunk with its token ids and position."""
    return with_checksum(pack(docs, BroadcastTokenizer(spark)))


STAGES = [
    ("quality", drop_junk),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), replacing=previous_outputs)
        previous_outputs = [docs]
    return docs
