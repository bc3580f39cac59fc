"""Entry points that run each corpus operator with production settings, given a SparkSession and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.llm.corpus import read_corpus
from forumpulse.llm.decontamination import find_benchmark_matches
from forumpulse.llm.fingerprints import as_hex, fingerprint_documents
from forumpulse.llm.language_model import score_documents, train_language_model
from forumpulse.llm.line_dedup import report_repeated_lines
from forumpulse.llm.near_duplicates import SimilarityOptions, near_duplicate_groups
from forumpulse.llm.packing import pack
from forumpulse.llm.quality import QualityModel, fit_quality_model, score_quality
from forumpulse.llm.style_tree import extract_main_text
from forumpulse.llm.substring_dedup import remove_repeated_substrings
from forumpulse.llm.token_store import read_token_store, read_catalog, write_token_store
from forumpulse.llm.tokens import BroadcastTokenizer
from forumpulse.scratch import create_scratch_folder
from forumpulse.sources.tables import table_path


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum column at the position of ``ids``, and move ``ids`` to the end."""
    columns = [
        F.crc32(name).alias("ids_crc32") if name == "ids" else name
        for name in pieces.columns
    ]
    return pieces.select(*columns, "ids")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the classifier on 80% of the labels, with ``n_chars`` (if present) as the only metadata feature."""
    labels = docs.sparkSession.read.parquet(table_path(data_dir, "labels")).where(
        ~in_fold(0, 5)
    )
    return fit_quality_model(
        docs, labels, metadata=[name for name in docs.columns if name == "n_chars"]
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, read each back through the index, and checksum its token ids."""
    store_dir = create_scratch_folder(spark, "tokens")
    write_token_store(
        read_corpus(spark, data_dir), store_dir, BroadcastTokenizer(spark)
    )
    stored_tokens = read_token_store(read_catalog(spark, store_dir), store_dir)
    return stored_tokens.select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        "shard",
        "offset",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a hex-encoded 128-byte fingerprint for each document."""
    return fingerprint_documents(read_corpus(spark, data_dir)).withColumn(
        "fingerprint", as_hex("fingerprint")
    )


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on each document after removing previously seen runs of three lines or fifty words."""
    return report_repeated_lines(read_corpus(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's location and token id checksum."""
    return with_checksum(
        pack(read_corpus(spark, data_dir), BroadcastTokenizer(spark))
    ).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate groups by linking documents that share 80% of their four-word shingles."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), SimilarityOptions(shingle_words=4)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain 80% of a benchmark item's five-word shingles, paired with the matching item."""
    return find_benchmark_matches(
        read_corpus(spark, data_dir), read_benchmark(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. ``held_out`` marks the fold excluded from training."""
    docs = read_corpus(spark, data_dir)
    scored = score_quality(docs, train_quality_classifier(docs, data_dir))
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the remaining text."""
    deduplicated = remove_repeated_substrings(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus; the rest is ``held_out``."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(2, 7)
    scored = score_documents(docs, train_language_model(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
