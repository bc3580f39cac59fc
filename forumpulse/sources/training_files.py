"""Readers for the classifier's training texts and scores, from keyed tables or two CSV inputs with no join key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.operators.joins import lookup
from forumpulse.operators.scans import with_preceding_sum
from forumpulse.scratch import materialize
from forumpulse.sources.tables import read_table

# Strings that pandas parses as missing values.
MISSING_VALUE_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)
UNIMPORTANT_SCORES = ("0", "0.0")
IMPORTANT_SCORES = ("1", "1.0")

# RFC 4180: a header row, multiline fields, and quotes escaped by doubling inside quoted fields.
CSV_DIALECT = {"header": "true", "multiLine": "true", "escape": '"'}


def nullify_missing(column: str) -> Column:
    """Replace missing-value markers in a column with null."""
    return F.when(~F.col(column).isin(*MISSING_VALUE_MARKERS), F.col(column))


def join_examples(texts_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Join valid texts and scores on ``row_no``, returning ``row_no``, ``text`` and ``score``."""
    valid_texts_df = texts_df.where(~F.col("text").isin(*MISSING_VALUE_MARKERS))
    valid_scores_df = scores_df.where(
        F.col("score").isin(*UNIMPORTANT_SCORES, *IMPORTANT_SCORES)
    )
    return valid_texts_df.join(valid_scores_df, "row_no").select(
        "row_no", "text", F.col("score").cast("float")
    )


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_examples(
        read_table(spark, data_dir, "training_texts"),
        read_table(spark, data_dir, "training_scores"),
    )


def _zero_pad_numbers(column: str, width: int = 20) -> Column:
    padded = F.regexp_replace(column, r"\d+", "0" * width + "$0")
    return F.regexp_replace(padded, rf"0*(\d{{{width},}})", "$1")


def read_csv_column(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read one column from a CSV file or folder, adding each record's 1-based ``position``.

    Files are ordered by name using natural sort order, so ``part-100000`` follows ``part-99999``.
    Multiline CSV is not splittable, so large inputs should be supplied as multiple files with the same header.
    """
    records_df = spark.read.options(**CSV_DIALECT).csv(path)
    # Each file is read sequentially by a single task, so its records get consecutive IDs.
    indexed_df = materialize(
        records_df.selectExpr(
            f"`{column}`",
            "_metadata.file_path AS file",
            "monotonically_increasing_id() AS serial",
        )
    )
    file_stats_df = indexed_df.groupBy("file").agg(
        F.count("*").alias("records"), F.min("serial").alias("first_serial")
    )
    file_stats_df = file_stats_df.withColumn("place", _zero_pad_numbers("file"))
    offsets_df = materialize(
        with_preceding_sum(
            file_stats_df, "earlier", F.col("records"), [], ["place", "file"]
        ).drop("place")
    )
    return lookup(indexed_df, offsets_df, ["file"]).select(
        F.expr("earlier + (serial - first_serial) + 1 AS position"),
        nullify_missing(column).alias(column),
    )


def pair_csv_records(
    spark: SparkSession, texts_path: str, scores_path: str
) -> DataFrame:
    """Left join texts to scores by row position, returning ``position``, ``text``, ``score`` and ``complete``.

    Every text row is retained. The score is null if it is missing or is not a plain decimal number.
    """
    texts_df = read_csv_column(spark, texts_path, "text")
    scores_df = read_csv_column(spark, scores_path, "score")
    parsed_score = F.when(
        F.col("score").rlike(r"\A-?\d+(\.\d+)?\z"), F.col("score").cast("double")
    )
    return (
        texts_df.join(scores_df, "position", "left")
        .withColumn("score", parsed_score)
        .withColumn("complete", F.expr("text IS NOT NULL AND score IS NOT NULL"))
    )


def read_csv_examples(
    spark: SparkSession, texts_path: str, scores_path: str
) -> DataFrame:
    """Read examples that have both a text and a score from two CSV inputs. Each distinct score is a class label."""
    complete_df = pair_csv_records(spark, texts_path, scores_path).where("complete")
    return complete_df.selectExpr(
        "position AS row_no", "text", "CAST(score AS float) AS score"
    )
