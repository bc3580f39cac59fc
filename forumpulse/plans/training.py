"""Plans for the classifier's training data, feature extraction, training and evaluation."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.times import utc_day
from forumpulse.model import evaluation, features
from forumpulse.model.training import fit
from forumpulse.operators.scans import with_row_index
from forumpulse.plans.shared import importance_model
from forumpulse.sources.tables import read_comments
from forumpulse.sources.training_files import read_examples

# Inclusive lower bounds on net votes for bands 1 and 2; lower scores fall in band 0.
VOTE_BAND_FLOORS = (1, 10)
VOTE_TRAINING_END = datetime(2024, 10, 30, tzinfo=UTC)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training texts with their scores, dropping examples where either is missing."""
    return read_examples(spark, data_dir)


def training_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's vocabulary, indexed in term order, with counts and IDF."""
    indexed_vocabulary = with_row_index(
        features.vocabulary(read_examples(spark, data_dir)), "term_index", ["term"]
    )
    return indexed_vocabulary.select("term", "term_index", "occurrences", "df", "idf")


def training_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts and L2-normalized TF-IDF weights for each training text."""
    examples = read_examples(spark, data_dir)
    return features.compute_tfidf(
        examples, "row_no", "text", features.vocabulary(examples)
    )


def comment_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each comment using the training vocabulary."""
    vocabulary = features.vocabulary(read_examples(spark, data_dir))
    return features.compute_tfidf(
        read_comments(spark, data_dir, "body"), "id", "body", vocabulary
    ).drop("occurrences")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily out-of-vocabulary rate of comments, which indicates when the model needs retraining."""
    vocabulary = features.vocabulary(read_examples(spark, data_dir))
    comments_with_day = read_comments(
        spark, data_dir, "created_utc", "body"
    ).withColumn("day", utc_day("created_utc"))
    return features.compute_vocabulary_coverage(
        comments_with_day, "id", "body", "day", vocabulary
    ).selectExpr(
        "day",
        "documents AS comments",
        "occurrences",
        "unknown_occurrences",
        "unknown_terms",
        "unknown_share",
        "blind_documents AS blind_comments",
    )


def importance_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the importance classifier, and return the saved IDF and weight of each term."""
    return importance_model(spark, data_dir).weights_of()


def importance_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confusion matrix counts, accuracy, log loss and AUC on a 20% holdout of the training set."""
    return evaluation.evaluate_holdout(read_examples(spark, data_dir))


def importance_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report three-fold cross-validated log loss for ``c`` values of 0.1, 1 and 10, and flag the best one."""
    return evaluation.cross_validate_regularization(read_examples(spark, data_dir))


def vote_band_model(
    spark: SparkSession, data_dir: str, training_end: datetime = VOTE_TRAINING_END
) -> DataFrame:
    """Train a text classifier on comments created before ``training_end`` and predict vote bands for the rest."""
    band = sum(
        (F.col("score") >= lower_bound).cast("int") for lower_bound in VOTE_BAND_FLOORS
    )
    comments = read_comments(spark, data_dir, "created_utc", "score", "body").where(
        "score IS NOT NULL"
    )
    labelled = comments.withColumn("band", band)
    is_train = F.timestamp_seconds("created_utc") < training_end

    model = fit(
        labelled.where(is_train).selectExpr(
            "id AS row_no", "body AS text", "band AS score"
        ),
        multinomial=True,
    )
    probabilities = F.array(
        *[model.probability(label) for label in range(len(VOTE_BAND_FLOORS) + 1)]
    )
    scored = model.score(
        labelled.where(~is_train & F.lit(model.examples > 0)), "id", "body", ["band"]
    )
    return scored.select(
        "id", "band", probabilities.alias("probabilities"), "prediction"
    )
