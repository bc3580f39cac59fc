"""Indexes maintained by idempotent batch loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.model.classifier import TextClassifier
from forumpulse.operators import archives, payloads
from forumpulse.operators.ranking import last_per_key
from forumpulse.schemas import POSTS
from forumpulse.scratch import cached
from forumpulse.session import JSON_SETTINGS, overridden
from forumpulse.sinks.tables import MergedTable

_POST_SCHEMA = {"title": "string", "url": "string", "subreddit": "string"}


def _load(table: MergedTable, df: DataFrame) -> None:
    table.update(table.next_number(), df)
    table.compact()


def _insert_new_rows(table: MergedTable, df: DataFrame, join_keys: list[str]) -> None:
    """Merge in the rows whose keys are not yet in the table. Skip the write if there are none."""
    with cached(df.join(table.read(), join_keys, "left_anti")) as new_rows:
        if not new_rows.isEmpty():
            _load(table, new_rows)


class CurrentPosts:
    """The latest version of each post by id. The order of loads does not matter."""

    SCHEMA = {
        "id": "string",
        "record_no": "bigint",
        "first_record_no": "bigint",
        **_POST_SCHEMA,
        "created_utc": "timestamp",
    }

    def __init__(self, spark: SparkSession, folder: str):
        self._posts = MergedTable(
            spark, f"{folder}/documents", self.SCHEMA, self._newest
        )
        self.quarantine = MergedTable(
            spark,
            f"{folder}/quarantine",
            payloads.DEAD_LETTER_SCHEMA,
            lambda df: df.distinct(),
        )

    def load(self, records: DataFrame) -> None:
        """Upsert topic records, quarantining those that are invalid or have a null id."""
        validated_df = payloads.validate_records(
            records.select("record_no", "payload"), payloads.REQUIRED_FIELDS[POSTS]
        )
        validated_df = validated_df.withColumn(
            "reason", F.expr("nvl(reason, if(id IS NULL, 'null_id', NULL))")
        )
        validated_df = validated_df.withColumn("payload", payloads.payload_if_invalid())
        with overridden(records.sparkSession, JSON_SETTINGS), cached(
            validated_df
        ) as cached_df:
            _insert_new_rows(
                self.quarantine, payloads.refused(cached_df), ["record_no"]
            )
            posts = cached_df.where("reason IS NULL").withColumns(
                {
                    "first_record_no": F.col("record_no"),
                    "created_utc": F.timestamp_seconds("created_utc"),
                }
            )
            _load(self._posts, posts)

    def read(self) -> DataFrame:
        return self._posts.read()

    @staticmethod
    def _newest(versions: DataFrame) -> DataFrame:
        latest_version = F.max_by(
            F.struct("record_no", *_POST_SCHEMA, "created_utc"), "record_no"
        ).alias("newest")
        first_record_no = F.min("first_record_no").alias("first_record_no")
        return (
            versions.groupBy("id")
            .agg(latest_version, first_record_no)
            .select("id", "first_record_no", "newest.*")
        )


class ReindexedPosts:
    """Deduplicated legacy post documents that had no key. Those with an unparseable date are stored separately."""

    _DOCUMENT = {"doc_no": "bigint", "copies": "bigint", "id": "string", **_POST_SCHEMA}

    def __init__(self, spark: SparkSession, folder: str):
        def merge(df: DataFrame) -> DataFrame:
            return last_per_key(df, ["doc_no"], "copies")

        index_schema = {**self._DOCUMENT, "created_utc": "timestamp"}
        self.index = MergedTable(
            spark, f"{folder}/documents", index_schema, merge, "json"
        )
        self.rejected = MergedTable(
            spark,
            f"{folder}/rejected",
            {**self._DOCUMENT, "created_text": "string"},
            merge,
        )

    def load(self, archive_df: DataFrame) -> None:
        """Load the full archive, writing only the changes since the last load."""
        with cached(archives.deduplicate_documents(archive_df)) as documents:
            _insert_new_rows(
                self.index, documents.where("accepted"), ["doc_no", "copies"]
            )
            _insert_new_rows(
                self.rejected, documents.where("NOT accepted"), ["doc_no", "copies"]
            )

    def read(self) -> DataFrame:
        """Return all documents with a ``status`` of ``indexed`` or ``rejected``."""
        indexed_df = self.index.read().withColumn("status", F.lit("indexed"))
        rejected_df = (
            self.rejected.read()
            .drop("created_text")
            .withColumn("status", F.lit("rejected"))
        )
        return indexed_df.unionByName(rejected_df, allowMissingColumns=True)


class ScoredComments:
    """Comments keyed by id, with their model version and their current and previous predictions."""

    SCHEMA = {
        "id": "string",
        "subreddit": "string",
        "body": "string",
        "model_version": "int",
        "old_prediction": "float",
        "prediction": "float",
    }

    def __init__(self, spark: SparkSession, folder: str):
        self._comments = MergedTable(
            spark,
            folder,
            self.SCHEMA,
            lambda versions: last_per_key(versions, ["id"], "model_version"),
        )

    def add(self, comments: DataFrame, model: TextClassifier, version: int) -> None:
        """Score and store the comments that are not in the index yet."""
        new_comments = comments.join(self._comments.read(), "id", "left_anti")
        self._store(
            new_comments.withColumn("old_prediction", F.lit(None).cast("float")),
            model,
            version,
        )

    def rescore(self, model: TextClassifier, version: int) -> None:
        """Rescore all stored comments that were scored by an older model version."""
        stale_df = self._comments.read().where(F.col("model_version") < version)
        if not stale_df.isEmpty():
            self._store(
                stale_df.withColumn("old_prediction", F.col("prediction")).drop(
                    "prediction"
                ),
                model,
                version,
            )

    def read(self) -> DataFrame:
        return self._comments.read().withColumn(
            "changed", F.expr("nvl(old_prediction != prediction, false)")
        )

    def _store(self, comments: DataFrame, model: TextClassifier, version: int) -> None:
        scored_df = model.with_scores(comments, "id", "body").withColumn(
            "model_version", F.lit(version)
        )
        _load(self._comments, scored_df)


class FeedArchive:
    """A deduplicated archive with the latest state of each post and comment."""

    SCHEMA = {
        "kind": "string",
        "id": "string",
        "subreddit": "string",
        "author": "string",
        "score": "bigint",
        "created_utc": "timestamp",
        "title": "string",
        "content": "string",
        "link_id": "string",
        "deliveries": "bigint",
        "first_fetched_at": "timestamp",
        "last_fetched_at": "timestamp",
        "edited": "boolean",
    }

    def __init__(self, spark: SparkSession, folder: str):
        self._items = MergedTable(spark, folder, self.SCHEMA, lambda df: df)

    def rebuild(self, deliveries: DataFrame) -> None:
        """Atomically rebuild the archive from the full history of both feeds."""
        unified_df = deliveries.selectExpr(
            "kind",
            "id",
            "fetch_no",
            "fetched_at",
            "subreddit",
            "author",
            "score",
            "timestamp_seconds(created_utc) AS created_utc",
            "title",
            "nvl(body, selftext) AS content",
            "link_id",
        )
        self._items.replace(
            self._items.next_number(), archives.get_latest_states(unified_df)
        )

    def read(self) -> DataFrame:
        return self._items.read()
