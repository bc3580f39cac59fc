"""Comment and post indexers that write raw topic records to a JSON document index and quarantine invalid ones."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.text import format_as_tuple
from forumpulse.functions.times import (
    DISPLAY_ZONE,
    validate_time_zone,
    format_local_time,
)
from forumpulse.model.classifier import TextClassifier
from forumpulse.operators import dashboards, payloads
from forumpulse.schemas import COMMENTS, POSTS, Schema
from forumpulse.scratch import cached
from forumpulse.sinks.daily import DailyLog
from forumpulse.sinks.mirrors import MirrorWriter
from forumpulse.sinks.search_service import (
    FIELD_MAPPINGS,
    SearchService,
    to_search_documents,
)
from forumpulse.sinks.tables import BatchLog
from forumpulse.streaming.arrivals import build_dedup_stage
from forumpulse.streaming.stages import Stage, validate_interval, count_batch

BATCH_INTERVAL_SECONDS = {COMMENTS: 3, POSTS: 5}

_TIEBREAK_COLUMN = "tiebreak"
_DOCUMENT = {
    "doc_id": "string",
    "record_no": "bigint",
    "created_utc": "timestamp",
    "created_local": "string",
    "id": "string",
}
COMMENT_DOCUMENT_SCHEMA = {
    **_DOCUMENT,
    "subreddit": "string",
    "author": "string",
    "body": "string",
    "prediction": "float",
    "entities": "array<string>",
    "words": "string",
}
POST_DOCUMENT_SCHEMA = {
    **_DOCUMENT,
    "title": "string",
    "url": "string",
    "subreddit": "string",
}


class EntityExtractor(Protocol):
    def with_entities(
        self, documents_df: DataFrame, key_col: str, text_col: str
    ) -> DataFrame:
        """Add an ``entities`` column with the named entities found in each document."""


@dataclass(frozen=True)
class ConsumerOptions:
    """Topic consumer settings. ``strict`` fails on an invalid record instead of quarantining it. ``wide_times`` accepts
    creation timestamps beyond 32 bits, so milliseconds mistakenly sent as seconds are no longer detected.

    Indexers also send each batch to ``service`` and compact small files every ``merge_every`` batches.
    ``gzip`` enables compression of the index's JSON files.
    """

    interval_seconds: float | None = None
    zone: str = DISPLAY_ZONE
    strict: bool = False
    wide_times: bool = False
    mirrors: Sequence[MirrorWriter] = ()
    service: SearchService | None = None
    merge_every: int = 200
    gzip: bool = False

    def __post_init__(self) -> None:
        if self.interval_seconds is not None:
            validate_interval(self.interval_seconds)
        validate_time_zone(self.zone)
        if self.merge_every < 1:
            raise ValueError(f"merge_every must be at least 1, got {self.merge_every}")


class TopicConsumer(ABC):
    """Validates a topic's records, quarantines the invalid ones, and deduplicates the rest by document id."""

    KIND: str

    def __init__(
        self, spark: SparkSession, folder: str, options: ConsumerOptions | None = None
    ):
        self.folder = folder
        self.options = options or ConsumerOptions()
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", payloads.DEAD_LETTER_SCHEMA
        )
        self._checkpoint = f"{folder}/checkpoint"

    def stages(self, records_df: DataFrame) -> list[Stage]:
        required_fields = dict(payloads.REQUIRED_FIELDS[self.KIND])
        if self.options.wide_times:
            required_fields["created_utc"] = "bigint"
        validated_df = payloads.validate_records(
            records_df.select("record_no", "payload"), required_fields, {"id": "string"}
        )
        keyed_df = payloads.with_document_identity(validated_df, self.KIND).drop(
            "identity"
        )
        # Drop the raw payload of valid records to reduce shuffle size.
        keyed_df = keyed_df.withColumn("payload", payloads.payload_if_invalid())
        interval = self.options.interval_seconds or BATCH_INTERVAL_SECONDS[self.KIND]
        stage = build_dedup_stage(
            keyed_df,
            ["doc_id"],
            "record_no",
            self._write,
            self._checkpoint,
            interval,
            self._keep_up,
            _TIEBREAK_COLUMN,
        )
        return [replace(stage, writer_counts=True)]

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        is_usable = F.expr(
            "reason IS NULL AND body IS NOT NULL"
            if self.KIND == COMMENTS
            else "reason IS NULL"
        )
        counts = count_batch(
            batch,
            batch_id,
            self._checkpoint,
            refused=F.col("reason").isNotNull(),
            usable=is_usable,
        )
        if counts.refused:
            if self.options.strict:
                payloads.require_valid(batch)
            self.quarantine.append(batch_id, payloads.refused(batch))
        if counts.usable:
            self._accept(batch.where(is_usable), batch_id, counts.usable)

    @abstractmethod
    def _accept(self, documents_df: DataFrame, batch_id: int, row_count: int) -> None:
        """Process a batch of ``row_count`` new, valid documents and write the results."""

    @abstractmethod
    def _keep_up(self) -> None:
        """Compact the stored output when compaction is due."""


class Indexer(TopicConsumer):
    """Maintains an index of JSON documents, partitioned by UTC creation date."""

    SCHEMA: Schema

    def __init__(
        self, spark: SparkSession, folder: str, options: ConsumerOptions | None = None
    ):
        super().__init__(spark, folder, options)
        self.index = DailyLog(
            spark,
            f"{folder}/documents",
            self.SCHEMA,
            "created_utc",
            gzip=self.options.gzip,
        )
        self._unmerged_batches = 0

    def stages(self, records_df: DataFrame) -> list[Stage]:
        if self.options.service:
            self.options.service.declare(self.KIND, FIELD_MAPPINGS[self.KIND])
        return super().stages(records_df)

    def read(self) -> DataFrame:
        return self.index.read().drop("day")

    def documents(self) -> DataFrame:
        """Read the index in the schema the operators expect: a unique ``id`` and ``created_utc`` in epoch seconds."""
        keyed_df = self.read().withColumns(
            {"id": F.col("doc_id"), "created_utc": F.unix_seconds("created_utc")}
        )
        return keyed_df.drop("doc_id")

    def panels(
        self, searches_df: DataFrame, dashboard: dashboards.Dashboard
    ) -> DataFrame:
        """Compute dashboard panels for each search, reading only the index partitions in the searches' date range."""
        documents_df = self.index.read(*dashboards.get_search_date_range(searches_df))
        epoch_seconds_df = documents_df.withColumn(
            "created_utc", F.unix_seconds("created_utc")
        )
        return dashboards.panels(
            epoch_seconds_df, searches_df, dashboard, keys=["record_no", "doc_id"]
        )

    def _accept(self, documents_df: DataFrame, batch_id: int, row_count: int) -> None:
        time_cols = {
            "created_utc": F.timestamp_seconds("created_utc"),
            "created_local": format_local_time("created_utc", self.options.zone),
        }
        documents_df = self.index.typed(documents_df.withColumns(time_cols))
        service = self.options.service
        mirrors = self.options.mirrors
        with cached(documents_df) if service or mirrors else nullcontext():
            self.index.append(batch_id, documents_df, row_count)
            if service:
                service.send(
                    self.KIND,
                    to_search_documents(documents_df, self.KIND, self.options.zone),
                )
            for mirror in mirrors:
                mirror(documents_df)
        self._unmerged_batches += 1

    def _keep_up(self) -> None:
        if self._unmerged_batches >= self.options.merge_every:
            self._unmerged_batches = 0
            # Superseded files are retained until the next compaction so that in-flight reads can finish.
            self.index.tidy()
            self.index.merge()


class PostIndexer(Indexer):
    """Indexes the first valid record for each post id, and every valid record without an id."""

    KIND = POSTS
    SCHEMA = POST_DOCUMENT_SCHEMA

    def _accept(self, documents_df: DataFrame, batch_id: int, row_count: int) -> None:
        super()._accept(
            documents_df.withColumn(
                "doc_id", F.expr("nvl(doc_id, concat('#', record_no))")
            ),
            batch_id,
            row_count,
        )


class CommentIndexer(Indexer):
    """Indexes each distinct valid payload that has a body, enriched with predicted importance and named entities.

    If ``model`` or ``entity_extractor`` is omitted, the corresponding columns are null.
    """

    KIND = COMMENTS
    SCHEMA = COMMENT_DOCUMENT_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: TextClassifier | None = None,
        entity_extractor: EntityExtractor | None = None,
        options: ConsumerOptions | None = None,
    ):
        super().__init__(spark, folder, options)
        self._model = model
        self._entity_finder = entity_extractor

    def _accept(self, documents_df: DataFrame, batch_id: int, row_count: int) -> None:
        comments_df = documents_df
        if self._model:
            comments_df = self._model.with_scores(
                comments_df, "doc_id", "body", [_TIEBREAK_COLUMN]
            )
        if self._entity_finder:
            comments_df = self._entity_finder.with_entities(
                comments_df, "doc_id", "body"
            )
            comments_df = comments_df.withColumn("words", format_as_tuple("entities"))
        missing_cols = {
            name: F.lit(None)
            for name in ("prediction", "entities", "words")
            if name not in comments_df.columns
        }
        super()._accept(comments_df.withColumns(missing_cols), batch_id, row_count)
