"""Ingest job that publishes feed items to one keyed topic per kind."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.files import StoragePath
from forumpulse.operators import offsets, records, subscriptions
from forumpulse.operators.joins import lookup
from forumpulse.operators.ranking import first_per_key
from forumpulse.operators.subscriptions import SubscriptionFilter
from forumpulse.schemas import COMMENTS, KINDS, OFFSET_SCHEMA, POSTS, RECORD_SCHEMA
from forumpulse.sinks.mirrors import MirrorWriter
from forumpulse.sinks.tables import BatchLog, MergedTable, merge_by
from forumpulse.sources.folders import EARLIEST, LATEST, FolderSource
from forumpulse.sources.tables import union_kinds
from forumpulse.streaming.arrivals import build_dedup_stage
from forumpulse.streaming.stages import Stage, count_batch

log = logging.getLogger(__name__)

PUBLISHED_RECORD_SCHEMA = {
    **RECORD_SCHEMA,
    "id": "string",
    "subreddit": "string",
    "created_utc": "bigint",
    "source_partition": "string",
    "offset_ms": "bigint",
    "run_no": "int",
    "backfilled": "boolean",
}

# Kafka's topic naming rules, excluding names that would create a hidden folder.
_TOPIC_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]{0,248}")
# Batch IDs restart at 0 in each run. Offsetting runs by this stride keeps the IDs increasing within each topic.
_BATCHES_PER_RUN = 10**9


@dataclass(frozen=True)
class IngestOptions:
    """Ingest settings. At startup, a run backfills only the latest ``page_limit`` items per kind, matching the limit
    of a live feed. Set ``whole_backlog`` to ingest the entire backlog instead."""

    comments_topic: str = COMMENTS
    posts_topic: str = POSTS
    page_limit: int = offsets.PAGE_LIMIT
    partitions: int = records.TOPIC_PARTITIONS
    whole_backlog: bool = False

    def __post_init__(self) -> None:
        offsets.check_page_limit(self.page_limit)
        if self.partitions < 1:
            raise ValueError(
                f"a topic needs at least 1 partition, got {self.partitions}"
            )
        for name in (self.comments_topic, self.posts_topic):
            if not _TOPIC_NAME_PATTERN.fullmatch(name):
                raise ValueError(f"{name!r} is not a valid topic name")
        if self.comments_topic == self.posts_topic:
            raise ValueError("comments and posts need different topics")

    def topic_of(self, kind: str) -> str:
        return self.comments_topic if kind == COMMENTS else self.posts_topic


@dataclass(frozen=True)
class Downtime:
    """An interval with no active ingest run. Only one page of missed items per kind is available for backfill."""

    since: datetime
    until: datetime

    def __post_init__(self) -> None:
        if (
            self.since.tzinfo is None
            or self.until.tzinfo is None
            or self.since > self.until
        ):
            raise ValueError(
                "a downtime needs two times with a zone, the earlier one first"
            )


class OffsetStore:
    """Tracks the latest creation timestamp consumed per kind and subreddit. Offsets never decrease."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(
            spark,
            path,
            OFFSET_SCHEMA,
            merge_by(*offsets.OFFSET_KEY, last_created_ms="max"),
        )

    def seed(self, offsets_df: DataFrame) -> None:
        """Initialize the store from external offsets. This is a no-op once the store is in use."""
        self._table.update(0, offsets_df)

    def advance(self, consumed_df: DataFrame, batch_id: int) -> None:
        self._table.update(
            batch_id + 1,
            consumed_df.withColumn("last_created_ms", offsets.created_ms()),
        )

    def compact(self) -> None:
        self._table.compact()

    def read(self) -> DataFrame:
        return self._table.read()

    def stages(self, deliveries_df: DataFrame) -> list[Stage]:
        """Track offsets for a stream of ``kind``, ``subreddit`` and ``created_utc`` without publishing it."""
        return [
            Stage(
                deliveries_df,
                self.advance,
                f"{self._table.path}/_checkpoint",
                upkeep=self.compact,
            )
        ]


class FeedIngest:
    """Publishes each subscribed item that earlier runs have not consumed, once per run.

    Each run filters items against a snapshot of the offsets taken when it first started. Reusing a run number
    resumes that run from its checkpoint; a higher number starts a new run from the latest stored offsets.
    """

    def __init__(
        self, spark: SparkSession, folder: str, options: IngestOptions | None = None
    ):
        self._spark = spark
        self._runs = StoragePath(spark, folder) / "runs"
        self.options = options or IngestOptions()
        self.offsets = OffsetStore(spark, f"{folder}/offsets")
        self.topics = {
            kind: BatchLog(
                spark,
                f"{folder}/topics/{self.options.topic_of(kind)}",
                PUBLISHED_RECORD_SCHEMA,
            )
            for kind in KINDS
        }

    def stages(
        self,
        feeds: Mapping[str, FolderSource],
        subscriptions_df: DataFrame,
        run: int = 1,
        downtime: Downtime | None = None,
        mirrors: Sequence[MirrorWriter] = (),
    ) -> list[Stage]:
        """Build the stages for one run from the subscriptions and one or both feeds."""
        run_folder = self._folder_of(run)
        known_df = union_kinds(lambda kind: feeds[kind].known_rows(), kinds=feeds)
        subscriptions.warn_subreddits_without_data(
            subscriptions.find_subreddits_without_data(subscriptions_df, known_df)
        )
        subscription_filter = SubscriptionFilter(subscriptions_df)

        def build_record_stream(kind: str) -> DataFrame:
            deliveries_df = self._visible(
                feeds[kind], kind, run_folder / kind, subscription_filter, downtime
            )
            return records.to_topic_records(
                deliveries_df, kind, self.options.partitions, keep=["backfilled"]
            )

        stream_df = subscriptions.filter_subscribed(
            union_kinds(build_record_stream, kinds=feeds), subscription_filter
        )
        stream_df = offsets.filter_unconsumed(
            stream_df, self._offsets_at_start(run_folder)
        )
        # Order the initial backlog before live deliveries, regardless of record number.
        is_live = F.lit(True) if downtime else ~F.col("backfilled")
        arrival_order = F.when(
            F.col("record_no").isNotNull(),
            F.struct(is_live.alias("is_live"), "record_no"),
        )
        stream_df = stream_df.withColumn("arrival", arrival_order)
        checkpoint = (run_folder / "checkpoint").path

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            kind_filters = {kind: F.col("kind") == kind for kind in self.topics}
            counts = count_batch(batch_df, batch_id, checkpoint, **kind_filters)
            if not counts.total:
                return
            batch_id += run * _BATCHES_PER_RUN
            for kind, topic in self.topics.items():
                topic.append_any(
                    batch_id,
                    batch_df.where(kind_filters[kind]).withColumn("run_no", F.lit(run)),
                    counts[kind],
                )
            self.offsets.advance(batch_df, batch_id)
            for mirror in mirrors:
                mirror(self._with_topic(batch_df))

        stage = build_dedup_stage(
            stream_df,
            ["kind", "id"],
            "arrival",
            publish_batch,
            checkpoint,
            upkeep=self.offsets.compact,
        )
        return [replace(stage, writer_counts=True)]

    def outcomes(
        self, deliveries_df: DataFrame, subscriptions_df: DataFrame, run: int = 1
    ) -> DataFrame:
        """Return the ingest outcome of each subscribed item that was new to a run. Call once the run has caught up.

        ``outcome`` is ``backfilled`` or ``live`` for published items, and ``lost`` for items dropped by the page limit.
        Published items report the delivery that was published; lost items report their first delivery.
        """
        columns = ["kind", "id", "fetch_no", "subreddit", "created_utc"]
        eligible_df = subscriptions.filter_subscribed(
            deliveries_df.select(columns), subscriptions_df
        )
        eligible_df = offsets.filter_unconsumed(
            eligible_df, self._offsets_at_start(self._runs / str(run))
        )
        published_df = (
            self.read()
            .where(F.col("run_no") == run)
            .withColumnRenamed("record_no", "fetch_no")
        )
        outcomes_df = published_df.select(
            *columns, F.expr("if(backfilled, 'backfilled', 'live') AS outcome")
        ).union(eligible_df.withColumn("outcome", F.lit("lost")))
        ranked_df = outcomes_df.withColumn(
            "precedence", F.struct(F.col("outcome") == "lost", "fetch_no")
        )
        return first_per_key(ranked_df, ["kind", "id"], "precedence").select(
            "kind", "id", "outcome", *columns[2:]
        )

    def read(self) -> DataFrame:
        """Read the records from both topics, adding ``kind`` and ``topic`` columns."""
        return self._with_topic(union_kinds(lambda kind: self.topics[kind].read()))

    def _with_topic(self, df: DataFrame) -> DataFrame:
        topic = F.when(
            F.col("kind") == COMMENTS, self.options.comments_topic
        ).otherwise(self.options.posts_topic)
        return df.withColumn("topic", topic)

    def _folder_of(self, run: int) -> StoragePath:
        self._runs.make_folder()
        latest_run = max(map(int, self._runs.names()), default=1)
        if run < latest_run:
            raise ValueError(f"the run number must be at least {latest_run}, got {run}")
        return self._runs / str(run)

    def _pinned(self, location: StoragePath, df: DataFrame) -> DataFrame:
        """Snapshot ``df`` on the run's first start and read it back, so that a resumed run sees the same data."""
        location.publish(lambda staging_dir: df.write.parquet(staging_dir.path))
        return self._spark.read.schema(df.schema).parquet(location.path)

    def _offsets_at_start(self, run_folder: StoragePath) -> DataFrame:
        return self._pinned(run_folder / "offsets", self.offsets.read())

    def _visible(
        self,
        feed: FolderSource,
        kind: str,
        folder: StoragePath,
        subscription_filter: SubscriptionFilter,
        downtime: Downtime | None,
    ) -> DataFrame:
        """Return a run's feed stream, limiting missed deliveries to the latest page and marking them ``backfilled``."""
        was_missed: Column | None
        if downtime:
            is_recent = F.col("fetched_at") >= downtime.since
            was_missed = F.col("fetched_at") < downtime.until
            backlog_df = feed.known_rows().where(was_missed & is_recent)
            # Filter before the join so predicate pushdown skips data that earlier runs left in the landing folder.
            deliveries_df = feed.stream(backfilled=was_missed).where(is_recent)
        else:
            was_missed = feed.held_at_first_start(
                folder.path, EARLIEST if self.options.whole_backlog else LATEST
            )
            if was_missed is None:
                return feed.stream(backfilled=F.lit(False))
            backlog_df = feed.snapshot().where(was_missed)
            deliveries_df = feed.stream(backfilled=was_missed)
        log.info(
            "Of the %s that came before this run, only the newest %d are taken",
            kind,
            self.options.page_limit,
        )

        items_df = backlog_df.select(
            F.lit(kind).alias("kind"), "id", "fetch_no", "subreddit", "created_utc"
        )
        items_df = first_per_key(
            subscriptions.filter_subscribed(items_df, subscription_filter),
            ["kind", "id"],
            "fetch_no",
        )
        page_df = offsets.get_latest_page(items_df, self.options.page_limit).selectExpr(
            "fetch_no", "true AS on_page"
        )
        page_df = self._pinned(folder / "page", page_df)
        return (
            lookup(deliveries_df, page_df, ["fetch_no"], "left")
            .where("on_page OR NOT backfilled")
            .drop("on_page")
        )
