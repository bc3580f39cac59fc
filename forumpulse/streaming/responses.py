"""Compute first-hour engagement metrics for each post by joining the live post and comment feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.times import HOUR
from forumpulse.operators.joins import lookup
from forumpulse.schemas import POST_PREFIX
from forumpulse.sinks.tables import BatchLog, MergedTable, merge_by
from forumpulse.streaming.arrivals import build_dedup_stage
from forumpulse.streaming.stages import Stage

# One row per post, or per group of comments with the same author, thread and second, identified by its minimum id.
_ITEM_SCHEMA = {
    "is_post": "boolean",
    "link_id": "string",
    "created_utc": "bigint",
    "subreddit": "string",
    "author": "string",
    "id": "string",
    "copies": "bigint",
}
# Per-thread state: the post's creation time (null until the post arrives) and the number of salt buckets.
_THREAD_SCHEMA = {"link_id": "string", "posted": "bigint", "salts": "bigint"}
_RESPONSE_SCHEMA = {
    "id": "string",
    "subreddit": "string",
    "early_comments": "bigint",
    "early_authors": "bigint",
    "first_reply_seconds": "bigint",
}


class EarlyComments:
    """Tracks each post's comment count, distinct authors and time to first reply within its first ``early_seconds``.

    A plain stream-stream join would keep every comment in state and send a huge thread to a single task. Instead:

    1. Posts and comments are deduplicated and logged.
    2. A running aggregate per thread enriches each comment with its post's creation time, if already known.
    3. Only unmatched comments are buffered in a join, with no watermark because the post may arrive arbitrarily
       late. The join key is salted with one bucket per ``items_per_key`` items in the thread, and the post is
       replicated to every bucket. ``items_per_key`` must not change between runs that use the same folder.
    """

    POST_COLUMNS = ("id", "created_utc", "subreddit")
    COMMENT_COLUMNS = ("id", "created_utc", "link_id", "author")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        early_seconds: int = HOUR,
        items_per_key: int = 20_000,
    ):
        self._checkpoints = f"{folder}/checkpoints"
        self._early_seconds = early_seconds
        self._items_per_key = items_per_key
        self._items = BatchLog(spark, f"{folder}/items", _ITEM_SCHEMA)
        self._placed = BatchLog(
            spark, f"{folder}/placed", {**_ITEM_SCHEMA, **_THREAD_SCHEMA}
        )
        self._responses = MergedTable(
            spark,
            f"{folder}/responses",
            _RESPONSE_SCHEMA,
            merge_by(
                "id",
                subreddit="max",
                early_comments="sum",
                early_authors="sum",
                first_reply_seconds="min",
            ),
        )

    def stages(self, posts: DataFrame, comments: DataFrame) -> list[Stage]:
        tagged_posts = posts.selectExpr(
            "true AS is_post",
            "fetch_no",
            *self.POST_COLUMNS,
            f"concat('{POST_PREFIX}', id) AS link_id",
        )
        tagged_comments = comments.selectExpr(
            "false AS is_post", "fetch_no", *self.COMMENT_COLUMNS
        )
        deliveries = tagged_posts.unionByName(tagged_comments, allowMissingColumns=True)
        return [
            build_dedup_stage(
                deliveries,
                ["is_post", "id"],
                "fetch_no",
                self._log,
                f"{self._checkpoints}/items",
            ),
            Stage(
                self._items_and_threads(),
                self._place,
                f"{self._checkpoints}/threads",
                "update",
            ),
            Stage(
                self._new_facts(),
                self._add,
                f"{self._checkpoints}/responses",
                upkeep=self._responses.compact,
            ),
        ]

    def read(self) -> DataFrame:
        return self._responses.read()

    def _log(self, batch: DataFrame, batch_id: int) -> None:
        grouped = batch.groupBy(
            "is_post", "link_id", "created_utc", "subreddit", "author"
        )
        self._items.append(
            batch_id, grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )

    def _items_and_threads(self) -> DataFrame:
        """Return a stream in which each micro-batch contains its items plus one aggregate row per affected thread."""
        items = self._items.source().stream()
        threads = items.groupBy("link_id").agg(
            F.expr("max(if(is_post, created_utc, NULL)) AS posted"),
            F.ceil(F.count("*") / self._items_per_key).alias("salts"),
        )
        return items.unionByName(threads, allowMissingColumns=True)

    def _place(self, batch: DataFrame, batch_id: int) -> None:
        items = batch.where("salts IS NULL")
        threads = batch.where("salts IS NOT NULL")
        self._placed.append(
            batch_id,
            lookup(
                items.select(*_ITEM_SCHEMA),
                threads.select(*_THREAD_SCHEMA),
                ["link_id"],
            ),
        )

    def _new_facts(self) -> DataFrame:
        """Return a stream with one row per post, per early comment group and per distinct early author of a post."""
        enriched = self._placed.source().stream()
        posts = enriched.where("is_post")
        comments = enriched.where("NOT is_post")
        pending = comments.where("posted IS NULL").selectExpr(
            "* EXCEPT (posted)", "pmod(xxhash64(id), salts) AS salt"
        )
        salted_posts = posts.selectExpr(
            "link_id", "posted", "explode(sequence(0L, salts - 1)) AS salt"
        )
        facts = (
            comments.where("posted IS NOT NULL")
            .unionByName(pending.join(salted_posts, ["link_id", "salt"]).drop("salt"))
            .withColumn("delay", F.expr("created_utc - posted"))
            .where(F.col("delay").between(0, self._early_seconds))
            .selectExpr(
                "link_id",
                "delay",
                "copies",
                "stack(2, 'comments', id, 'author', author) AS (fact, who)",
            )
            .where("who IS NOT NULL")
            .dropDuplicates(["link_id", "fact", "who"])
        )
        return facts.unionByName(
            posts.selectExpr("link_id", "subreddit", "'post' AS fact"),
            allowMissingColumns=True,
        )

    def _add(self, facts: DataFrame, batch_id: int) -> None:
        increments = facts.selectExpr(
            f"substring(link_id, {len(POST_PREFIX) + 1}) AS id",
            "subreddit",
            "if(fact = 'comments', copies, 0) AS early_comments",
            "int(fact = 'author') AS early_authors",
            "delay AS first_reply_seconds",
        )
        self._responses.update(batch_id, increments)
