"""Streaming term statistics for live panels: running totals, sliding-window rankings and bounded daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.english import STOP_WORDS
from forumpulse.functions.text import tokens
from forumpulse.functions.times import HOUR, floor_to_multiple, utc_day
from forumpulse.operators.bags import term_counts
from forumpulse.operators.ranking import PANEL_SIZE, top_per_group
from forumpulse.operators.sketches import HEAVY_HITTERS_SCHEMA, merge_heavy_hitters
from forumpulse.operators.terms import document_counts, rank_by_frequency
from forumpulse.schemas import COMMENTS
from forumpulse.sinks.tables import BatchLog, MergedTable, merge_by
from forumpulse.streaming.counts import CommentPanel
from forumpulse.streaming.indexing import ConsumerOptions, TopicConsumer
from forumpulse.streaming.stages import Stage

_TERM_COUNT_SCHEMA = {"term": "string", "documents": "bigint"}


class TermTotals(TopicConsumer):
    """Maintains the comment index's per-token statistics directly from the comments topic."""

    KIND = COMMENTS

    def __init__(
        self, spark: SparkSession, folder: str, options: ConsumerOptions | None = None
    ):
        super().__init__(spark, folder, options)
        self._totals = MergedTable(
            spark,
            f"{folder}/totals",
            {
                "token": "string",
                "documents": "bigint",
                "occurrences": "bigint",
                "first_created": "timestamp",
                "last_created": "timestamp",
            },
            merge_by(
                "token",
                documents="sum",
                occurrences="sum",
                first_created="min",
                last_created="max",
            ),
        )

    def _accept(self, documents: DataFrame, batch_id: int, size: int) -> None:
        counts = term_counts(documents, tokens("body"), ["created_utc"]).where(
            "term IS NOT NULL"
        )
        created = F.timestamp_seconds("created_utc")
        stat_columns = {
            "token": F.col("term"),
            "documents": F.lit(1),
            "first_created": created,
            "last_created": created,
        }
        self._totals.update(batch_id, counts.withColumns(stat_columns))

    def _keep_up(self) -> None:
        self._totals.compact()

    def read(self) -> DataFrame:
        return self._totals.read()


class TrendingTerms(CommentPanel):
    """Ranks the top terms in each sliding window of creation time, excluding stop words.

    The first stage logs each batch's counts per slide; the second keeps every window's totals in the state store.
    Counts only increase, so a window's new ranking can be derived from its previous ranking and the updated totals.
    """

    COLUMNS = ("id", "created_utc", "body")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_hours: int = 6,
        slide_hours: int = 2,
        size: int = PANEL_SIZE,
    ):
        if slide_hours < 1 or window_hours < slide_hours or window_hours % slide_hours:
            raise ValueError("a window must last a whole number of slides")
        super().__init__(folder)
        self._window_hours = window_hours
        self._slide_hours = slide_hours
        self._size = size
        self._increments = BatchLog(
            spark,
            f"{folder}/increments",
            {"slide_start": "timestamp", **_TERM_COUNT_SCHEMA},
        )
        self._result = MergedTable(
            spark,
            f"{folder}/rankings",
            {"window_start": "timestamp", "rank": "int", **_TERM_COUNT_SCHEMA},
            self._rerank,
        )

    def stages(self, deliveries: DataFrame) -> list[Stage]:
        window = F.window(
            "slide_start", f"{self._window_hours} hours", f"{self._slide_hours} hours"
        )
        totals = (
            self._increments.source()
            .stream()
            .select(window.start.alias("window_start"), *_TERM_COUNT_SCHEMA)
            .groupBy("window_start", "term")
            .agg(F.sum("documents").alias("documents"))
        )
        ranking_stage = Stage(
            totals,
            self._store,
            self._checkpoint("rankings"),
            "update",
            prepare=self._best,
        )
        return [*super().stages(deliveries), ranking_stage]

    def _add(self, comments: DataFrame, batch_id: int) -> None:
        slide_start = F.timestamp_seconds(
            floor_to_multiple("created_utc", self._slide_hours * HOUR)
        )
        counts = document_counts(
            comments.withColumn("slide_start", slide_start),
            tokens("body"),
            ["slide_start"],
        )
        self._increments.append(
            batch_id, counts.where(~F.col("term").isin(*STOP_WORDS))
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        self._result.update(batch_id, updates)

    def _best(self, totals: DataFrame) -> DataFrame:
        return rank_by_frequency(totals, ["window_start"], self._size)

    def _rerank(self, rankings: DataFrame) -> DataFrame:
        return self._best(merge_by("window_start", "term", documents="max")(rankings))

    def read(self) -> DataFrame:
        return self._result.read().selectExpr(
            "window_start", "rank", "term AS token", "documents AS comments"
        )


class DailyHeavyHitters(CommentPanel):
    """Estimates each UTC day's top terms from a heavy-hitters sketch of at most ``capacity`` terms."""

    COLUMNS = ("id", "created_utc", "body")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        capacity: int = 1000,
        size: int = PANEL_SIZE,
    ):
        super().__init__(folder)
        self._size = size
        self.summaries = self._result = MergedTable(
            spark,
            f"{folder}/summaries",
            {"day": "date", **HEAVY_HITTERS_SCHEMA},
            lambda summaries: merge_heavy_hitters(summaries, ["day"], capacity),
        )

    def _add(self, comments: DataFrame, batch_id: int) -> None:
        counts = document_counts(
            comments.withColumn("day", utc_day("created_utc")), tokens("body"), ["day"]
        )
        self.summaries.update(
            batch_id,
            counts.selectExpr("*", "documents AS credit", "documents AS estimate"),
        )

    def read(self) -> DataFrame:
        top_terms = top_per_group(
            self.summaries.read(), ["day"], [F.desc("estimate"), "term"], self._size
        )
        return top_terms.selectExpr("day", "rank", "term AS token", "estimate")
