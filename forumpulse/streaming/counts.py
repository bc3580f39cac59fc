"""Live dashboard panels that count comments by hour.

Each comment is counted once, using its first delivery, and is excluded if that delivery has a null body.
Comments count toward their creation hour no matter how late they arrive, so a watermark cannot be used.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.times import HOUR, floor_to_multiple, utc_hour
from forumpulse.model.classifier import IMPORTANT, TextClassifier
from forumpulse.operators.ranking import last_per_key
from forumpulse.schemas import COMMENTS, FEED_SCHEMAS
from forumpulse.sinks.tables import BatchLog, MergedTable, merge_by
from forumpulse.streaming.arrivals import build_dedup_stage
from forumpulse.streaming.stages import Stage

_HOURLY_KEY_SCHEMA = {"subreddit": "string", "hour_start": "timestamp"}


class CommentPanel(ABC):
    """A result table updated incrementally from the comment feed. ``COLUMNS`` lists the required input columns."""

    COLUMNS: tuple[str, ...]
    _result: MergedTable

    def __init__(self, folder: str):
        self._folder = folder

    def stages(self, deliveries_df: DataFrame) -> list[Stage]:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._add(batch_df.where("body IS NOT NULL"), batch_id)

        projected_df = deliveries_df.select("fetch_no", *self.COLUMNS)
        checkpoint = self._checkpoint("comments")
        return [
            build_dedup_stage(
                projected_df,
                ["id"],
                "fetch_no",
                write_batch,
                checkpoint,
                upkeep=self._result.compact,
            )
        ]

    def _checkpoint(self, stage_name: str) -> str:
        return f"{self._folder}/checkpoints/{stage_name}"

    @abstractmethod
    def _add(self, comments_df: DataFrame, batch_id: int) -> None:
        """Write the incremental update for a batch of new comments."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the panel's current results."""


class HourlyCounts(CommentPanel):
    """Counts comments per hour and subreddit. Arrivals after the grace period are counted and logged separately."""

    COLUMNS = ("id", "fetched_at", "created_utc", "subreddit", "author", "body")

    def __init__(self, spark: SparkSession, folder: str, grace_seconds: int = HOUR):
        super().__init__(folder)
        self._grace_seconds = grace_seconds
        self.late = BatchLog(
            spark,
            f"{folder}/late",
            {name: FEED_SCHEMAS[COMMENTS][name] for name in self.COLUMNS},
        )
        self._result = MergedTable(
            spark,
            f"{folder}/counts",
            {**_HOURLY_KEY_SCHEMA, "comments": "bigint", "late_comments": "bigint"},
            merge_by(*_HOURLY_KEY_SCHEMA, comments="sum", late_comments="sum"),
        )

    def _add(self, comments_df: DataFrame, batch_id: int) -> None:
        late_cutoff = F.timestamp_seconds(
            floor_to_multiple("created_utc", HOUR) + HOUR + self._grace_seconds
        )
        is_late = F.col("fetched_at") >= late_cutoff
        self.late.append(batch_id, comments_df.where(is_late))
        increments = {
            "comments": (~is_late).cast("int"),
            "late_comments": is_late.cast("int"),
        }
        self._result.update(
            batch_id,
            comments_df.withColumns(
                {"hour_start": utc_hour("created_utc"), **increments}
            ),
        )

    def read(self) -> DataFrame:
        return self._result.read().select(
            "hour_start", "subreddit", "comments", "late_comments"
        )


class PredictionHistogram(CommentPanel):
    """Scores comments as they arrive and counts important and unimportant predictions per hour."""

    COLUMNS = ("id", "created_utc", "body")

    def __init__(self, spark: SparkSession, folder: str, model: TextClassifier):
        super().__init__(folder)
        self._model = model
        self._result = MergedTable(
            spark,
            f"{folder}/counts",
            {"hour_start": "timestamp", "comments": "bigint", "important": "bigint"},
            merge_by("hour_start", comments="sum", important="sum"),
        )

    def _add(self, comments_df: DataFrame, batch_id: int) -> None:
        increments_df = self._model.score(
            comments_df, "id", "body", ["created_utc"]
        ).select(
            utc_hour("created_utc").alias("hour_start"),
            F.lit(1).alias("comments"),
            (F.col("prediction") == IMPORTANT).cast("int").alias("important"),
        )
        self._result.update(batch_id, increments_df)

    def read(self) -> DataFrame:
        return self._result.read().withColumn(
            "unimportant", F.expr("comments - important")
        )


class ActivitySpikes(CommentPanel):
    """Raises an alert when a subreddit's hourly comment count spikes above its trailing hourly average.

    The first stage logs each batch's hourly counts. The second adds each count to its own hour and to the
    baselines of the following hours, so a late comment can raise one alert and retract another.
    """

    COLUMNS = ("id", "created_utc", "subreddit", "body")
    BASELINE_HOURS = 24

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_comments: int = 5,
        spike_factor: float = 3,
    ):
        super().__init__(folder)
        self._least_comments = min_comments
        self._factor = spike_factor
        self._increments = BatchLog(
            spark, f"{folder}/increments", {**_HOURLY_KEY_SCHEMA, "count": "bigint"}
        )
        self._result = MergedTable(
            spark,
            f"{folder}/alerts",
            {
                **_HOURLY_KEY_SCHEMA,
                "comments": "bigint",
                "baseline": "double",
                "raised": "boolean",
                "version": "bigint",
            },
            lambda alerts_df: last_per_key(
                alerts_df, list(_HOURLY_KEY_SCHEMA), "version"
            ),
        )

    def stages(self, deliveries_df: DataFrame) -> list[Stage]:
        activity_df = (
            self._increments.source()
            .stream()
            .withColumn("ahead", F.expr(f"explode(sequence(0, {self.BASELINE_HOURS}))"))
            .groupBy(
                "subreddit",
                F.expr(
                    f"timestamp_seconds(unix_seconds(hour_start) + ahead * {HOUR}) AS hour_start"
                ),
            )
            .agg(
                F.expr("sum(if(ahead = 0, count, 0)) AS comments"),
                F.expr("sum(if(ahead > 0, count, 0)) AS before"),
            )
        )
        # The body is only checked for null, so strip its text to reduce shuffle size.
        stripped_df = deliveries_df.withColumn(
            "body", F.expr("if(body IS NULL, NULL, '')")
        )
        return [
            *super().stages(stripped_df),
            Stage(activity_df, self._judge, self._checkpoint("alerts"), "update"),
        ]

    def _add(self, comments_df: DataFrame, batch_id: int) -> None:
        hourly_groups = comments_df.groupBy(
            "subreddit", utc_hour("created_utc").alias("hour_start")
        )
        self._increments.append(batch_id, hourly_groups.count())

    def _judge(self, activity_df: DataFrame, batch_id: int) -> None:
        alert_cols = {
            "baseline": F.col("before") / self.BASELINE_HOURS,
            "raised": F.col("comments") * self.BASELINE_HOURS
            > F.col("before") * self._factor,
            "version": F.lit(batch_id),
        }
        self._result.update(
            batch_id,
            activity_df.where(F.col("comments") >= self._least_comments).withColumns(
                alert_cols
            ),
        )

    def read(self) -> DataFrame:
        return (
            self._result.read()
            .where("raised")
            .select(*_HOURLY_KEY_SCHEMA, "comments", "baseline")
        )
