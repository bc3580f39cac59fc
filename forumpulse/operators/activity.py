"""Activity metrics: date histograms, subreddit totals and top threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.times import (
    DISPLAY_ZONE,
    HOUR,
    floor_divide,
    local_day,
    local_midnight,
    utc_day,
)
from forumpulse.operators.ranking import PANEL_SIZE, top_per_group
from forumpulse.schemas import COMMENTS, POST_PREFIX, POSTS

# Fill gaps in chunks of this many hours so that an outlier timestamp cannot create an oversized array.
_GAP_FILL_CHUNK_HOURS = 10_000


def hourly_series(documents: DataFrame, series_column: str) -> DataFrame:
    """Return ``documents`` and ``running_total`` per series and UTC hour, gap-filled from first to last document."""
    counts = documents.groupBy(
        series_column, floor_divide("created_utc", HOUR).alias("busy_hour")
    ).count()
    # Each window partition has one row per non-empty hour, so its size is bounded by the time range.
    series_window = Window.partitionBy(series_column).orderBy("busy_hour")
    spans = counts.withColumns(
        {
            "running_total": F.sum("count").over(series_window),
            "last_hour": F.coalesce(
                F.lead("busy_hour").over(series_window) - 1, "busy_hour"
            ),
        }
    )
    return (
        spans.withColumn(
            "first_hour",
            F.expr(f"explode(sequence(busy_hour, last_hour, {_GAP_FILL_CHUNK_HOURS}))"),
        )
        .withColumn(
            "hour",
            F.expr(
                f"explode(sequence(first_hour, least(last_hour, first_hour + {_GAP_FILL_CHUNK_HOURS - 1})))"
            ),
        )
        .selectExpr(
            series_column,
            f"timestamp_seconds(hour * {HOUR}) AS hour_start",
            "if(hour = busy_hour, count, 0) AS documents",
            "running_total",
        )
    )


def local_daily_counts(comments: DataFrame, time_zone: str = DISPLAY_ZONE) -> DataFrame:
    """Count comments and distinct authors per subreddit and local day, and include the day's start and length."""
    counts = comments.groupBy(
        "subreddit", local_day("created_utc", time_zone).alias("local_day")
    ).agg(F.count("*").alias("comments"), F.count_distinct("author").alias("authors"))
    start = local_midnight("local_day", time_zone)
    end = local_midnight(F.date_add("local_day", 1), time_zone)
    day_hours = (F.unix_seconds(end) - F.unix_seconds(start)) / HOUR
    return counts.select(
        "subreddit",
        "local_day",
        start.alias("day_start"),
        day_hours.cast("int").alias("day_hours"),
        "comments",
        (F.col("comments") / day_hours).alias("comments_per_hour"),
        "authors",
    )


def subreddit_totals(documents: DataFrame) -> DataFrame:
    """Return post, comment and author counts, average comment score and active period per subreddit."""
    is_comment = F.col("kind") == COMMENTS
    post_count = F.count_if(F.col("kind") == POSTS)
    comment_count = F.count_if(is_comment)
    return documents.groupBy("subreddit").agg(
        post_count.alias("posts"),
        comment_count.alias("comments"),
        F.count_distinct("author").alias("authors"),
        F.try_divide(comment_count, post_count).alias("comments_per_post"),
        F.avg(F.when(is_comment, F.col("score"))).alias("avg_comment_score"),
        F.timestamp_seconds(F.min("created_utc")).alias("first_created"),
        F.timestamp_seconds(F.max("created_utc")).alias("last_created"),
    )


def top_threads_by_day(
    comments: DataFrame, posts: DataFrame, size: int = PANEL_SIZE
) -> DataFrame:
    """Return the most commented threads per UTC day, with the post's title and subreddit where available."""
    counts = (
        comments.where("link_id IS NOT NULL")
        .groupBy(utc_day("created_utc").alias("day"), "link_id")
        .agg(
            F.count("*").alias("comments"), F.count_distinct("author").alias("authors")
        )
    )
    post_info = posts.selectExpr(
        f"concat('{POST_PREFIX}', id) AS link_id",
        "true AS post_known",
        "title",
        "subreddit",
    )
    return (
        top_per_group(counts, ["day"], [F.desc("comments"), "link_id"], size)
        .join(post_info, "link_id", "left")
        .fillna({"post_known": False})
        .select(
            "day",
            "rank",
            "link_id",
            "comments",
            "authors",
            "post_known",
            "title",
            "subreddit",
        )
    )
