"""Archive transformations: latest feed item states, legacy index documents and preview images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.times import parse_index_date

_ITEM_KEY = ["kind", "id"]


def get_latest_states(deliveries: DataFrame) -> DataFrame:
    """Return each item's latest state, delivery count, first and last fetch times, and whether ``content`` changed."""
    state_columns = [
        name
        for name in deliveries.columns
        if name not in (*_ITEM_KEY, "fetch_no", "fetched_at")
    ]
    # Compare hashes to avoid shuffling two extra copies of the content.
    content_hash = F.coalesce(F.unhex(F.sha2("content", 256)), F.lit(b""))
    latest_states = (
        deliveries.withColumn("digest", content_hash)
        .groupBy(_ITEM_KEY)
        .agg(
            F.max_by(F.struct(*state_columns), "fetch_no").alias("state"),
            F.expr("min(digest) != max(digest) AS edited"),
        )
    )
    delivery_stats = deliveries.groupBy(_ITEM_KEY).agg(
        F.count_distinct("fetch_no").alias("deliveries"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return latest_states.join(delivery_stats, _ITEM_KEY).select(
        *_ITEM_KEY,
        "state.*",
        "deliveries",
        "first_fetched_at",
        "last_fetched_at",
        "edited",
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Remove duplicates caused by retries from documents with no unique key, and parse their dates.

    ``created_utc`` is parsed to a timestamp and the raw string is kept in ``created_text``. ``accepted`` is
    false when that string is non-null and matches neither of the index's date formats.
    """
    content_columns = [name for name in documents.columns if name != "doc_no"]
    return (
        documents.groupBy(*content_columns)
        .agg(F.min("doc_no").alias("doc_no"), F.count("*").alias("copies"))
        .withColumnRenamed("created_utc", "created_text")
        .withColumn("created_utc", parse_index_date("created_text"))
        .withColumn(
            "accepted", F.expr("created_text IS NULL OR created_utc IS NOT NULL")
        )
    )


def explode_image_variants(posts: DataFrame) -> DataFrame:
    """Return one row per preview image variant: the source as variant 0, followed by its resolutions."""
    images = posts.selectExpr("id", "posexplode(preview.images) AS (place, image)")
    variants = images.selectExpr(
        "id",
        "place + 1 AS image_no",
        "image.id AS image_id",
        "posexplode(concat(array(image.source), coalesce(image.resolutions, array()))) AS (variant_no, picture)",
    )
    return variants.where("picture IS NOT NULL").select(
        "id", "image_no", "variant_no", "image_id", "picture.*"
    )
