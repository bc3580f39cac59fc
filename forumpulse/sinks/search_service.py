"""Send documents to an external search service as requests in the common bulk API format.

The service upserts documents by index and id, so it is safe to resend a batch after a
failure.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.files import StoragePath
from forumpulse.functions.times import OFFSET_FORMAT, offset_text
from forumpulse.operators.ranking import last_per_key
from forumpulse.schemas import COMMENTS, POSTS

MAX_DOCUMENTS_PER_REQUEST = 1000

_TEXT_MAPPING = {"type": "text"}
_DATE_MAPPING = {"type": "date", "format": f"{OFFSET_FORMAT}||yyyy-MM-dd HH:mm:ss"}
# Field mappings per index. Each index is named after its document kind.
FIELD_MAPPINGS = {
    COMMENTS: {
        "created_utc": _DATE_MAPPING,
        "subreddit": _TEXT_MAPPING,
        "author": _TEXT_MAPPING,
        "body": _TEXT_MAPPING,
        "prediction": {"type": "float"},
        "words": _TEXT_MAPPING,
    },
    POSTS: {
        "created_utc": _DATE_MAPPING,
        "title": _TEXT_MAPPING,
        "url": _TEXT_MAPPING,
        "subreddit": _TEXT_MAPPING,
        "id": _TEXT_MAPPING,
    },
}


class SearchService(Protocol):
    def declare(self, index: str, field_mappings: dict[str, dict]) -> None:
        """Create the index if it does not exist."""

    def send(self, index: str, documents: DataFrame) -> None:
        """Send rows of ``id`` and JSON ``document`` from the executors."""


def to_search_documents(documents: DataFrame, kind: str, time_zone: str) -> DataFrame:
    """Convert index rows to ``id`` and JSON ``document``, with explicit nulls and timestamps in ``time_zone``."""
    localized_df = documents.withColumn(
        "created_utc", offset_text(F.unix_seconds("created_utc"), time_zone)
    )
    document = F.to_json(F.struct(*FIELD_MAPPINGS[kind]), {"ignoreNullFields": "false"})
    return localized_df.select(
        F.coalesce("id", "doc_id").alias("id"), document.alias("document")
    )


@dataclass(frozen=True)
class BulkRequestDirectory:
    """A file-based search sink with one folder and ``_mapping.json`` per index, and one file per bulk request.

    A request has at most ``request_size`` documents, each preceded by an action line with its index and id. Requests
    apply in ``delivery`` folder number order. Each index supports only one writer at a time.
    """

    spark: SparkSession
    path: str
    request_size: int = MAX_DOCUMENTS_PER_REQUEST
    _last_delivery: dict[str, int] = field(default_factory=dict, init=False)

    def __post_init__(self) -> None:
        if self.request_size < 1:
            raise ValueError(
                f"the request size must be at least 1, got {self.request_size}"
            )

    def declare(self, index: str, field_mappings: dict[str, dict]) -> None:
        mapping = json.dumps({"mappings": {"properties": field_mappings}}, indent=2)
        (self._folder_of(index) / "_mapping.json").publish(
            lambda staging: staging.write_text(mapping)
        )

    def send(self, index: str, documents: DataFrame) -> None:
        action = F.to_json(
            F.struct(
                F.struct(F.lit(index).alias("_index"), F.col("id").alias("_id")).alias(
                    "index"
                )
            )
        )
        writer = documents.select(F.concat_ws("\n", action, "document")).write
        folder = self._folder_of(index)
        self._last_delivery[index] = 1 + (
            self._last_delivery.get(index) or max(folder.numbers("delivery"), default=0)
        )
        delivery_path = folder / f"delivery={self._last_delivery[index]}"
        delivery_path.publish(
            lambda staging: writer.option("maxRecordsPerFile", self.request_size).text(
                staging.path
            )
        )

    def received(self, index: str) -> DataFrame:
        """Return the latest ``document`` for each ``id`` across all requests written to the index."""
        reader = self.spark.read.schema("value string, delivery bigint")
        lines = reader.text(self._folder_of(index).path, wholetext=True).withColumn(
            "lines", F.split("value", "\n")
        )
        actions, documents = (
            f"filter(lines, (line, place) -> place % 2 = {parity})" for parity in (0, 1)
        )
        entries = lines.selectExpr(
            "delivery",
            f"inline(arrays_zip({actions}, {documents})) AS (action, document)",
        )
        keyed_df = entries.dropna().select(
            F.get_json_object("action", "$.index._id").alias("id"),
            "document",
            "delivery",
        )
        return last_per_key(keyed_df, ["id"], "delivery").drop("delivery")

    def _folder_of(self, index: str) -> StoragePath:
        return StoragePath(self.spark, self.path) / index
