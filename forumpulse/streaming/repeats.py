"""Deduplicate deliveries in the live feeds using bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.times import HOUR
from forumpulse.operators.ranking import last_per_key
from forumpulse.operators.scans import with_preceding_max
from forumpulse.sinks.tables import BatchLog, MergedTable
from forumpulse.streaming.stages import Stage

_ITEM_KEY_COLUMNS = ["kind", "id"]
_LAST_SEEN_SCHEMA = {
    "kind": "string",
    "id": "string",
    "fetch_no": "bigint",
    "fetched_at": "timestamp",
}
_EMITTED_SCHEMA = {
    "kind": "string",
    "fetch_no": "bigint",
    "id": "string",
    "subreddit": "string",
    "fetched_at": "timestamp",
    "created_utc": "bigint",
    "score": "bigint",
}


def _get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    return last_per_key(
        deliveries.select(*_LAST_SEEN_SCHEMA), _ITEM_KEY_COLUMNS, "fetch_no"
    )


class DeliveryDeduplicator:
    """Emits a delivery unless the same item was delivered within the last ``ttl_seconds``.

    Every delivery, emitted or not, resets its item's TTL. ``dropDuplicatesWithinWatermark`` is unsuitable because
    it measures from the first delivery and only guarantees a minimum deduplication window.

    State eviction is driven by ``fetched_at``. The result is independent of batch boundaries as long as no delivery's
    ``fetched_at`` is more than ``lateness_seconds`` before the minimum ``fetched_at`` of an earlier batch.
    """

    COLUMNS = ("id", "subreddit", "fetched_at", "created_utc", "score")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ttl_seconds: int = HOUR,
        lateness_seconds: int = 600,
    ):
        self._folder = folder
        self._memory_micros = ttl_seconds * 1_000_000
        self._kept_micros = (ttl_seconds + lateness_seconds) * 1_000_000
        self.emitted = BatchLog(spark, f"{folder}/emitted", _EMITTED_SCHEMA)
        self.remembered = MergedTable(
            spark, f"{folder}/remembered", _LAST_SEEN_SCHEMA, _get_latest_deliveries
        )

    def stages(self, deliveries: DataFrame) -> list[Stage]:
        rows = deliveries.select(*_EMITTED_SCHEMA)
        return [
            Stage(
                rows,
                self._write,
                f"{self._folder}/checkpoint",
                prepare=lambda batch: batch.distinct(),
            )
        ]

    def read(self) -> DataFrame:
        return self.emitted.read()

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        state = self.remembered.read(before=batch_id)
        # A duplicate of a delivery from an earlier batch sorts directly after the original's state row.
        seen = batch.withColumn("is_new", F.lit(True)).unionByName(
            state, allowMissingColumns=True
        )
        delivery = F.struct("fetch_no", "fetched_at")
        scanned = with_preceding_max(
            seen, "preceding", delivery, _ITEM_KEY_COLUMNS, ["fetch_no", "is_new"]
        )
        gap = F.unix_micros("fetched_at") - F.unix_micros("preceding.fetched_at")
        self.emitted.append(
            batch_id,
            scanned.where(
                F.col("is_new") & (gap.isNull() | (gap > self._memory_micros))
            ),
        )
        self.remembered.replace(
            batch_id, _get_latest_deliveries(self._still_recent(seen, batch))
        )

    def _still_recent(self, seen: DataFrame, batch: DataFrame) -> DataFrame:
        """Evict rows too old to affect later batches. The cutoff is computed per feed, since one feed may lag."""
        for kind, earliest in (
            batch.groupBy("kind").agg(F.min(F.unix_micros("fetched_at"))).collect()
        ):
            seen = seen.where(
                (F.col("kind") != kind)
                | (F.unix_micros("fetched_at") >= earliest - self._kept_micros)
            )
        return seen
