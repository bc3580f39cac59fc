"""Spark session setup and library-specific tuning settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that users can override through the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that may be broadcast.
BROADCAST_BYTES = Setting("spark.forumpulse.broadcastBytes", 64 << 20)
# A join key with more rows than this is salted across several tasks.
HOT_KEY_ROWS = Setting("spark.forumpulse.hotKeyRows", 2_000_000)
# Only the N most frequent hot keys are salted. Any other key accounts for less than 1/N of the rows.
MAX_HOT_KEYS = Setting("spark.forumpulse.mostHotKeys", 1_000_000)
# Salt buckets per join key in a stream. Key skew cannot be measured in advance, so every key is salted.
STREAM_SALTS = Setting("spark.forumpulse.streamSalts", 32)
# Minimum number of micro-batches used to replay stored history.
REPLAY_BATCHES = Setting("spark.forumpulse.replayBatches", 2)
# Maximum number of distinct scores allowed in training; each is a class with a weight for every term.
MAX_CLASSES = Setting("spark.forumpulse.mostClasses", 1000)

# Use the last value of a duplicate key in a JSON object. Without this, Spark treats the object as malformed.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Text costs far more CPU per shuffled byte than Spark's default of 1 MB per task assumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Above the default of 32 input folders, Spark runs a listing job with one task per folder in every micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    **JSON_SETTINGS,
}


def build_session(
    app_name: str = "forumpulse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. Any session with :data:`JSON_SETTINGS` gives the same results."""
    startup_settings = {
        "spark.ui.enabled": "false",
        # Recording a Python call site per column expression adds up to a second to each micro-batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(settings or {}),
    }
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings)
        .getOrCreate()
    )
    set_defaults(spark, _SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the settings for the rest of the session, skipping any that the user has already configured."""
    for key, value in get_unset_settings(spark, settings).items():
        spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the subset of ``settings`` that the user has not configured."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override settings for the duration of a block, then restore their previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
