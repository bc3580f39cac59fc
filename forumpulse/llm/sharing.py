"""Broadcast variables for instances of classes defined in this package."""

from __future__ import annotations

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class CachedBroadcast(Generic[Value]):
    """A bounded-size value sent to each executor once. Unlike a plain broadcast, it includes its class definitions.

    Each Python worker deserializes the value once and caches it across tasks.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        cache = self._broadcast.value
        if "packed" in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        """Unpersist the executors' copies. A task that still needs the value fetches it again."""
        self._broadcast.unpersist()
