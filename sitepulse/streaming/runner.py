"""Helpers to run a streaming query to the end of the available input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}
EVERY_5_SECONDS = {"processingTime": "5 seconds"}


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def large_state(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, in ``partitions`` parts if given.

    A started query keeps its own copy of the session's settings, so they are
    restored afterwards.
    """
    own = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    if partitions:
        own["spark.sql.shuffle.partitions"] = str(partitions)
    previous = {key: spark.conf.get(key) for key in own}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an ``availableNow`` query has drained its input.

    Raises the query's failure, if any, so a failed stream is never mistaken
    for an empty one.
    """
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if timeout_s and not finished:
        query.stop()
        raise TimeoutError(f"stream {query.id} did not finish within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise error
