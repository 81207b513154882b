"""Helpers for creating a Spark session or working with a caller-provided one."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Makes Spark read nanosecond timestamps as longs, which the library converts back to timestamps.
NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    NANOS_AS_LONG: "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BUCKETS_PER_PARTITION = 4

_overrides: dict[tuple[SparkSession, str, str], tuple[str | None, int]] = {}
_overrides_lock = Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings. The library also works with any other."""
    builder = SparkSession.builder.appName("lapsewise")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block.

    Threads may set the same value concurrently; the last one to exit restores the previous value.
    """
    override = (spark, key, value)
    with _overrides_lock:
        previous, ref_count = _overrides.get(override) or (spark.conf.get(key, None), 0)
        _overrides[override] = (previous, ref_count + 1)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            previous, ref_count = _overrides.pop(override)
            if ref_count > 1:
                _overrides[override] = (previous, ref_count - 1)
            elif previous is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)


def get_shuffle_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets needed to spread rows evenly across shuffle tasks."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return BUCKETS_PER_PARTITION * max(
        partitions, spark.sparkContext.defaultParallelism
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Each action inherits the caller's job group, scheduler pool and context variables.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
