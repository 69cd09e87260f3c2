"""Helpers for configuring Spark sessions and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, which prevents row group skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Late data is never dropped, so streaming state is kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let AQE use a shuffled hash join, which avoids sorting the large side, when every build-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A nightly run compiles more plans than the default cache size of 100, and the three feeds share many of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    name: str = "hazeline", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, overridden by ``conf``. The config doesn't affect results."""
    return (
        SparkSession.builder.appName(name)
        .config(map=RECOMMENDED_CONF | (conf or {}))
        .getOrCreate()
    )


def set_conf_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a config value unless the session already sets it. Intended for options that don't affect results."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def clone_session(spark: SparkSession, conf_overrides: dict[str, str]) -> SparkSession:
    """Clone ``spark`` and apply ``conf_overrides`` to the clone, so they don't affect concurrent jobs."""
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if session.conf.get(key, None) != value
    }
    for key, value in (inherited_conf | conf_overrides).items():
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    Tasks from one action can use executors that another leaves idle. All actions run to completion
    before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
