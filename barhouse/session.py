"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Without this limit, a file stream launches a separate listing task for each new file.
PARTITION_DISCOVERY_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"
}

# These defaults do not affect results, and apply only where the cluster has not set a value.
RECOMMENDED_SETTINGS = {
    **PARTITION_DISCOVERY_SETTINGS,
    # File open overhead dominates small writes, so parallelize even those across tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.session.timeZone": "UTC",
}

# Static settings that can only be set at application startup.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    app_name: str = "barhouse",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with `settings`, using the recommended defaults for unset keys."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    _apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


def _apply_default_settings(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
