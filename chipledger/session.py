"""Spark session setup and concurrent execution of independent steps."""

from __future__ import annotations

import contextvars
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings never affect results; they only improve performance or reduce output.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One load runs more plans than the default cache holds, and a stream repeats them every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Listing a few years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` provides it."""
    builder = SparkSession.builder.appName("chipledger")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for Python tasks, unless one is already configured.

    The setting is not restored, because Spark reads it only when a DataFrame is evaluated.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, without overriding user-configured values."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Concurrently run steps that write to different tables, and return their results.

    Each step inherits the caller's job group and scratch scope. If a step fails, its exception is
    raised after all steps finish, so no writes are in flight when the caller retries.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_properties(step))
            for step in steps
        ]
    return [future.result() for future in futures]
