"""Spark session configuration and concurrent execution of independent steps."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Tuning only: every job returns the same rows in a session without these.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}

_STARTUP_SETTINGS = {
    # PySpark otherwise records a call site for every Column, which slows plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[int, str]] = Counter()
_original_settings: dict[tuple[int, str], str | None] = {}


def get_session(
    app_name: str = "hiremart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, then apply any unset recommended settings."""
    startup_settings = _STARTUP_SETTINGS | dict(settings or {})
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings)
        .getOrCreate()
    )
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session with the configuration of ``spark``, overridden by ``settings``."""
    clone = spark.newSession()
    for name, value in (
        spark.conf.getAll | dict(settings)
    ).items() - clone.conf.getAll.items():
        clone.conf.set(name, value)
    return clone


@contextmanager
def settings_held(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``. If contexts overlap, the last to exit restores them."""
    with _lock:
        for name, value in settings.items():
            _original_settings.setdefault((id(spark), name), spark.conf.get(name, None))
            _setting_ref_counts[id(spark), name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            for name in settings:
                _setting_ref_counts[id(spark), name] -= 1
                if _setting_ref_counts[id(spark), name]:
                    continue
                del _setting_ref_counts[id(spark), name]
                if (
                    original_value := _original_settings.pop((id(spark), name))
                ) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 16
) -> list[T]:
    """Run independent steps as concurrent Spark jobs, and return their results in order.

    This improves cluster utilization on small tables. Each step inherits the caller's job group
    and scheduler pool. If a step fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
