"""Run NumPy and Arrow code in Spark tasks while limiting executor memory growth.

Spark reuses Python workers, and their allocators retain memory that tasks have freed. In a
multi-stage job, each worker would otherwise grow to the combined memory footprint of all stages.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hiremart.session import settings_held

Batches = Iterator[pa.RecordBatch]

# Sending a batch to Python holds several copies of it in memory, all outside the JVM heap.
BATCH_BYTES = 2**21


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits batches sent to Python to about ``BATCH_BYTES``."""
    return settings_held(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def release_memory() -> None:
    """Release this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing worker memory after each task."""

    def wrapper(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(wrapper, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` per ``key`` with ``applyInArrow``, releasing memory after each large group."""

    def wrapper(group: pa.Table) -> pa.Table:
        result = func(group)
        if group.get_total_buffer_size() >= BATCH_BYTES:
            release_memory()
        return result

    return df.groupBy(key).applyInArrow(wrapper, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, for two DataFrames cogrouped by ``key``. Either group may be empty."""

    def wrapper(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        result = func(left_group, right_group)
        if (
            left_group.get_total_buffer_size() + right_group.get_total_buffer_size()
            >= BATCH_BYTES
        ):
            release_memory()
        return result

    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(wrapper, schema)
