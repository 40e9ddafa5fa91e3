"""Scale the shuffle partition count with the data to keep the rows per task bounded.

Adaptive query execution coalesces small partitions but never splits those of a sort or an
aggregation. With a fixed count, tasks need ever more memory and eventually spill all their input.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from hiremart.operators.joins import is_broadcastable, shuffle_partitions
from hiremart.session import clone_session, settings_held

ROWS_PER_TASK = 1_000_000

_SCAN_TASKS = "spark.sql.files.minPartitionNum"


def estimate_partitions(rows: DataFrame, copies: float = 1) -> int:
    """Estimate the partition count for ``copies`` times the materialized ``rows``.

    The result is never below the session's shuffle partition count.
    """
    needed = (
        0
        if is_broadcastable(rows)
        else math.ceil(rows.count() * copies / ROWS_PER_TASK)
    )
    return max(needed, shuffle_partitions(rows.sparkSession))


def scaled_shuffle_partitions(
    rows: DataFrame, copies: float = 1
) -> AbstractContextManager:
    """Return a context manager that sets the shuffle partitions from ``estimate_partitions``."""
    partitions = str(estimate_partitions(rows, copies))
    return settings_held(
        rows.sparkSession, {"spark.sql.shuffle.partitions": partitions}
    )


def read_split_by_row_count(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Load files with ``read``, sizing the input splits by row count.

    Spark splits files by bytes. Ids compress so well that one split can hold tens of millions of
    rows, all of which a task buffers when it shuffles them into many partitions.
    """
    rows = read(spark)
    if is_broadcastable(rows):
        return rows
    min_splits = int(
        spark.conf.get(_SCAN_TASKS, None) or spark.sparkContext.defaultParallelism
    )
    session = clone_session(
        spark, {_SCAN_TASKS: str(max(estimate_partitions(rows), min_splits))}
    )
    # A scan uses its own session's split settings, while a union runs in its first input's session.
    return rows.limit(0).union(read(session))
