"""Assign gapless ids in key order without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremart.sources.scratch import materialize


def number_rows(
    rows: DataFrame, order_by: Sequence[str | Column], column: str, after: int = 0
) -> DataFrame:
    """Add ``column`` with sequential ids from ``after`` + 1, sorted by the unique key ``order_by``.

    Rows are range-partitioned and numbered within each partition. Adding the row count of the
    preceding partitions gives the same ids as a global ``row_number``. The sorted rows are
    materialized first, because Spark samples new range bounds each time it evaluates a sort.
    """
    sorted_rows = materialize(
        rows.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    stats = sorted_rows.groupBy("_range").agg(F.min("_position"), F.count("*"))
    offsets = {}
    for partition_id, start, size in sorted(
        stats.collect()
    ):  # one row per shuffle partition
        offsets[partition_id] = after + 1 - start
        after += size
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_id = F.expr(f"_position + array({offsets_sql})[_range]")
    return sorted_rows.withColumn(column, row_id).drop("_range", "_position")


def number_few_rows(
    rows: DataFrame, order_by: Sequence[str], column: str, after: int = 0
) -> DataFrame:
    """Assign the same ids as ``number_rows`` with a global window, for inputs known to be small."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return rows.withColumn(column, row_number.cast("bigint") + after)
