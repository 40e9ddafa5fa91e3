"""Ranks and shares over aggregated data, with deterministic ordering of ties and nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremart.operators.joins import lookup
from hiremart.operators.numbering import number_rows
from hiremart.sources.scratch import materialize


def rank_by(
    rows: DataFrame,
    measure: str | Column,
    tiebreakers: Sequence[str],
    k: int | None = None,
    within: Sequence[str] = (),
    few: bool = False,
) -> DataFrame:
    """Add a 1-based ``rank`` by ``measure`` descending, then ``tiebreakers`` ascending, nulls last.

    With ``k``, only the top k ranks are kept, and each task takes its local top k per group before
    the shuffle. A global ranking is sorted and numbered in parallel, unless the caller sets
    ``few`` because the input is known to be small.
    """
    order = [
        F.desc_nulls_last(measure),
        *(F.asc_nulls_last(column) for column in tiebreakers),
    ]
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    if within:
        ranked = rows.withColumn("rank", rank)
        return ranked if k is None else ranked.filter(F.col("rank") <= k)
    if k is not None:
        return rows.orderBy(*order).limit(k).withColumn("rank", rank)
    if few:
        return rows.withColumn("rank", rank)
    return number_rows(rows, order, "rank").withColumn(
        "rank", F.col("rank").cast("int")
    )


def round_for_ranking(measure: str, decimals: int) -> Column:
    """Return a sort key for ``measure`` that ties values equal to ``decimals`` decimal places."""
    return F.expr(f"rint({measure} * 1e{decimals})")


def with_group_totals(
    summary: DataFrame, measure: str, few: bool, **within: Sequence[str]
) -> DataFrame:
    """Add a column per ``within`` entry with the sum of ``measure`` grouped by that entry's keys.

    A window processes each group in a single task, so it is used only if the caller sets ``few``
    because groups are known to be small. Otherwise the totals are aggregated and joined back, with
    large groups spread across tasks. Null keys are grouped like any other value.
    """
    if few:
        windows = {name: Window.partitionBy(*keys) for name, keys in within.items()}
        return summary.withColumns(
            {name: F.sum(measure).over(w) for name, w in windows.items()}
        )
    rows = materialized = materialize(summary)
    for name, keys in within.items():
        group_key = F.struct(*keys).alias("_group")
        totals = materialize(
            materialized.groupBy(group_key).agg(F.sum(measure).alias(name))
        )
        rows = rows.select("*", group_key)
        key_rows = materialized.select(group_key)
        rows = lookup(
            rows, totals, "_group", spread_by=summary.columns, sample_from=key_rows
        )
        rows = rows.drop("_group")
    return rows


def with_lag(
    rows: DataFrame, measure: str, order: Sequence[Column], few: bool
) -> DataFrame:
    """Add ``preceding``, the previous row's ``measure``. ``order`` must not have ties.

    A single-partition window is used only if the caller sets ``few`` for a known small input.
    """
    if few:
        return rows.withColumn("preceding", F.lag(measure).over(Window.orderBy(*order)))
    numbered = number_rows(rows, order, "_place")
    lagged = numbered.selectExpr("_place + 1 AS _place", f"{measure} AS preceding")
    return numbered.join(lagged, "_place", "left").drop("_place")


def with_global_aggregates(summary: DataFrame, **aggregates: Column) -> DataFrame:
    """Add the struct ``overall`` to every row, holding ``aggregates`` of the whole summary.

    Uses a scalar subquery, because an unpartitioned window would move all rows to a single task.
    """
    fields = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    # Prevent column pruning, so the subquery's shuffle matches the summary's and Spark reuses it.
    pruning_guard = F.max(F.hash(*summary.columns)).alias("_every_column")
    return summary.withColumn(
        "overall", summary.agg(F.struct(*fields, pruning_guard)).scalar()
    )
