"""Join the fact table to its dimensions based on the requested attributes.

Only the dimensions that contain those attributes are joined. An attribute is any column of a
dimension, or one of ``month_start``, ``quarter_start`` and ``year_start``. Calendar fields are
always derived from full_date, because the stored day, month, quarter and year may contradict it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.functions.measures import Measure
from hiremart.functions.periods import (
    CALENDAR_FIELDS,
    GRAINS,
    last_complete_period,
    truncate_to_period,
    shift_period,
)
from hiremart.operators.joins import is_broadcastable, order_large_first, lookup
from hiremart.schema import DIMENSIONS, POSTING_DIMENSIONS
from hiremart.sources.warehouse import Warehouse

# A date or a YYYY-MM-DD string.
DateLike = date | str

_DERIVED_COLUMNS = CALENDAR_FIELDS | {
    f"{grain}_start": truncate_to_period("full_date", grain) for grain in GRAINS
}

DIMENSION_BY_COLUMN = {
    column: dimension
    for dimension in POSTING_DIMENSIONS
    for column in DIMENSIONS[dimension].natural_key + DIMENSIONS[dimension].attributes
} | dict.fromkeys(_DERIVED_COLUMNS, "time")


def select_dimension_attributes(
    wh: Warehouse, attributes: Sequence[str]
) -> dict[str, DataFrame]:
    """Map each required join key to its dimension, projected to that key and ``attributes``."""
    exprs_by_dimension: dict[str, list[str]] = {}
    for name in dict.fromkeys(attributes):
        if name not in DIMENSION_BY_COLUMN:
            raise ValueError(
                f"{name!r} is not one of the attributes {sorted(DIMENSION_BY_COLUMN)}"
            )
        exprs_by_dimension.setdefault(DIMENSION_BY_COLUMN[name], []).append(
            f"{_DERIVED_COLUMNS.get(name, name)} AS {name}"
        )
    return {
        f"{dimension}_id": wh.members(dimension).selectExpr(f"{dimension}_id", *exprs)
        for dimension, exprs in exprs_by_dimension.items()
    }


def is_low_cardinality(wh: Warehouse, attributes: Sequence[str]) -> bool:
    """Check whether ``attributes`` are in one small dimension, which bounds their cardinality."""
    dim_df, *other_dims = select_dimension_attributes(wh, attributes).values()
    return not other_dims and is_broadcastable(dim_df)


def join_dimensions(
    wh: Warehouse, rows: DataFrame, dims: dict[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join fact rows to each of ``dims`` on its id column, salting skewed keys."""
    for key, dim_df in dims.items():
        rows = lookup(
            rows, dim_df, key, how, spread_by=["fact_job_id"], sample_from=wh.fact
        )
    return rows


def star_join(
    wh: Warehouse,
    attributes: Sequence[str],
    how: str = "inner",
    rows: DataFrame | None = None,
) -> DataFrame:
    """Add dimension ``attributes`` to the fact table, or to the given fact ``rows``.

    A posting with an unmatched foreign key is dropped, or kept with nulls if ``how="left"``.
    Dimensions that need a shuffle are joined first, while the rows are still narrow.
    """
    dims = order_large_first(select_dimension_attributes(wh, attributes))
    return join_dimensions(wh, wh.fact if rows is None else rows, dims, how)


def summarize(
    wh: Warehouse,
    group_cols: Sequence[str],
    measures: Sequence[Measure],
    rows: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``measures`` by ``group_cols``, excluding postings with unmatched foreign keys.

    Small dimensions are broadcast and need only a single aggregation. Postings are pre-aggregated
    by join key before a large dimension is joined, so the fact table itself is never shuffled and
    a skewed key, such as a company with a third of all postings, costs no more than any other.
    """
    rows = wh.fact if rows is None else rows
    dims = select_dimension_attributes(
        wh, [name for name in group_cols if name not in rows.columns]
    )
    large_dims = {
        key: dim_df for key, dim_df in dims.items() if not is_broadcastable(dim_df)
    }
    rows = join_dimensions(
        wh, rows, {key: dims[key] for key in dims if key not in large_dims}
    )
    if not large_dims:
        return rows.groupBy(*group_cols).agg(
            *(measure.of_rows() for measure in measures)
        )

    subtotal_keys = [
        *large_dims,
        *(name for name in group_cols if name in rows.columns),
    ]
    rows = rows.groupBy(*subtotal_keys).agg(
        *(measure.of_rows() for measure in measures)
    )
    for key, dim_df in large_dims.items():
        if len(large_dims) == 1:
            rows = rows.join(dim_df, key)
        else:
            # A key can still be skewed, with a subtotal per member of the other large dimension.
            rows = lookup(
                rows, dim_df, key, spread_by=subtotal_keys, sample_from=wh.fact
            )
    return roll_up(rows, group_cols, measures)


def roll_up(
    subtotals: DataFrame,
    group_cols: Sequence[str | Column],
    measures: Sequence[Measure],
) -> DataFrame:
    """Re-aggregate the ``measures`` in ``subtotals`` to a coarser grain."""
    return subtotals.groupBy(*group_cols).agg(
        *(measure.of_subtotals() for measure in measures)
    )


def summarize_by_period(
    wh: Warehouse, group_cols: Sequence[str], grain: str, measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate by ``group_cols`` and ``period``, the first day of a month, quarter or year."""
    period_col = f"{grain}_start"
    return summarize(wh, [*group_cols, period_col], measures).withColumnRenamed(
        period_col, "period"
    )


def is_clustered(wh: Warehouse) -> bool:
    """Check whether ``cluster_warehouse`` added posting_year and posting_date to the fact table."""
    return "posting_year" in wh.fact.columns


def postings_between(
    wh: Warehouse, start: DateLike | Column, end: DateLike | Column
) -> DataFrame:
    """Return the postings dated from ``start`` to ``end`` inclusive, with their full_date.

    In a clustered warehouse the scan prunes partitions by year and skips row groups by date.
    """
    start = F.to_date(F.lit(start))
    end = F.to_date(F.lit(end))
    rows = wh.fact
    if is_clustered(wh):
        rows = rows.filter(F.col("posting_year").between(F.year(start), F.year(end)))
        rows = rows.filter(F.col("posting_date").between(start, end))
    return star_join(wh, ["full_date"], rows=rows).filter(
        F.col("full_date").between(start, end)
    )


def latest_posting_date(wh: Warehouse, rows: DataFrame | None = None) -> date | None:
    """Return the latest posting date in the fact table, or in the given fact ``rows``."""
    time_ids = (wh.fact if rows is None else rows).select("time_id").distinct()
    posting_dates = wh.members("time").join(time_ids, "time_id", "left_semi")
    return posting_dates.agg(F.max("full_date")).first()[0]


def last_complete_periods(
    wh: Warehouse, num_periods: int, grain: str, as_of: DateLike | None = None
) -> DataFrame:
    """Return the postings in the last ``num_periods`` periods that end on or before ``as_of``.

    ``as_of`` defaults to the latest posting date. Each row has its own ``period`` and the range's
    ``last_period``. The range is resolved to a constant first, so that older postings are
    filtered out at the scan.
    """
    last_period = last_complete_period(
        F.lit(as_of or latest_posting_date(wh)).cast("date"), grain
    )
    first_day = shift_period(last_period, grain, 1 - num_periods)
    last_day = F.date_sub(shift_period(last_period, grain, 1), 1)
    return postings_between(wh, first_day, last_day).withColumns(
        {"period": F.trunc("full_date", grain), "last_period": last_period}
    )
