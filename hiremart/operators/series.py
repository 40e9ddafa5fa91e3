"""Operators that turn per-period aggregates into gap-free time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremart.functions.periods import months_in, shift_period
from hiremart.operators.ranking import with_global_aggregates


def fill_periods(
    summary_df: DataFrame, group_cols: Sequence[str], grain: str
) -> DataFrame:
    """Fill missing periods so that every group covers the full period range of ``summary_df``.

    ``summary_df`` has one row per group and ``period``. Its other columns are totals, which are 0
    in the added rows. Each row generates the missing periods after it, and a group's first row
    also generates those before it, which avoids joining to a grid of groups and periods.
    """
    period_window = Window.partitionBy(*group_cols).orderBy("period")
    gap_end = shift_period(F.lead("period").over(period_window), grain, -1)
    spans = with_global_aggregates(
        summary_df, first=F.min("period"), last=F.max("period")
    ).withColumns(
        {
            "_first": F.nvl2(
                F.lag("period").over(period_window), "period", "overall.first"
            ),
            "_last": F.coalesce(gap_end, "overall.last"),
        }
    )
    step = F.expr(f"INTERVAL {months_in(grain)} MONTH")
    measure_cols = [
        name for name in summary_df.columns if name not in (*group_cols, "period")
    ]
    return spans.withColumn(
        "_period", F.explode(F.sequence("_first", "_last", step))
    ).selectExpr(
        *group_cols,
        "_period AS period",
        *(f"IF(_period = period, {name}, 0) AS {name}" for name in measure_cols),
    )


def previous(measure: str, group_cols: Sequence[str] = ()) -> Column:
    """Lag ``measure`` by one period per group of a gap-filled series; null in the first period."""
    return F.lag(measure).over(Window.partitionBy(*group_cols).orderBy("period"))
