"""Trend reports for hiring, salaries and skill demand."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.measures import (
    JOBS,
    POSTINGS,
    SALARY,
    Measure,
    growth,
    salary_columns,
)
from hiremart.functions.periods import GRAINS, truncate_to_period, shift_period
from hiremart.operators.frames import union_all
from hiremart.operators.joins import is_broadcastable
from hiremart.operators.ranking import rank_by, with_group_totals
from hiremart.operators.series import fill_periods, previous
from hiremart.plans.links import recent_skill_counts
from hiremart.plans.star import (
    join_dimensions,
    last_complete_periods,
    latest_posting_date,
    roll_up,
    summarize,
    summarize_by_period,
)
from hiremart.reports.shapes import hiring_trend
from hiremart.reports.skills import skill_demand_over_time
from hiremart.sources.warehouse import WarehouseLike, open_warehouse


def postings_by_year(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Count postings and openings per calendar year, including partial years."""
    return summarize(open_warehouse(spark, warehouse), ["year"], [POSTINGS, JOBS])


def salary_trend(
    spark: SparkSession, warehouse: WarehouseLike, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Return average salary and period-over-period growth by month, quarter and year.

    A period with no salary data has a null average, so its growth and the next period's are null.
    """
    monthly_totals = summarize_by_period(
        open_warehouse(spark, warehouse), [], "month", SALARY
    )
    stack_args = ", ".join(
        f"'{grain}', {truncate_to_period('period', grain)}" for grain in grains
    )
    per_grain = fill_periods(monthly_totals, [], "month").selectExpr(
        f"stack({len(grains)}, {stack_args}) AS (grain, period)",
        "half_cents",
        "n_salaried",
    )
    keys = ["grain", "period"]
    avg_salaries = roll_up(per_grain, keys, SALARY).select(*keys, *salary_columns())
    return (
        avg_salaries.withColumn("previous", previous("avg_salary", ["grain"]))
        .select("*", growth("avg_salary", "previous"))
        .drop("previous")
    )


def skill_demand_trend(
    spark: SparkSession, warehouse: WarehouseLike, grain: str = "month"
) -> DataFrame:
    """Return each skill's posting count, share of all postings and growth for every period."""
    wh = open_warehouse(spark, warehouse)
    # Union in the total posting count as a series with a null skill name. It provides the share
    # denominator and extends the date spine to periods in which no posting lists a skill.
    period_totals = summarize_by_period(wh, [], grain, [Measure("all_postings", "1")])
    counts = union_all([skill_demand_over_time(spark, wh, grain), period_totals])
    series = fill_periods(counts, ["skill_name"], grain)
    can_broadcast = is_broadcastable(wh.members("skill"))
    series = series.withColumn("previous", previous("postings", ["skill_name"]))
    series = with_group_totals(
        series, "all_postings", can_broadcast, in_period=["period"]
    )
    series = series.withColumn("share", F.try_divide("postings", "in_period"))
    return series.filter("skill_name IS NOT NULL").select(
        "skill_name", "period", "postings", "share", growth("postings", "previous")
    )


def hiring_trend_by_industry(
    spark: SparkSession, warehouse: WarehouseLike, grain: str = "month"
) -> DataFrame:
    """Return each industry's openings and period-over-period growth for every period."""
    return hiring_trend(open_warehouse(spark, warehouse), "industry", grain)


def _fastest_growing(
    summary: DataFrame, by: str, measure: str, grain: str, k: int | None
) -> DataFrame:
    """Rank groups by the growth of ``measure`` from the preceding period to ``last_period``."""
    previous_col = f"previous_{measure}"
    periods = {
        previous_col: shift_period("last_period", grain, -1),
        measure: F.col("last_period"),
    }
    period_expr = (
        "year(last_period) AS year" if grain == "year" else "last_period AS period"
    )
    totals = summary.groupBy(by, F.expr(period_expr)).agg(
        *(
            F.sum(F.when(F.col("period") == period, F.col(measure))).alias(name)
            for name, period in periods.items()
        )
    )
    active_groups = totals.dropna(how="all", subset=list(periods)).fillna(
        0, list(periods)
    )
    return rank_by(
        active_groups.select("*", growth(measure, previous_col)), "growth", [by], k
    )


def growing_industries(
    spark: SparkSession,
    warehouse: WarehouseLike,
    grain: str = "year",
    as_of: date | str | None = None,
    k: int | None = 10,
) -> DataFrame:
    """Rank industries by growth in openings between the last two complete periods.

    A period is complete if it ends by ``as_of``, which defaults to the latest posting date.
    A partial period is excluded because it would look like a decline.
    """
    wh = open_warehouse(spark, warehouse)
    if as_of is None:
        companies = {"company_id": wh.members("company").select("company_id")}
        as_of = latest_posting_date(
            wh, join_dimensions(wh, wh.fact, companies, "left_semi")
        )
    postings = last_complete_periods(wh, 2, grain, as_of)
    summary = summarize(wh, ["industry", "period", "last_period"], [JOBS], postings)
    return _fastest_growing(summary, "industry", "jobs", grain, k)


def growing_skills(
    spark: SparkSession,
    warehouse: WarehouseLike,
    grain: str = "year",
    as_of: date | str | None = None,
    k: int | None = 10,
) -> DataFrame:
    """Rank skills by growth in postings between the last two periods complete at ``as_of``."""
    summary = recent_skill_counts(open_warehouse(spark, warehouse), 2, grain, as_of)
    return _fastest_growing(summary, "skill_name", "postings", grain, k)
