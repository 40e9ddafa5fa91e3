"""Aggregation and ranking helpers shared by multiple reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.measures import JOBS, POSTINGS, SALARY, growth, salary_columns
from hiremart.operators.frames import union_all
from hiremart.operators.ranking import rank_by, with_group_totals
from hiremart.operators.series import fill_periods, previous
from hiremart.plans.links import join_by_posting
from hiremart.plans.star import (
    is_low_cardinality,
    star_join,
    summarize,
    summarize_by_period,
)
from hiremart.sources.warehouse import Warehouse


def average_pay(wh: Warehouse, by: Sequence[str]) -> DataFrame:
    """Return ``avg_salary`` and ``n_salaried`` per group."""
    return summarize(wh, by, SALARY).select(*by, *salary_columns())


def pay_ranking(wh: Warehouse, by: Sequence[str], k: int | None) -> DataFrame:
    """Rank groups by ``avg_salary``."""
    return rank_by(
        average_pay(wh, by), "avg_salary", by, k, few=is_low_cardinality(wh, by)
    )


def jobs_ranking(wh: Warehouse, by: str, k: int | None) -> DataFrame:
    """Rank groups by number of openings."""
    return rank_by(
        summarize(wh, [by], [JOBS]), "jobs", [by], k, few=is_low_cardinality(wh, [by])
    )


def jobs_breakdown(wh: Warehouse, parent_keys: Sequence[str], by: str) -> DataFrame:
    """Return openings per ``parent_keys`` and ``by``, with their ``share`` of the parent total."""
    subtotals = summarize(wh, [*parent_keys, by], [JOBS])
    totals = with_group_totals(
        subtotals, "jobs", is_low_cardinality(wh, [by]), all_jobs=parent_keys
    )
    return totals.selectExpr(*subtotals.columns, "try_divide(jobs, all_jobs) AS share")


def hiring_trend(wh: Warehouse, by: str, grain: str) -> DataFrame:
    """Return a gap-filled time series of openings per group, with period-over-period growth."""
    series = fill_periods(summarize_by_period(wh, [by], grain, [JOBS]), [by], grain)
    series = series.withColumn("previous_jobs", previous("jobs", [by]))
    return series.select("*", growth("jobs", "previous_jobs"))


def links_per_posting(wh: Warehouse, kind: str, by: str, k: int | None) -> DataFrame:
    """Rank groups by mean bridge rows per posting, including postings with no bridge rows."""
    id_column = f"{kind}_id"
    avg_column = f"{kind}s_per_posting"
    link_counts = (
        join_by_posting(star_join(wh, [by]), wh.bridge(kind))
        .groupBy(by, id_column)
        .count()
    )
    totals = (
        union_all([summarize(wh, [by], [POSTINGS]), link_counts])
        .groupBy(by)
        .agg(
            F.sum("postings").alias("postings"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("links"),
            F.count(id_column).alias(f"distinct_{kind}s"),
        )
    )
    means = totals.withColumn(avg_column, F.try_divide("links", "postings"))
    return rank_by(means, avg_column, [by], k, few=is_low_cardinality(wh, [by]))
