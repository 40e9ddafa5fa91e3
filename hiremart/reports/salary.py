"""Salary reports by location, employer and job attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.measures import (
    SALARY,
    Measure,
    avg_salary_from_totals,
    salary_columns,
)
from hiremart.operators.ranking import with_global_aggregates, with_lag
from hiremart.plans.star import is_low_cardinality, summarize
from hiremart.reports.shapes import average_pay, pay_ranking
from hiremart.sources.warehouse import WarehouseLike, open_warehouse


def salary_by_country(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = None
) -> DataFrame:
    """Rank countries by mean pay. Assumes all salaries are in the same currency."""
    return pay_ranking(open_warehouse(spark, warehouse), ["country"], k)


def salary_by_industry(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = None
) -> DataFrame:
    """Rank industries by mean pay, averaged over postings rather than companies."""
    return pay_ranking(open_warehouse(spark, warehouse), ["industry"], k)


def salary_by_work_type(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = None
) -> DataFrame:
    """Rank work types, such as full-time or contract, by mean pay."""
    return pay_ranking(open_warehouse(spark, warehouse), ["work_type_name"], k)


def salary_by_qualification(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return mean pay per required qualification, with the lowest and highest advertised salary.

    The minimum and maximum also include postings that specify only one salary bound.
    """
    min_max_measures = [
        Measure("lowest_salary", "min_salary", "min"),
        Measure("highest_salary", "max_salary", "max"),
    ]
    wh = open_warehouse(spark, warehouse)
    return summarize(wh, ["qualification_name"], [*SALARY, *min_max_measures]).select(
        "qualification_name", *salary_columns(), "lowest_salary", "highest_salary"
    )


def salary_by_experience(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return mean pay by minimum years of experience.

    ``step`` is the difference from the previous level. Postings with a null ``min_years`` are
    included, but have a null step and do not affect the other levels.
    """
    wh = open_warehouse(spark, warehouse)
    keys = ["min_years", "experience_band"]
    levels = average_pay(wh, keys)
    order_by = [F.asc_nulls_last(name) for name in keys]
    return with_lag(
        levels, "avg_salary", order_by, is_low_cardinality(wh, keys)
    ).selectExpr(
        *levels.columns, "IF(min_years IS NULL, NULL, avg_salary - preceding) AS step"
    )


def top_paying_roles(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = 10
) -> DataFrame:
    """Rank roles by mean pay, aggregated across all job titles for each role."""
    return pay_ranking(open_warehouse(spark, warehouse), ["role"], k)


def salary_by_company_size(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return mean pay per company size. Sizes are categorical and are not parsed as numbers."""
    return average_pay(open_warehouse(spark, warehouse), ["company_size"])


def salary_by_preference(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return mean pay per stated gender preference, with its ``gap`` from the overall mean."""
    totals = summarize(open_warehouse(spark, warehouse), ["preference_name"], SALARY)
    totals = with_global_aggregates(
        totals, mean=avg_salary_from_totals(F.sum("half_cents"), F.sum("n_salaried"))
    )
    gap = avg_salary_from_totals() - F.col("overall.mean")
    return totals.select("preference_name", *salary_columns(), gap.alias("gap"))
