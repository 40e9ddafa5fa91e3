"""Hiring reports by industry, sector, company and job portal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.measures import JOBS, POSTINGS
from hiremart.operators.ranking import (
    rank_by,
    with_global_aggregates,
    with_group_totals,
)
from hiremart.plans.star import is_low_cardinality, summarize
from hiremart.reports.shapes import hiring_trend, jobs_ranking
from hiremart.sources.warehouse import WarehouseLike, open_warehouse


def jobs_by_industry(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = None
) -> DataFrame:
    """Rank industries by number of openings."""
    return jobs_ranking(open_warehouse(spark, warehouse), "industry", k)


def hiring_trend_by_sector(
    spark: SparkSession, warehouse: WarehouseLike, grain: str = "quarter"
) -> DataFrame:
    """Return openings per sector and period, with period-over-period growth."""
    return hiring_trend(open_warehouse(spark, warehouse), "sector", grain)


def top_hiring_companies(
    spark: SparkSession, warehouse: WarehouseLike, k: int = 10
) -> DataFrame:
    """Return the companies with the most openings, along with their posting counts."""
    companies = summarize(
        open_warehouse(spark, warehouse), ["company_name"], [JOBS, POSTINGS]
    )
    return rank_by(companies, "jobs", ["company_name"], k)


def jobs_by_portal(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = None
) -> DataFrame:
    """Rank job portals by number of openings."""
    return jobs_ranking(open_warehouse(spark, warehouse), "portal_name", k)


def portal_specialization(
    spark: SparkSession,
    warehouse: WarehouseLike,
    k: int | None = 3,
    min_jobs: int | None = None,
) -> DataFrame:
    """Return the most overrepresented roles on each portal, ranked by lift.

    ``lift`` is the portal's share of the role's openings divided by its share of all openings, so
    1 means no specialization. Portal-role pairs with fewer than ``min_jobs`` openings are excluded
    from the ranking.
    """
    wh = open_warehouse(spark, warehouse)
    portal_roles = summarize(wh, ["portal_name", "role"], [JOBS])
    low_cardinality = all(
        is_low_cardinality(wh, [name]) for name in ("portal_name", "role")
    )
    totals = with_global_aggregates(portal_roles, jobs=F.sum("jobs"))
    totals = with_group_totals(
        totals, "jobs", low_cardinality, role_jobs=["role"], portal_jobs=["portal_name"]
    )
    # The second factor is constant within a portal, so equal lifts yield identical doubles and tie.
    lift = "try_divide(jobs, role_jobs) * try_divide(overall.jobs, portal_jobs) AS lift"
    portal_roles = totals.selectExpr(*portal_roles.columns, lift)
    if min_jobs is not None:
        portal_roles = portal_roles.filter(F.col("jobs") >= min_jobs)
    return rank_by(portal_roles, "lift", ["role"], k, within=["portal_name"])


def hiring_diversity(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Measure the role diversity of each industry's openings, excluding postings with a null role.

    ``hhi`` is the Herfindahl-Hirschman index, the sum of the roles' squared shares, and
    ``diversity`` is 1 - hhi: 0 for a single role, and near 1 for many roles with equal shares.
    """
    roles = summarize(open_warehouse(spark, warehouse), ["industry", "role"], [JOBS])
    industries = (
        roles.filter("role IS NOT NULL")
        .groupBy("industry")
        .agg(
            F.sum("jobs").alias("jobs"),
            F.count("*").alias("n_roles"),
            F.expr("try_divide(sum(pow(jobs, 2)), pow(sum(jobs), 2)) AS hhi"),
        )
    )
    return industries.withColumn("diversity", 1 - F.col("hhi"))
