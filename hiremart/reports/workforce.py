"""Reports on candidate requirements: stated preferences, qualifications and experience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.measures import JOBS
from hiremart.operators.ranking import rank_by, with_global_aggregates
from hiremart.plans.star import summarize
from hiremart.reports.shapes import jobs_breakdown
from hiremart.sources.warehouse import WarehouseLike, open_warehouse


def preference_by_role(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Break down each role's openings by stated gender preference."""
    return jobs_breakdown(open_warehouse(spark, warehouse), ["role"], "preference_name")


def qualifications_by_industry(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = 3
) -> DataFrame:
    """Return each industry's most requested qualifications, with their share of its openings."""
    shares = jobs_breakdown(
        open_warehouse(spark, warehouse), ["industry"], "qualification_name"
    )
    return rank_by(shares, "jobs", ["qualification_name"], k, within=["industry"])


def experience_demand(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Break down all openings by experience band."""
    bands = summarize(open_warehouse(spark, warehouse), ["experience_band"], [JOBS])
    share_expr = "try_divide(jobs, overall.jobs) AS share"
    return with_global_aggregates(bands, jobs=F.sum("jobs")).selectExpr(
        *bands.columns, share_expr
    )


def experience_by_work_type(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Break down each experience band's openings by work type, in long format for ``pivot``."""
    return jobs_breakdown(
        open_warehouse(spark, warehouse), ["experience_band"], "work_type_name"
    )
