"""Reports on the benefits employers offer and how they relate to pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.measures import SALARY, avg_salary_from_totals, salary_columns
from hiremart.operators.joins import is_broadcastable
from hiremart.operators.ranking import rank_by
from hiremart.plans.links import deduplicate_links_by_name, summarize_links
from hiremart.plans.star import summarize
from hiremart.reports.shapes import links_per_posting
from hiremart.sources.warehouse import WarehouseLike, open_warehouse


def top_benefits(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = 10
) -> DataFrame:
    """Rank benefits by frequency, counting every labelled bridge row without a fact table join."""
    counts = summarize_links(open_warehouse(spark, warehouse), "benefit")
    return rank_by(counts, "postings", ["benefit_name"], k)


def salary_by_benefit(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = None
) -> DataFrame:
    """Rank benefits by ``premium``: mean pay with the benefit minus mean pay without it.

    Totals for postings without a benefit are derived by subtracting the benefit's totals from the
    fact table's totals, which avoids enumerating those postings.
    """
    wh = open_warehouse(spark, warehouse)
    benefit_links = deduplicate_links_by_name(wh, "benefit")
    overall = (
        summarize(wh, [], SALARY).select(F.struct("half_cents", "n_salaried")).scalar()
    )
    totals = summarize(wh, ["benefit_name"], SALARY, benefit_links).withColumn(
        "overall", overall
    )
    avg_without = avg_salary_from_totals(
        F.expr("overall.half_cents - coalesce(half_cents, 0)"),
        F.expr("overall.n_salaried - n_salaried"),
    )
    means = totals.select(
        "benefit_name", *salary_columns(), avg_without.alias("avg_without")
    )
    premiums = means.selectExpr("*", "avg_salary - avg_without AS premium")
    return rank_by(
        premiums,
        "premium",
        ["benefit_name"],
        k,
        few=is_broadcastable(wh.members("benefit")),
    )


def benefits_per_industry(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = None
) -> DataFrame:
    """Rank industries by the average number of benefits per posting."""
    return links_per_posting(open_warehouse(spark, warehouse), "benefit", "industry", k)


def benefits_by_company_size(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = None
) -> DataFrame:
    """Rank company sizes by the average number of benefits per posting."""
    return links_per_posting(
        open_warehouse(spark, warehouse), "benefit", "company_size", k
    )
