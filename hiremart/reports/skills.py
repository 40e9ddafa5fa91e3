"""Skill demand and salary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.measures import SALARY, salary_columns
from hiremart.operators.ranking import rank_by
from hiremart.plans.links import (
    deduplicate_links_by_name,
    skill_counts,
    summarize_links,
)
from hiremart.plans.star import star_join, summarize
from hiremart.reports.shapes import links_per_posting
from hiremart.sources.warehouse import WarehouseLike, open_warehouse


def top_skills(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = 10
) -> DataFrame:
    """The skills named most often. Only the bridge is read, so every labelled link counts."""
    counts = summarize_links(open_warehouse(spark, warehouse), "skill")
    return rank_by(counts, "postings", ["skill_name"], k)


def salary_by_skill(
    spark: SparkSession,
    warehouse: WarehouseLike,
    k: int | None = 10,
    min_salaried: int = 1,
) -> DataFrame:
    """Rank skills by average salary, requiring at least ``min_salaried`` postings with a salary."""
    wh = open_warehouse(spark, warehouse)
    totals = summarize(
        wh, ["skill_name"], SALARY, deduplicate_links_by_name(wh, "skill")
    )
    salaries = totals.filter(F.col("n_salaried") >= min_salaried).select(
        "skill_name", *salary_columns()
    )
    return rank_by(salaries, "avg_salary", ["skill_name"], k)


def skills_per_industry(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = None
) -> DataFrame:
    """Rank industries by the average number of skills per posting."""
    return links_per_posting(open_warehouse(spark, warehouse), "skill", "industry", k)


def top_skills_by_industry(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = 5
) -> DataFrame:
    """Rank skills by posting count within each industry."""
    wh = open_warehouse(spark, warehouse)
    counts = summarize_links(wh, "skill", star_join(wh, ["industry"]), ["industry"])
    return rank_by(counts, "postings", ["skill_name"], k, within=["industry"])


def skill_demand_over_time(
    spark: SparkSession, warehouse: WarehouseLike, grain: str = "month"
) -> DataFrame:
    """Count postings per skill and period, omitting combinations with no postings."""
    return skill_counts(open_warehouse(spark, warehouse), grain)
