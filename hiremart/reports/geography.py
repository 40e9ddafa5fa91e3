"""Hiring and pay reports by location. Cities are always keyed by (country, city)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.measures import JOBS, OPENINGS, Measure
from hiremart.operators.ranking import rank_by, with_global_aggregates
from hiremart.plans.star import star_join, summarize
from hiremart.reports.shapes import (
    hiring_trend,
    jobs_breakdown,
    jobs_ranking,
    pay_ranking,
)
from hiremart.sources.warehouse import WarehouseLike, open_warehouse

PLACE_LEVELS = {"country": ["country"], "city": ["country", "city"]}


def jobs_by_country(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = None
) -> DataFrame:
    """Rank countries by number of openings."""
    return jobs_ranking(open_warehouse(spark, warehouse), "country", k)


def top_paying_locations(
    spark: SparkSession, warehouse: WarehouseLike, k: int | None = 10
) -> DataFrame:
    """Return the cities with the highest mean pay."""
    return pay_ranking(open_warehouse(spark, warehouse), PLACE_LEVELS["city"], k)


def hiring_trend_by_country(
    spark: SparkSession, warehouse: WarehouseLike, grain: str = "month"
) -> DataFrame:
    """Return openings per country and period, with period-over-period growth."""
    return hiring_trend(open_warehouse(spark, warehouse), "country", grain)


def work_type_mix(
    spark: SparkSession, warehouse: WarehouseLike, level: str = "city"
) -> DataFrame:
    """Break down openings by work type within each city or country."""
    if level not in PLACE_LEVELS:
        raise ValueError(f"level must be one of {tuple(PLACE_LEVELS)}, not {level!r}")
    return jobs_breakdown(
        open_warehouse(spark, warehouse), PLACE_LEVELS[level], "work_type_name"
    )


def remote_hotspots(
    spark: SparkSession,
    warehouse: WarehouseLike,
    labels: Sequence[str] = ("Remote", "REMOTE"),
    k: int | None = 10,
) -> DataFrame:
    """Rank cities by remote openings, defined as those whose work type is in ``labels``.

    ``local_share`` is the fraction of the city's openings that are remote, and ``global_share``
    is the city's share of all remote openings.
    """
    wh = open_warehouse(spark, warehouse)
    city_keys = PLACE_LEVELS["city"]
    postings = star_join(wh, ["work_type_name"])
    postings = postings.withColumn(
        "is_remote", F.col("work_type_name").isin(list(labels))
    )
    remote_jobs = Measure("remote_jobs", f"IF(is_remote, {OPENINGS}, 0)")
    cities = summarize(wh, city_keys, [remote_jobs, JOBS], postings)
    shares = with_global_aggregates(
        cities, remote_jobs=F.sum("remote_jobs")
    ).selectExpr(
        *cities.columns,
        "try_divide(remote_jobs, jobs) AS local_share",
        "try_divide(remote_jobs, overall.remote_jobs) AS global_share",
    )
    return rank_by(shares.filter("remote_jobs > 0"), "remote_jobs", city_keys, k)
