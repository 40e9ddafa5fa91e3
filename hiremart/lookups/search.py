"""Predefined posting searches. The default arguments are examples; pass your own values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.geography import haversine_km
from hiremart.functions.measures import pay
from hiremart.lookups.filters import (
    Amount,
    join_matches,
    count_link_matches,
    salary_overlaps,
    salary_within,
    filter_by_links,
    filter_by_dimensions,
)
from hiremart.operators.frames import union_all
from hiremart.operators.joins import materialize_for_size_estimate
from hiremart.operators.ranking import rank_by
from hiremart.plans.star import postings_between, join_dimensions, star_join
from hiremart.schema import DIM_LOCATION
from hiremart.sources.warehouse import WarehouseLike, open_warehouse

EXAMPLE_MEMBERS = {
    "country": "Orvenna",
    "sector": ("Technology", "Finance", "Services"),
    "experience_band": ("Entry", "Mid"),
    "work_type_name": ("Full-Time", "Remote"),
    "qualification_name": ("Bachelor", "Master"),
}

EXAMPLE_LOOKUPS = {
    "location": {"country": "Orvenna"},
    "company": {"company_name": "Quillamar Staffing"},
    "job": {"job_title": "Software Engineer"},
}


def slice_by_members(
    spark: SparkSession,
    warehouse: WarehouseLike,
    conditions: Mapping[str, Any] = EXAMPLE_MEMBERS,
) -> DataFrame:
    """Return the postings that match filters on multiple dimensions, with their salaries.

    See ``filter_by_dimensions`` for the format of ``conditions``. Attributes filtered to a single
    string are constant and are omitted; the other filtered attributes are returned.
    """
    output_columns = [
        name for name, value in conditions.items() if not isinstance(value, str)
    ]
    postings = filter_by_dimensions(open_warehouse(spark, warehouse), conditions)
    return postings.select("source_job_id", *output_columns, "min_salary", "max_salary")


def slice_period(
    spark: SparkSession,
    warehouse: WarehouseLike,
    start: date | str = "2022-11-15",
    end: date | str = "2023-06-30",
    lookups: Mapping[str, Mapping[str, Any]] = EXAMPLE_LOOKUPS,
) -> DataFrame:
    """Return postings from ``start`` to ``end`` inclusive for a location, company or job.

    ``lookups`` maps names to sets of conditions. A posting appears once per matching ``lookup``.
    """
    wh = open_warehouse(spark, warehouse)
    postings = postings_between(wh, start, end)
    return union_all(
        filter_by_dimensions(wh, conditions, postings).select(
            F.lit(name).alias("lookup"), "source_job_id", "full_date", "job_count"
        )
        for name, conditions in lookups.items()
    )


def postings_in_salary_range(
    spark: SparkSession,
    warehouse: WarehouseLike,
    low: Amount = 50_000,
    high: Amount = 80_000,
) -> DataFrame:
    """Return postings whose salary range lies within or overlaps the inclusive bounds."""
    is_within = salary_within(low, high)
    is_overlapping = salary_overlaps(low, high)
    postings = open_warehouse(spark, warehouse).fact.filter(is_within | is_overlapping)
    return postings.select("source_job_id", "min_salary", "max_salary").withColumns(
        {"is_within": is_within, "is_overlapping": is_overlapping}
    )


def postings_near(
    spark: SparkSession,
    warehouse: WarehouseLike,
    latitude: float = 21.0,
    longitude: float = 105.8,
    radius_km: float = 2500,
) -> DataFrame:
    """Return postings whose city is within ``radius_km`` of a point, with their ``distance_km``.

    Distances are computed once per city. Cities without valid coordinates are excluded.
    """
    wh = open_warehouse(spark, warehouse)
    distance = haversine_km("latitude", "longitude", f"{latitude}D", f"{longitude}D")
    cities = (
        wh.table(DIM_LOCATION)
        .filter(" AND ".join(DIM_LOCATION.ranges.values()))
        .selectExpr("location_id", "country", "city", f"{distance} AS distance_km")
        .filter(F.col("distance_km") <= radius_km)
    )
    nearby_postings = join_dimensions(
        wh, wh.fact, {"location_id": materialize_for_size_estimate(cities)}
    )
    return nearby_postings.select("source_job_id", "country", "city", "distance_km")


def postings_with_skills_or_benefits(
    spark: SparkSession,
    warehouse: WarehouseLike,
    skills: Sequence[str] = ("Teamwork", "Planning", "Communication"),
    benefits: Sequence[str] = ("Health Cover", "Pension Plan"),
) -> DataFrame:
    """Return postings with any requested skill or benefit, one row per matching ``link_kind``.

    ``n_matched`` counts the requested names a posting lists; ``has_all`` is true if it lists all.
    """
    wh = open_warehouse(spark, warehouse)
    matches = union_all(
        count_link_matches(wh, kind, names).withColumn("link_kind", F.lit(kind))
        for kind, names in (("skill", skills), ("benefit", benefits))
    )
    matched_postings = join_matches(wh.fact, matches)
    return matched_postings.select("link_kind", "source_job_id", "n_matched", "has_all")


def search_postings(
    spark: SparkSession,
    warehouse: WarehouseLike,
    since: date | str = "2022-01-01",
    work_types: Sequence[str] = ("Full-Time", "Remote"),
    salary: tuple[Amount, Amount] = (60_000, 120_000),
    all_skills: Sequence[str] = ("Communication", "Teamwork"),
    any_benefits: Sequence[str] = ("Paid Leave", "Flexible Hours"),
    k: int = 10,
) -> DataFrame:
    """Return the highest-paid postings per country that match a job seeker's criteria.

    A posting's salary range must overlap ``salary``. An empty list disables that filter.
    """
    wh = open_warehouse(spark, warehouse)
    postings = postings_between(wh, since, date.max).filter(salary_overlaps(*salary))
    if work_types:
        postings = filter_by_dimensions(wh, {"work_type_name": work_types}, postings)
    if all_skills:
        postings = filter_by_links(wh, postings, "skill", all_skills, match="all")
    if any_benefits:
        postings = filter_by_links(wh, postings, "benefit", any_benefits)
    matched_postings = star_join(wh, ["country", "city"], rows=postings)
    matched_postings = matched_postings.select(
        "source_job_id", "country", "city", "full_date", pay()
    )
    return rank_by(matched_postings, "pay", ["source_job_id"], k, within=["country"])
