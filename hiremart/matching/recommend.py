"""Recommend countries and industries to recruit in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.measures import (
    HALF_CENTS,
    OPENINGS,
    Measure,
    avg_salary_from_totals,
)
from hiremart.operators.joins import is_broadcastable, lookup
from hiremart.operators.ranking import round_for_ranking, rank_by
from hiremart.plans.links import colocate_links_by_posting, join_by_posting
from hiremart.plans.star import join_dimensions, star_join, summarize
from hiremart.schema import RECRUIT_REQUESTS
from hiremart.sources.scratch import materialize
from hiremart.sources.warehouse import (
    Warehouse,
    WarehouseLike,
    open_warehouse,
    read_requests,
)

# Scores are rounded to this many decimal places for ranking.
SCORE_DECIMALS = 6

_TOTALS = [
    Measure("coverage", "n_listed * openings"),
    Measure("half_cents", "half_cents"),
    Measure("n_salaried", "1"),
]


def _requested_skills(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Return one row per request and requested label; ``skill`` is the name's canonical id."""
    requested_skills = requests.withColumn(
        "skills", F.array_distinct(F.array_compact("skills"))
    ).selectExpr(
        "request_id",
        "role",
        "rint(CAST(budget AS double) * 200) AS most_half_cents",
        "size(skills) AS n_wanted",
        "explode(skills) AS skill_name",
    )
    labels = wh.members("skill").selectExpr(
        "*", "min(skill_id) OVER (PARTITION BY skill_name) AS skill"
    )
    return materialize(
        lookup(requested_skills, labels, "skill_name", spread_by=["request_id"])
    )


def _matching_postings(wh: Warehouse, requested_skills: DataFrame) -> DataFrame:
    """Return matching request-posting pairs, with ``n_listed`` of ``n_wanted`` skills matched."""
    # Filter out unrequested roles and skills before joining postings to their links.
    jobs = wh.members("job").join(
        requested_skills.select("role").distinct(), "role", "left_semi"
    )
    postings = join_dimensions(
        wh, wh.fact, {"job_id": jobs.select("job_id", "role")}
    ).selectExpr("*", f"{HALF_CENTS} AS half_cents", f"{OPENINGS} AS openings")
    labels = requested_skills.select("skill_id", "skill").distinct()
    links = lookup(wh.bridge("skill"), labels, "skill_id", spread_by=["fact_job_id"])
    canonical_skills = requested_skills.filter("skill_id = skill")
    (fanout,) = (
        canonical_skills.groupBy("skill", "role").count().agg(F.avg("count")).first()
    )
    # This shuffle colocates each posting's rows, so its matched requests need no further shuffle.
    links = colocate_links_by_posting(
        wh, "skill", links.select("fact_job_id", "skill"), fanout or 1
    ).distinct()

    enriched = star_join(
        wh, ["country", "industry"], rows=postings.filter("half_cents IS NOT NULL")
    )
    posting_skills = join_by_posting(enriched, links)
    if not is_broadcastable(canonical_skills):
        # Materialize so that hot key detection doesn't recompute the joins above.
        posting_skills = materialize(posting_skills)
    return (
        lookup(
            posting_skills,
            canonical_skills,
            ["skill", "role"],
            spread_by=["fact_job_id"],
        )
        .filter("half_cents <= most_half_cents")
        .groupBy("fact_job_id", "request_id", "country", "industry")
        .agg(
            F.count("*").alias("n_listed"),
            *(
                F.max(name).alias(name)
                for name in ("n_wanted", "half_cents", "openings")
            ),
        )
    )


def recommend_markets(
    spark: SparkSession,
    warehouse: WarehouseLike,
    requests: DataFrame | str | None = None,
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` countries and industries for each request's budget, role and skills.

    A posting matches if it has the role, pays at most the budget and lists a requested skill. It
    adds its openings, weighted by the fraction of requested skills it lists, to its market's
    ``score``. Ties are broken by lower average salary. The score shows where such jobs are
    advertised within budget; the warehouse has no data on candidate supply.
    """
    wh = open_warehouse(spark, warehouse)
    matches = _matching_postings(
        wh, _requested_skills(wh, read_requests(wh, RECRUIT_REQUESTS, requests))
    )
    matches = matches.selectExpr(
        "*",
        "stack(2, 'country', country, 'industry', industry) AS (market_type, market)",
    )
    markets = summarize(
        wh, ["request_id", "n_wanted", "market_type", "market"], _TOTALS, matches
    )
    markets = markets.select(
        "request_id",
        "market_type",
        "market",
        F.expr("coverage / n_wanted AS score"),
        avg_salary_from_totals().alias("avg_salary"),
    )
    sort_key = round_for_ranking("score", SCORE_DECIMALS)
    tiebreakers = ["avg_salary", "market"]
    return rank_by(
        markets, sort_key, tiebreakers, k, within=["request_id", "market_type"]
    )
