"""Wide summaries for dashboards: a drill-down cube, a scorecard and sketch-based benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.measures import (
    JOBS,
    POSTINGS,
    SALARY,
    avg_salary_from_totals,
    pay,
    salary_columns,
)
from hiremart.functions.periods import GRAINS
from hiremart.operators.frames import union_all
from hiremart.plans.links import join_by_posting, summarize_links
from hiremart.plans.star import star_join, summarize
from hiremart.reports.geography import PLACE_LEVELS
from hiremart.schema import LINK_KINDS
from hiremart.sources.snapshots import publish_table
from hiremart.sources.warehouse import WarehouseLike, open_warehouse


def hiring_rollup(
    spark: SparkSession, warehouse: WarehouseLike, output_dir: str | None = None
) -> DataFrame:
    """Publish postings, openings and pay at every time and location grain, for drill-down.

    ``time_level`` is all, year, quarter or month, and ``place_level`` is all, country or city.
    The fact table is aggregated once by month and city, then rolled up to the twelve grouping sets.
    """
    period_columns = [f"{grain}_start" for grain in GRAINS]
    group_columns = [*period_columns, *PLACE_LEVELS["city"]]
    grouping_sets = [
        time_keys + place_keys
        for time_keys in [[], *([period] for period in period_columns)]
        for place_keys in [[], *PLACE_LEVELS.values()]
    ]
    time_level = " ".join(
        f"WHEN grouping({grain}_start) = 0 THEN '{grain}'" for grain in GRAINS
    )
    place_level = (
        "WHEN grouping(city) = 0 THEN 'city' WHEN grouping(country) = 0 THEN 'country'"
    )
    measures = [POSTINGS, JOBS, *SALARY]
    cube = (
        summarize(open_warehouse(spark, warehouse), group_columns, measures)
        .groupingSets(grouping_sets, *group_columns)
        .agg(
            F.expr(f"CASE {time_level} ELSE 'all' END AS time_level"),
            F.expr(f"CASE {place_level} ELSE 'all' END AS place_level"),
            *(measure.of_subtotals() for measure in measures),
        )
        .withColumn("period", F.coalesce(*period_columns))
    )
    keys = ["time_level", "place_level", "period", "country", "city"]
    rollup = cube.select(*keys, "postings", "jobs", *salary_columns())
    return publish_table("hiring_rollup", rollup, output_dir)


def industry_scorecard(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return hiring, pay, skill and benefit metrics for each industry.

    Postings and the labelled rows of each bridge table are aggregated separately and then combined,
    so join fan-out cannot inflate posting measures. Ties for the top skill or benefit are broken
    by name, ascending.
    """
    wh = open_warehouse(spark, warehouse)
    measures = [POSTINGS, JOBS, *SALARY]
    companies = summarize(wh, ["industry", "company_id"], measures)
    postings = star_join(wh, ["industry"])
    link_counts = [
        summarize_links(wh, kind, postings, ["industry"]).withColumnRenamed(
            "postings", f"{kind}s"
        )
        for kind in LINK_KINDS
    ]
    industries = companies.groupBy("industry").agg(
        F.count("*").alias("companies"),
        *(measure.of_subtotals() for measure in measures),
    )
    avg_expr = "coalesce(sum({0}s), 0) / sum(postings) AS {0}s_per_posting"
    top_expr = (
        "min_by({0}_name, IF({0}s IS NULL, NULL, struct(-{0}s, {0}_name))) AS top_{0}"
    )
    return (
        union_all([industries, *link_counts])
        .groupBy("industry")
        .agg(
            *(F.sum(name).alias(name) for name in ("postings", "companies", "jobs")),
            avg_salary_from_totals(F.sum("half_cents"), F.sum("n_salaried")).alias(
                "avg_salary"
            ),
            *(
                F.expr(expr.format(kind))
                for expr in (avg_expr, top_expr)
                for kind in LINK_KINDS
            ),
        )
    )


def salary_percentiles_approx(
    spark: SparkSession, warehouse: WarehouseLike, accuracy: int = 1000
) -> DataFrame:
    """Estimate pay quartiles per role and country, as benchmarks that are robust to outliers.

    Quartiles come from a mergeable sketch, with a rank error of at most n_salaried / ``accuracy``.
    """
    postings = star_join(open_warehouse(spark, warehouse), ["role", "country"])
    keys = ["role", "country"]
    return (
        postings.select(*keys, pay())
        .filter("pay IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_salaried"),
            F.percentile_approx("pay", [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
        .selectExpr(*keys, "n_salaried", "q[0] AS p25", "q[1] AS p50", "q[2] AS p75")
    )


def skill_reach_approx(
    spark: SparkSession, warehouse: WarehouseLike, precision: int = 13
) -> DataFrame:
    """Estimate distinct employer and job counts for each skill, per year and overall.

    This distinguishes broad demand from one employer's volume. A null year denotes all years.
    ``postings`` is exact. ``companies`` and ``job_kinds`` come from HyperLogLog sketches with
    2^``precision`` registers, whose standard error is about 1% by default.
    """
    wh = open_warehouse(spark, warehouse)
    sketch_columns = {"companies": "company_id", "job_kinds": "job_id"}
    sketches = (
        join_by_posting(star_join(wh, ["year"]), wh.bridge("skill"))
        .groupBy("skill_id", "year")
        .agg(
            POSTINGS.of_rows(),
            *(
                F.hll_sketch_agg(column, precision).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    return (
        sketches.join(wh.members("skill"), "skill_id")
        .groupingSets([["skill_name", "year"], ["skill_name"]], "skill_name", "year")
        .agg(
            POSTINGS.of_subtotals(),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )
