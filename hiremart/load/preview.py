"""Dry runs that report what a load would change without applying it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.measures import POSTINGS, SALARY, avg_salary_from_totals
from hiremart.functions.rules import matching_rule_names
from hiremart.operators.frames import union_all
from hiremart.operators.joins import prefilter_by_keys
from hiremart.plans.feed import current_versions
from hiremart.plans.links import with_name_list
from hiremart.plans.star import star_join, summarize
from hiremart.schema import BRIDGES, DIMENSIONS, POSTING_DIMENSIONS
from hiremart.sources.feed import FeedLike, resolve_feed
from hiremart.sources.scratch import materialize
from hiremart.sources.snapshots import publish_table
from hiremart.sources.warehouse import WarehouseLike, open_warehouse


def refresh_salary_report(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    feed: FeedLike | None = None,
) -> DataFrame:
    """Publish posting counts and average salary by country, before and after merging a feed.

    "After" is the state ``upsert_postings`` would produce. The fact table is scanned once, with
    replaced and unaffected postings aggregated separately.
    """
    wh = open_warehouse(spark, warehouse)
    versions = current_versions(resolve_feed(wh, feed))
    versions = materialize(
        versions.select("source_job_id", "country", "min_salary", "max_salary")
    )
    replaced_keys = versions.selectExpr("source_job_id", "true AS is_replaced")
    stored = wh.fact.join(replaced_keys, "source_job_id", "left")
    inputs = [
        stored.selectExpr("*", "true AS before", "is_replaced IS NULL AS after"),
        versions.selectExpr("*", "false AS before", "true AS after"),
    ]
    states = ["before", "after"]
    totals = union_all(
        summarize(wh, ["country", *states], [POSTINGS, *SALARY], df) for df in inputs
    )

    def sum_if(state: str, measure: str) -> Column:
        return F.expr(f"sum(IF({state}, {measure}, 0))")

    report = totals.groupBy("country").agg(
        *(sum_if(state, "postings").alias(f"postings_{state}") for state in states),
        *(
            avg_salary_from_totals(
                sum_if(state, "half_cents"), sum_if(state, "n_salaried")
            ).alias(f"avg_salary_{state}")
            for state in states
        ),
    )
    return publish_table("salary_report", report, output_dir)


def preview_corrections(
    spark: SparkSession, warehouse: WarehouseLike, feed: FeedLike | None = None
) -> DataFrame:
    """Return the stored postings a merge would modify, each with a sorted list of changed columns.

    The warehouse keeps no history, so corrections should be reviewed before merging. Dimension
    members are compared by natural key, and skills and benefits as sets of names.
    """
    wh = open_warehouse(spark, warehouse)
    key_columns = [
        name
        for dimension in POSTING_DIMENSIONS
        for name in DIMENSIONS[dimension].natural_key
    ]
    compared_columns = [
        *key_columns,
        "min_salary",
        "max_salary",
        "job_count",
        "skills",
        "benefits",
    ]
    versions = current_versions(resolve_feed(wh, feed)).withColumnRenamed(
        "posting_date", "full_date"
    )
    versions = versions.withColumns(
        {name: F.sort_array(name) for name in ("skills", "benefits")}
    )
    versions = materialize(
        versions.select("source_job_id", F.struct(*compared_columns).alias("new"))
    )
    stored = prefilter_by_keys(wh.fact, versions.select("source_job_id"))
    postings = materialize(stored.join(versions.hint("merge"), "source_job_id"))

    ids = postings.select("fact_job_id")
    bridges = {
        bridge.name: prefilter_by_keys(wh.table(bridge), ids)
        for bridge in BRIDGES.values()
    }
    affected_wh = wh.with_tables(fact_job_posting=postings, **bridges)
    postings = star_join(affected_wh, key_columns, "left")
    for kind in BRIDGES:
        postings = with_name_list(affected_wh, postings, kind)
    changed_expr = matching_rule_names(
        {name: f"{name} IS DISTINCT FROM new.{name}" for name in compared_columns}
    )
    return postings.selectExpr("source_job_id", f"{changed_expr} AS changed").filter(
        "size(changed) > 0"
    )
