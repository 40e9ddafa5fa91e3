"""Load a full feed into a new or existing warehouse: initial load, append and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.load.loader import LoadResult, load_feed
from hiremart.operators.frames import stack_tables, union_all
from hiremart.plans.links import join_by_posting, with_bridge_row_counts, with_name_list
from hiremart.plans.star import star_join
from hiremart.quality.constraints import with_orphan_flags
from hiremart.schema import BRIDGES, DIMENSIONS, FACT, FOREIGN_KEYS, LINK_KINDS, Table
from hiremart.sources.feed import FeedLike, resolve_feed, open_feed
from hiremart.sources.warehouse import Warehouse, WarehouseLike, open_warehouse


def _with_action(
    postings: DataFrame, result: LoadResult, conflict_action: str
) -> DataFrame:
    """Add an ``action`` column recording what the load did to each fact row."""
    action_expr = f"CASE was_stored WHEN true THEN '{conflict_action}' WHEN false THEN 'inserted' END"
    postings = join_by_posting(postings, result.delivered, "left")
    return postings.withColumn("action", F.expr(f"coalesce({action_expr}, 'kept')"))


def _count_joined_postings(wh: Warehouse) -> DataFrame:
    """For each table, count the postings that join to at least one of its rows."""

    def count_by_table(df: DataFrame, conditions: dict[Table, str]) -> DataFrame:
        totals = df.selectExpr(
            *(f"count_if({c}) AS {t.name}" for t, c in conditions.items())
        )
        return totals.unpivot([], None, "table_name", "postings_reached")

    postings, orphan_flags = with_orphan_flags(wh, FACT)
    dim_conditions = {
        key.parent: f"NOT {orphan_flags[key.name]}"
        for key in FOREIGN_KEYS
        if key.child is FACT
    }
    counts = [count_by_table(postings, {FACT: "true", **dim_conditions})]
    for kind, bridge in BRIDGES.items():
        links, orphan_flags = with_orphan_flags(wh, bridge)
        linked_postings = (
            links.filter(f"NOT {orphan_flags[f'fk_fact_job_{kind}']}")
            .groupBy("fact_job_id")
            .agg(F.expr(f"any(NOT {orphan_flags[f'fk_{kind}']}) AS has_label"))
        )
        counts.append(
            count_by_table(
                linked_postings, {bridge: "true", DIMENSIONS[kind]: "has_label"}
            )
        )
    return union_all(counts)


def build_warehouse(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Load a feed into a new star schema of eleven dimensions, one fact table and two bridges.

    Returns a reconciliation report with each table's ``row_count`` and ``postings_reached``, the
    number of postings that join to it.
    """
    wh = load_feed(Warehouse.empty(spark), open_feed(spark, feed), output_dir).warehouse
    stacked = stack_tables(
        {table.name: wh.table(table).select() for table in wh.layout}
    )
    return (
        union_all([stacked, _count_joined_postings(wh)])
        .groupBy("table_name")
        .agg(*(F.sum(name).alias(name) for name in ("row_count", "postings_reached")))
    )


def append_new_postings(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    feed: FeedLike | None = None,
    fail_on_conflict: bool = False,
) -> DataFrame:
    """Append a feed's new postings to a warehouse, leaving existing rows unchanged.

    Returns every resulting posting with selected columns, its link counts and its ``action``:
    inserted, skipped (already stored) or kept. With ``fail_on_conflict``, an incoming posting that
    is already stored fails the load instead of being skipped.
    """
    base_wh = open_warehouse(spark, warehouse)
    on_conflict = "error" if fail_on_conflict else "skip"
    result = load_feed(base_wh, resolve_feed(base_wh, feed), output_dir, on_conflict)
    wh = result.warehouse
    postings = with_bridge_row_counts(
        wh, _with_action(wh.fact, result, "skipped"), *LINK_KINDS
    )
    return star_join(
        wh, ["full_date", "company_name", "role"], "left", postings
    ).selectExpr(
        "source_job_id",
        "action",
        "fact_job_id",
        "full_date AS posting_date",
        "company_name",
        "role",
        "min_salary",
        "max_salary",
        "job_count",
        "skill_links",
        "benefit_links",
    )


def upsert_postings(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    feed: FeedLike | None = None,
) -> DataFrame:
    """Upsert a feed into a warehouse, replacing matched postings and links but keeping their ids.

    Returns every resulting posting with selected columns, its skills, its benefit link count and
    its ``action``: inserted, replaced or kept.
    """
    base_wh = open_warehouse(spark, warehouse)
    result = load_feed(
        base_wh, resolve_feed(base_wh, feed), output_dir, on_conflict="replace"
    )
    wh = result.warehouse
    postings = _with_action(star_join(wh, ["industry"], "left"), result, "replaced")
    postings = with_name_list(wh, postings, "skill", distinct=False)
    postings = with_bridge_row_counts(wh, postings, "benefit")
    return star_join(wh, ["full_date", "city"], "left", postings).selectExpr(
        "source_job_id",
        "action",
        "fact_job_id",
        "full_date AS posting_date",
        "city",
        "industry",
        "min_salary",
        "max_salary",
        "skills",
        "benefit_links",
    )
