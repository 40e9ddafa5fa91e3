"""Delete operations that preserve referential integrity.

``requests`` is a DataFrame or a Parquet path, and defaults to delete_requests.parquet in the
warehouse directory. Each non-null id in a request's rows identifies one posting or member.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.load.keys import highest_ids
from hiremart.operators.frames import union_all
from hiremart.operators.joins import lookup, prefilter_by_keys
from hiremart.schema import (
    BRIDGES,
    DELETE_REQUESTS,
    FACT,
    MEMBER_TABLES,
    Table,
    foreign_keys_referencing,
)
from hiremart.session import run_concurrently
from hiremart.sources.scratch import materialize
from hiremart.sources.snapshots import Draft
from hiremart.sources.warehouse import (
    HIGHEST_IDS,
    Warehouse,
    WarehouseLike,
    open_warehouse,
    read_requests,
)

# A member is identified by its table's index in MEMBER_TABLES and its id.
_MEMBER_KEY = ["dimension", "id"]


def delete_from(draft: Draft, requests: DataFrame) -> DataFrame:
    """Delete the requested postings and their links from ``draft``; return their fact_job_id."""
    requested_ids = requests.select("source_job_id").distinct()
    postings = draft.read(FACT.name)
    ids_to_delete = materialize(
        postings.join(requested_ids, "source_job_id", "left_semi").select("fact_job_id")
    )
    tables = (FACT, *BRIDGES.values())
    run_concurrently(
        draft.spark,
        [partial(draft.replace, table.name, ids_to_delete) for table in tables],
    )
    return ids_to_delete


def delete_postings_cascade(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    requests: DataFrame | str | None = None,
) -> DataFrame:
    """Delete the requested postings by source_job_id and cascade to their links.

    Unreferenced dimension members and links that were already orphaned are kept.
    Returns each remaining fact_job_id with its source_job_id and link counts.
    """
    wh = open_warehouse(spark, warehouse)
    draft = wh.next_snapshot(output_dir)
    delete_task = partial(
        delete_from, draft, read_requests(wh, DELETE_REQUESTS, requests)
    )
    max_ids, _ = run_concurrently(spark, [lambda: highest_ids(wh, [FACT]), delete_task])
    draft.notes[HIGHEST_IDS] = max_ids
    updated_wh = Warehouse.of(draft.commit())
    return (
        union_all(
            [
                updated_wh.fact.select("fact_job_id", "source_job_id"),
                *map(updated_wh.bridge, BRIDGES),
            ]
        )
        .groupBy("fact_job_id")
        .agg(
            F.max("source_job_id").alias("source_job_id"),
            *(F.count(f"{kind}_id").alias(f"{kind}_links") for kind in BRIDGES),
        )
    )


def _get_member_usage(wh: Warehouse) -> DataFrame:
    """Flag ids that exist in a dimension (``is_member``) or in a posting or link (``in_use``)."""
    members = [
        wh.table(table).selectExpr(
            f"{index} AS dimension", f"{table.id} AS id", "true AS is_member"
        )
        for index, table in enumerate(MEMBER_TABLES)
    ]

    def get_references(child_table: Table) -> DataFrame:
        stack_args = [
            f"{index}, {key.column}"
            for index, table in enumerate(MEMBER_TABLES)
            for key in foreign_keys_referencing(table)
            if key.child is child_table
        ]
        stack_expr = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (dimension, id)"
        )
        return wh.table(child_table).selectExpr(stack_expr, "true AS in_use")

    flagged_ids = union_all(
        [*members, get_references(FACT), *map(get_references, BRIDGES.values())]
    )
    return flagged_ids.groupBy(*_MEMBER_KEY).agg(
        *(F.max(f).alias(f) for f in ("is_member", "in_use"))
    )


def unused_members(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return dimension members that no posting or link references, which are safe to delete.

    The six name-only dimensions are reported together as dim_label.
    """
    table_names = F.array(*(F.lit(table.name) for table in MEMBER_TABLES))
    unused = _get_member_usage(open_warehouse(spark, warehouse)).filter(
        "in_use IS NULL"
    )
    return unused.select(table_names[F.col("dimension")], "id").toDF(
        "table_name", "member_id"
    )


def delete_members_restrict(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    requests: DataFrame | str | None = None,
) -> DataFrame:
    """Delete requested dimension members, rejecting a whole request if any member is in use.

    Requests are evaluated independently against the stored warehouse. Returns one row per request
    that specifies a member, with its ``status`` (done or refused) and the number of members
    requested, found, in use and deleted. The fact and bridge tables are not rewritten.
    """
    wh = open_warehouse(spark, warehouse)
    ids = F.array(*(table.id for table in MEMBER_TABLES))
    requested = read_requests(wh, DELETE_REQUESTS, requests)
    requested = requested.select("request_id", F.posexplode(ids).alias(*_MEMBER_KEY))
    requested = requested.filter("id IS NOT NULL").distinct()
    existing = prefilter_by_keys(
        _get_member_usage(wh).filter("is_member"), requested.select(*_MEMBER_KEY)
    )
    member_usage, max_ids = run_concurrently(
        spark, [lambda: materialize(existing), lambda: highest_ids(wh, MEMBER_TABLES)]
    )
    requested_with_usage = lookup(
        requested, member_usage, _MEMBER_KEY, "left", spread_by=["request_id"]
    )
    request_results = materialize(
        requested_with_usage.groupBy("request_id")
        .agg(
            F.count("*").alias("n_named"),
            F.count("is_member").alias("n_found"),
            F.count("in_use").alias("n_in_use"),
        )
        .selectExpr(
            "*",
            "IF(n_in_use > 0, 'refused', 'done') AS status",
            "IF(n_in_use > 0, 0, n_found) AS n_deleted",
        )
    )
    accepted_requests = request_results.filter("status = 'done'").select("request_id")
    members_to_delete = lookup(
        requested, accepted_requests, "request_id", "left_semi", spread_by=_MEMBER_KEY
    )
    members_to_delete = materialize(members_to_delete.select(*_MEMBER_KEY).distinct())

    updated_tables = {}
    for index, table in enumerate(MEMBER_TABLES):
        ids_to_delete = members_to_delete.filter(f"dimension = {index}").selectExpr(
            f"id AS {table.id}"
        )
        updated_tables |= wh.in_own_layout(
            table, wh.table(table).join(ids_to_delete, table.id, "left_anti")
        )
    draft = wh.next_snapshot(output_dir)
    draft.write_all(updated_tables)
    draft.notes[HIGHEST_IDS] = max_ids
    draft.commit()
    return request_results
