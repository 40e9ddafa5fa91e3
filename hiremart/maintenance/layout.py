"""Rewrite a warehouse's physical layout without changing its rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators.frames import row_counts, stack_tables, union_all
from hiremart.operators.joins import shuffle_partitions
from hiremart.operators.partitions import estimate_partitions, scaled_shuffle_partitions
from hiremart.plans.links import join_by_posting
from hiremart.plans.star import star_join
from hiremart.schema import BRIDGES, DIM_LABEL, FACT, STAR_LAYOUT
from hiremart.session import run_concurrently
from hiremart.sources.buckets import Buckets
from hiremart.sources.warehouse import (
    Warehouse,
    WarehouseLike,
    open_warehouse,
    split_labels,
)

# Supported sort orders for the fact table; each acts like a composite index.
FACT_SORT_ORDERS = {
    "time_location": ("posting_date", "location_id"),
    "company_time": ("company_id", "posting_date"),
    "job_time": ("job_id", "posting_date"),
    "salary": ("min_salary", "max_salary"),
}

# Bloom filters let id lookups skip non-matching row groups regardless of the sort order.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    **{
        f"parquet.bloom.filter.enabled#{column}": "true"
        for column in ("company_id", "job_id")
    },
}


def _count_rows_per_year(wh: Warehouse) -> DataFrame:
    fact = wh.fact.select("fact_job_id", "posting_year", "posting_date", "location_id")
    per_posting = (
        union_all([fact, *map(wh.bridge, BRIDGES)])
        .groupBy("fact_job_id")
        .agg(
            *(F.max(name).alias(name) for name in fact.columns[1:]),
            *(F.count(f"{kind}_id").alias(f"{kind}_links") for kind in BRIDGES),
        )
    )
    return per_posting.groupBy("posting_year").agg(
        F.count("location_id").alias("postings"),
        *(F.sum(f"{kind}_links").alias(f"{kind}_links") for kind in BRIDGES),
        F.min("posting_date").alias("first_date"),
        F.max("posting_date").alias("last_date"),
        F.count_distinct("location_id").alias("locations"),
    )


def cluster_warehouse(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    order: str = "time_location",
) -> DataFrame:
    """Cluster the fact and bridge tables so that lookups can skip data, as with database indexes.

    The fact table gains posting_date, is partitioned by posting_year, and is sorted by one of the
    ``FACT_SORT_ORDERS``. Bridges are sorted by posting. This also compacts the small files left by
    appends. Returns row counts per year; rows without a date are counted under a null year.
    """
    if order not in FACT_SORT_ORDERS:
        raise ValueError(
            f"order must be one of {tuple(FACT_SORT_ORDERS)}, not {order!r}"
        )
    wh = open_warehouse(spark, warehouse)
    fact_with_dates = star_join(wh, ["full_date"], "left").selectExpr(
        *FACT.columns, "full_date AS posting_date", "year(full_date) AS posting_year"
    )
    draft = wh.next_snapshot(output_dir)
    sort_columns = ["posting_year", *FACT_SORT_ORDERS[order], FACT.id]
    write_tasks = [
        partial(
            draft.write,
            FACT.name,
            fact_with_dates,
            ["posting_year"],
            _BLOOM_FILTER_OPTIONS,
            sort_columns,
        )
    ]
    for bridge in BRIDGES.values():
        write_tasks.append(
            partial(
                draft.write, bridge.name, wh.table(bridge), order=bridge.primary_key
            )
        )
    run_concurrently(spark, write_tasks)
    return _count_rows_per_year(Warehouse.of(draft.commit()))


def bucket_warehouse(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the fact and bridge tables by posting id so that they join without a shuffle.

    That join is the only large shuffle in most skill and benefit reports. Use this layout for
    reporting and ``cluster_warehouse`` for lookups. ``buckets`` defaults to the number of shuffle
    partitions. Returns the row count of each rewritten table.
    """
    wh = open_warehouse(spark, warehouse)
    bucket_spec = Buckets(FACT.id, buckets or shuffle_partitions(spark))
    tables = {t.name: wh.table(t).select(*t.columns) for t in (FACT, *BRIDGES.values())}
    draft = wh.next_snapshot(output_dir)
    run_concurrently(
        spark,
        [partial(draft.write_bucketed, *item, bucket_spec) for item in tables.items()],
    )
    snapshot = draft.commit()
    return row_counts({name: snapshot.read(name) for name in tables})


def index_links_by_label(
    spark: SparkSession, warehouse: WarehouseLike, output_dir: str | None = None
) -> DataFrame:
    """Publish both bridge tables sorted by label so that label lookups can skip most of the data.

    Later loads and deletes preserve this sort order in the files they write. Returns one row per
    link kind and label id, with the number of ``links``, the number of distinct linked
    ``postings`` that exist, and the minimum and maximum linked fact_job_id.
    """
    wh = open_warehouse(spark, warehouse)
    draft = wh.next_snapshot(output_dir)

    def write_sorted_bridge(kind: str) -> DataFrame:
        links = draft.write(
            BRIDGES[kind].name, wh.bridge(kind), order=[f"{kind}_id", FACT.id]
        )
        return links.selectExpr(
            f"'{kind}' AS link_kind", f"{kind}_id AS label_id", FACT.id
        )

    with scaled_shuffle_partitions(union_all(map(wh.bridge, BRIDGES))):
        links = union_all(
            run_concurrently(
                spark, [partial(write_sorted_bridge, kind) for kind in BRIDGES]
            )
        )
    draft.commit()
    pair_counts = (
        links.repartition(estimate_partitions(links), FACT.id)
        .groupBy(*links.columns)
        .count()
    )
    totals = (
        join_by_posting(
            pair_counts, wh.fact.selectExpr(FACT.id, "true AS found"), "left"
        )
        .groupBy("link_kind", "label_id")
        .agg(
            F.sum("count").alias("links"),
            F.count("found").alias("postings"),
            F.min(FACT.id).alias("min_fact_job_id"),
            F.max(FACT.id).alias("max_fact_job_id"),
        )
    )
    totals_with_names = totals.join(wh.table(DIM_LABEL), "label_id", "left")
    return totals_with_names.select(
        *totals.columns[:2], "label_name", *totals.columns[2:]
    )


def publish_warehouse_snapshot(
    spark: SparkSession, warehouse: WarehouseLike, output_dir: str | None = None
) -> DataFrame:
    """Publish a self-contained copy of the fourteen star schema tables and register SQL views.

    Rows are copied unchanged, even if they violate a constraint, and each table is registered as a
    temporary view with the same name. Reserved ids and other auxiliary tables are also copied.
    Returns each table's row count, the min and max of its first column, and its null cell count.
    """
    wh = open_warehouse(spark, warehouse)
    labels = split_labels(wh.table(DIM_LABEL))
    non_label_tables = {
        t.name: wh.table(t).select(*t.columns)
        for t in STAR_LAYOUT
        if t.name not in labels
    }
    auxiliary_names = wh.sources.keys() - {table.name for table in wh.layout}
    draft = wh.next_snapshot(output_dir)
    draft.drop(DIM_LABEL.name)
    draft.write_all(
        non_label_tables | labels | {name: draft.read(name) for name in auxiliary_names}
    )
    published_wh = Warehouse.of(draft.commit())
    published_wh.create_views()
    row_null_counts = {
        table.name: published_wh.table(table).selectExpr(
            f"{table.id} AS id",
            f"{' + '.join(f'int({column} IS NULL)' for column in table.columns)} AS nulls",
        )
        for table in STAR_LAYOUT
    }
    return (
        stack_tables(row_null_counts)
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.expr("coalesce(sum(nulls), 0) AS null_cells"),
        )
    )
