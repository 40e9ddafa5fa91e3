"""Deduplicate dimension members whose names match after normalization."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.load.keys import highest_ids
from hiremart.operators.frames import union_all
from hiremart.operators.joins import lookup
from hiremart.plans.links import with_link_ids
from hiremart.schema import (
    BRIDGES,
    DIM_TIME,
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
)

MERGED_MEMBERS = "merged_members"

# Per dimension, a mapping from each duplicate's ``member_id`` to its ``surviving_id``.
Merges = Mapping[Table, DataFrame]


def _normalize_text(column: str) -> Column:
    """Normalize text to Unicode NFC, lowercase it, and collapse and trim whitespace."""

    @F.pandas_udf("string")
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    normalized = F.regexp_replace(F.lower(normalize_nfc(column)), r"[ \t\r\n ]+", " ")
    return F.trim(normalized).alias(column)


def _merge_members(wh: Warehouse, draft: Draft, table: Table) -> DataFrame:
    """Deduplicate one dimension in ``draft``, keeping the lowest ids, and return the id mapping."""
    key_columns = (
        column if column == "kind" else _normalize_text(column)
        for column in table.natural_key
    )
    normalized = (
        wh.table(table)
        .select(table.id, F.struct(*key_columns))
        .toDF("member_id", "spelling")
    )
    normalized = materialize(normalized)
    surviving_id = F.min("member_id").alias("surviving_id")
    duplicate_groups = (
        normalized.groupBy("spelling")
        .agg(surviving_id, F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = lookup(
        normalized, duplicate_groups, "spelling", spread_by=["member_id"]
    )
    merges = materialize(
        duplicates.where("member_id > surviving_id").drop("spelling", "n")
    )
    draft.replace(table.name, merges.selectExpr(f"member_id AS {table.id}"))
    return merges


def _remap_member_ids(wh: Warehouse, child_table: Table, merges: Merges) -> DataFrame:
    """Return the fact or bridge table with merged member ids replaced by their surviving ids."""
    source_df = df = wh.table(child_table)
    for table, id_mapping in merges.items():
        for column in (
            key.column
            for key in foreign_keys_referencing(table)
            if key.child is child_table
        ):
            fk_mapping = id_mapping.withColumnRenamed("member_id", column)
            df = lookup(
                df,
                fk_mapping,
                column,
                "left",
                spread_by=[FACT.id],
                sample_from=source_df,
            )
            df = df.withColumn(column, F.coalesce("surviving_id", column)).drop(
                "surviving_id"
            )
    return df.select(*source_df.columns)


def _rewrite_bridge(
    wh: Warehouse, draft: Draft, kind: str, merges: Merges
) -> DataFrame:
    """Remap and deduplicate a bridge; return ``links_left`` for postings that had duplicates."""
    bridge = BRIDGES[kind]
    pair_counts = materialize(
        _remap_member_ids(wh, bridge, merges).groupBy(*wh.table(bridge).columns).count()
    )
    draft.rewrite(bridge.name, pair_counts.drop("count"))
    affected_links = pair_counts.join(
        pair_counts.where("count > 1").select(FACT.id), FACT.id, "left_semi"
    )
    return materialize(
        affected_links.groupBy(FACT.id).agg(F.expr("int(count(*)) AS links_left"))
    )


def consolidate_members(
    spark: SparkSession, warehouse: WarehouseLike, output_dir: str | None = None
) -> DataFrame:
    """Merge dimension members that differ only in case, whitespace or Unicode form.

    The member with the lowest id in each group keeps its spelling and attributes, and the others'
    postings and links are remapped to it. Duplicate links are removed and the affected postings'
    link counts are recomputed. Orphaned ids are left unchanged. Removed members are recorded in
    the merged_members table, and their ids are never reused. Returns every posting with its
    member, skill and benefit ids.
    """
    wh = open_warehouse(spark, warehouse)
    draft = wh.next_snapshot(output_dir)
    dimensions = [
        table
        for table in wh.layout
        if table.natural_key and table not in (DIM_TIME, FACT)
    ]
    merge_tasks = [partial(_merge_members, wh, draft, table) for table in dimensions]
    max_ids, *id_mappings = run_concurrently(
        spark, [lambda: highest_ids(wh, MEMBER_TABLES), *merge_tasks]
    )
    draft.notes[HIGHEST_IDS], merges = max_ids, dict(zip(dimensions, id_mappings))
    audit_records = (
        id_mapping.selectExpr(f"'{t.name}' AS table_name", "*")
        for t, id_mapping in merges.items()
    )
    draft.append(MERGED_MEMBERS, union_all(audit_records))

    postings = _remap_member_ids(wh, FACT, merges)
    link_counts = run_concurrently(
        spark, [partial(_rewrite_bridge, wh, draft, k, merges) for k in BRIDGES]
    )
    for kind, counts in zip(BRIDGES, link_counts):
        count_update = {f"{kind}_count": F.coalesce("links_left", f"{kind}_count")}
        postings = (
            postings.join(counts, FACT.id, "left")
            .withColumns(count_update)
            .drop("links_left")
        )
    draft.rewrite(FACT.name, postings.select(*wh.fact.columns))

    merged_wh = Warehouse.of(draft.commit())
    fk_columns = [
        key.column
        for table in dimensions
        for key in foreign_keys_referencing(table)
        if key.child is FACT
    ]
    return with_link_ids(merged_wh, merged_wh.fact.select(FACT.id, *fk_columns))
