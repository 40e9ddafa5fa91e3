"""Deterministic surrogate key assignment that never reuses an id."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators.frames import union_all
from hiremart.operators.joins import prefilter_by_keys
from hiremart.operators.numbering import number_rows
from hiremart.plans.feed import valid_rows
from hiremart.schema import FACT, RESERVED_KEYS, Table, foreign_keys_referencing
from hiremart.session import run_concurrently
from hiremart.sources.feed import FeedLike, resolve_feed
from hiremart.sources.warehouse import (
    HIGHEST_IDS,
    Warehouse,
    WarehouseLike,
    open_warehouse,
)


def highest_ids(wh: Warehouse, tables: Sequence[Table]) -> dict[str, int]:
    """Return the id high-water mark for each of ``tables``.

    Uses the value in the snapshot metadata, falling back to a scan. The scan includes referencing
    foreign keys so that a new row never gets an id that orphaned rows still point to.
    """
    tables_to_scan = [table for table in tables if table.name not in wh.highest_ids]
    if not tables_to_scan:
        return dict(wh.highest_ids)
    # Source table -> referenced table name -> source columns that hold its ids.
    id_columns: dict[Table, dict[str, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for table in tables_to_scan:
        id_columns[table][table.name].append(table.id)
        for key in foreign_keys_referencing(table):
            id_columns[key.child][table.name].append(key.column)
    ids = union_all(
        wh.table(source_table).selectExpr(
            *(
                f"greatest({', '.join(cols)}, NULL) AS {name}"
                for name, cols in cols_by_parent.items()
            )
        )
        for source_table, cols_by_parent in id_columns.items()
    )
    max_ids = ids.selectExpr(
        *(f"nvl(max({name}), 0) AS {name}" for name in ids.columns)
    ).first()
    return {**wh.highest_ids, **max_ids.asDict()}


def get_stored_keys(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Return stored (source_job_id, fact_job_id) pairs, prefiltered for a join with ``feed``.

    Includes every stored posting that appears in ``feed``, and possibly others.
    """
    keys = wh.fact.select("source_job_id", "fact_job_id")
    return prefilter_by_keys(keys, feed.select("source_job_id"))


def get_known_keys(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Union ``get_stored_keys`` with the reserved keys, distinguished by a ``was_stored`` flag."""
    keys = {True: get_stored_keys(wh, feed)}
    if wh.has(RESERVED_KEYS):
        keys[False] = wh.table(RESERVED_KEYS)
    return union_all(
        df.withColumn("was_stored", F.lit(flag)) for flag, df in keys.items()
    )


def assign_posting_keys(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    feed: FeedLike | None = None,
) -> DataFrame:
    """Reserve a fact_job_id for each new posting ahead of the load, for use by other systems.

    New postings get consecutive ids in source_job_id order. The warehouse is published with the
    reservations and the updated high-water mark, so later loads honour them and assign higher ids
    to other postings. Returns the ids of every stored or reserved posting with an ``is_new`` flag.
    """
    wh = open_warehouse(spark, warehouse)
    feed_df = resolve_feed(wh, feed)
    feed_keys = valid_rows(feed_df).select("source_job_id").distinct()
    new_keys = feed_keys.join(
        get_known_keys(wh, feed_df).hint("merge"), "source_job_id", "left_anti"
    )
    numbered, max_ids = run_concurrently(
        spark,
        [
            lambda: number_rows(new_keys, ["source_job_id"], "number"),
            lambda: highest_ids(wh, [FACT]),
        ],
    )
    keys = numbered.selectExpr(
        f"number + {max_ids[FACT.name]} AS fact_job_id", "source_job_id"
    )
    draft = wh.next_snapshot(output_dir)
    max_ids[FACT.name] += draft.append(RESERVED_KEYS.name, keys).count()
    draft.notes[HIGHEST_IDS] = max_ids
    reserved = draft.commit().read(RESERVED_KEYS.name)
    return union_all(
        df.select("source_job_id", "fact_job_id", F.lit(is_new).alias("is_new"))
        for df, is_new in ((wh.fact, False), (reserved, True))
    )
