"""Accept or reject each batch atomically, like a database enforcing the same constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.rules import matching_rule_names
from hiremart.load.keys import get_stored_keys
from hiremart.operators.first_come import find_rejected_claimants
from hiremart.operators.joins import lookup
from hiremart.plans.feed import (
    restore_raw_rows,
    validate_rows,
    clean,
    cast_rows,
    without_repeats,
)
from hiremart.sources.feed import FeedLike, resolve_feed
from hiremart.sources.scratch import materialize
from hiremart.sources.snapshots import Draft
from hiremart.sources.warehouse import Warehouse, WarehouseLike, open_warehouse

# Conditions under which a source_job_id in a batch violates uniqueness.
_CONFLICT_RULES = {
    "key_stored": "is_stored",
    "key_repeated_in_batch": "n_rows > 1 AND source_job_id IS NOT NULL",
    "key_in_earlier_batch": "owner < batch_id",
}


def _summarize_batch_keys(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Count total and invalid rows per (batch_id, source_job_id), and flag already stored keys."""
    versions = validate_rows(feed).select(
        "feed_id", "batch_id", "source_job_id", "is_valid"
    )
    batch_keys = (
        versions.distinct()
        .groupBy("batch_id", "source_job_id")
        .agg(
            F.count("*").alias("n_rows"), F.expr("count_if(NOT is_valid) AS n_invalid")
        )
    )
    stored_keys = get_stored_keys(wh, feed).selectExpr(
        "source_job_id", "true AS is_stored"
    )
    return lookup(
        batch_keys,
        stored_keys,
        "source_job_id",
        "left",
        spread_by=["batch_id"],
        sample_from=feed,
    )


def _with_conflicts(batch_keys: DataFrame) -> DataFrame:
    """Add a ``conflicts`` array of violated rule names, as if batches were inserted in order."""

    def exclude_batches(df: DataFrame, batches: DataFrame) -> DataFrame:
        return lookup(df, batches, "claimant", "left_anti", spread_by=["key"])

    renamed = batch_keys.withColumnsRenamed(
        {"batch_id": "claimant", "source_job_id": "key"}
    )
    # These batches fail regardless of earlier ones, so they can't block another batch's keys.
    invalid_batches = (
        renamed.filter("n_invalid > 0 OR n_rows > 1 OR is_stored")
        .select("claimant")
        .distinct()
    )
    candidates = exclude_batches(renamed.select("claimant", "key"), invalid_batches)
    accepted = exclude_batches(candidates, find_rejected_claimants(candidates))
    key_owners = accepted.selectExpr("key AS source_job_id", "claimant AS owner")
    joined = lookup(
        batch_keys, key_owners, "source_job_id", "left", spread_by=["batch_id"]
    )
    return joined.withColumn("conflicts", F.expr(matching_rule_names(_CONFLICT_RULES)))


def load_batches_strict(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    feed: FeedLike | None = None,
) -> DataFrame:
    """Treat each batch of a feed as an atomic insert, attempted in batch_id order.

    A batch is rejected if any row is invalid or has a source_job_id that exists in the warehouse,
    an earlier loaded batch or another row of the same batch. Duplicates of a row count once.

    Publishes three tables: loaded_rows (cleaned and typed), refused_rows (raw, with any row-level
    ``reasons``) and batches (status and counts per batch). Returns the batches table.
    """
    wh = open_warehouse(spark, warehouse)
    feed_df = resolve_feed(wh, feed)
    batch_keys = materialize(
        _with_conflicts(materialize(_summarize_batch_keys(wh, feed_df)))
    )
    totals = batch_keys.groupBy("batch_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_invalid").alias("n_invalid"),
        F.expr("sum(IF(size(conflicts) > 0, n_rows, 0)) AS n_conflicts"),
    )
    status_expr = "IF(n_invalid + n_conflicts = 0, 'loaded', 'refused') AS status"
    draft = Draft.continuing(spark, output_dir)
    batches = draft.write("batches", totals.selectExpr("*", status_expr))

    def join_lookup(
        left: DataFrame, right: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        return lookup(left, right, on, how, spread_by=["feed_id"], sample_from=feed_df)

    def get_rows_by_status(status: str) -> DataFrame:
        batch_ids = batches.filter(F.col("status") == status).select("batch_id")
        return cast_rows(
            without_repeats(join_lookup(feed_df, batch_ids, ["batch_id"], "left_semi"))
        )

    join_keys = ["batch_id", "source_job_id"]
    conflicts = batch_keys.filter("size(conflicts) > 0").select(*join_keys, "conflicts")
    rejected = join_lookup(
        restore_raw_rows(get_rows_by_status("refused")), conflicts, join_keys, "left"
    )
    reasons_expr = "concat(rules, coalesce(conflicts, array())) AS reasons"
    draft.write_all(
        {
            "loaded_rows": clean(get_rows_by_status("loaded")),
            "refused_rows": rejected.selectExpr(*feed_df.columns, reasons_expr),
        }
    )
    draft.commit()
    return batches
