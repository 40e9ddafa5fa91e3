"""Nightly job that publishes an upsert, requested deletes and a monthly summary as one snapshot.

The summary holds only additive measures. It is updated incrementally by subtracting the affected
postings' contributions before the run and adding their contributions after it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.measures import (
    JOBS,
    N_SALARIED,
    POSTINGS,
    Measure,
    avg_salary_from_totals,
)
from hiremart.load.loader import load_into
from hiremart.maintenance.deletes import delete_from
from hiremart.operators.frames import union_all
from hiremart.operators.joins import (
    lookup,
    prefilter_by_keys,
    materialize_for_size_estimate,
)
from hiremart.operators.partitions import scaled_shuffle_partitions
from hiremart.plans.links import deduplicate_links_by_name
from hiremart.plans.star import roll_up, summarize
from hiremart.schema import BRIDGES, DELETE_REQUESTS, DIM_COMPANY, FACT
from hiremart.session import run_concurrently
from hiremart.sources.feed import FeedLike, resolve_feed
from hiremart.sources.scratch import materialize
from hiremart.sources.snapshots import open_snapshot
from hiremart.sources.warehouse import (
    Warehouse,
    WarehouseLike,
    open_warehouse,
    read_requests,
)

# Both the table name and the snapshot metadata key that records which version it summarizes.
SUMMARY_TABLE = "monthly_summary"

_SUMMARY_KEY = ("subject", "name", "period")
# Sum pay as a decimal so that incremental updates don't accumulate rounding errors.
_HALF_CENTS = Measure(
    "half_cents", "CAST((min_salary + max_salary) * 100 AS decimal(38,0))"
)
_MEASURES = (POSTINGS, JOBS, _HALF_CENTS, N_SALARIED)


def _build_summary(wh: Warehouse) -> DataFrame:
    def summarize_by(subject: str, column: str, df: DataFrame) -> DataFrame:
        totals = summarize(wh, [column, "month_start"], _MEASURES, df)
        return totals.select(F.lit(subject), "*").toDF(
            *_SUMMARY_KEY, *(m.name for m in _MEASURES)
        )

    link_summaries = [
        summarize_by(kind, f"{kind}_name", deduplicate_links_by_name(wh, kind))
        for kind in BRIDGES
    ]
    return union_all(
        [
            *(summarize_by(name, name, wh.fact) for name in ("country", "industry")),
            *link_summaries,
        ]
    )


def _get_or_build_summary(wh: Warehouse) -> DataFrame:
    """Return the stored summary, or rebuild it if missing or another job has published since."""
    snapshot = wh.version and open_snapshot(wh.spark, wh.folder, wh.version)
    if (
        snapshot
        and snapshot.notes.get(SUMMARY_TABLE) == wh.version
        and snapshot.tables == wh.sources
    ):
        return snapshot.read(SUMMARY_TABLE)
    return materialize(_build_summary(wh))


def _summarize_postings(wh: Warehouse, ids: DataFrame) -> DataFrame:
    """Compute the summary totals for the postings with the given ``ids``."""
    tables = {
        bridge.name: prefilter_by_keys(wh.table(bridge), ids)
        for bridge in BRIDGES.values()
    }
    tables[FACT.name] = materialize(wh.fact.join(ids, FACT.id, "left_semi"))
    return _build_summary(wh.with_tables(**tables))


def _find_postings_with_changed_industry(
    before: Warehouse, after: Warehouse
) -> DataFrame:
    """Return postings whose company's industry changed between ``before`` and ``after``."""
    old, new = (
        wh.table(DIM_COMPANY).select("company_id", "industry") for wh in (before, after)
    )
    changed_companies = materialize_for_size_estimate(
        old.subtract(new).select("company_id")
    )
    return lookup(
        before.fact, changed_companies, "company_id", "left_semi", spread_by=[FACT.id]
    )


def nightly_refresh(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    feed: FeedLike | None = None,
    requests: DataFrame | str | None = None,
) -> DataFrame:
    """Upsert a feed, delete the requested postings, and incrementally update the monthly summary.

    The upsert behaves like ``upsert_postings``, and deletes also apply to newly upserted postings.
    The warehouse and its monthly_summary table are published together, so an interrupted run is
    safe to retry. Returns the summary: ``postings``, ``jobs`` and ``avg_salary`` by ``subject``
    (country, industry, skill or benefit), ``name`` and ``period`` (the first day of the month).
    """
    before = open_warehouse(spark, warehouse)
    draft = before.next_snapshot(output_dir)
    upsert_task = partial(
        load_into, draft, before, resolve_feed(before, feed), "replace"
    )
    with scaled_shuffle_partitions(before.bridge("skill")):
        summary, upserted = run_concurrently(
            spark, [partial(_get_or_build_summary, before), upsert_task]
        )
        deleted = delete_from(draft, read_requests(before, DELETE_REQUESTS, requests))
        after = Warehouse(
            spark, {table.name: draft.read(table.name) for table in before.layout}
        )

        affected = (
            upserted,
            deleted,
            _find_postings_with_changed_industry(before, after),
        )
        ids = materialize(union_all(df.select(FACT.id) for df in affected).distinct())
        old_totals, new_totals = run_concurrently(
            spark, [partial(_summarize_postings, wh, ids) for wh in (before, after)]
        )
        negated_totals = old_totals.withColumns(
            {measure.name: -F.col(measure.name) for measure in _MEASURES}
        )
        totals = roll_up(
            union_all([summary, negated_totals, new_totals]), _SUMMARY_KEY, _MEASURES
        )
        draft.write(SUMMARY_TABLE, totals.filter("postings > 0"))
    draft.notes[SUMMARY_TABLE] = draft.version
    avg_salary = avg_salary_from_totals(F.col("half_cents").cast("double")).alias(
        "avg_salary"
    )
    return (
        draft.commit()
        .read(SUMMARY_TABLE)
        .select(*_SUMMARY_KEY, "postings", "jobs", avg_salary)
    )
