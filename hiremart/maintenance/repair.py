"""Repair stored values that can be derived from other warehouse data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.periods import CALENDAR_FIELDS
from hiremart.load.keys import highest_ids
from hiremart.operators.frames import row_counts
from hiremart.operators.joins import lookup
from hiremart.plans.links import join_by_posting, with_bridge_row_counts
from hiremart.quality.consistency import INCONSISTENT_DATE_FIELDS
from hiremart.quality.constraints import check_references
from hiremart.schema import BRIDGES, DIM_JOB, DIM_TIME, FACT, MEMBER_TABLES
from hiremart.session import run_concurrently
from hiremart.sources.scratch import materialize
from hiremart.sources.warehouse import (
    HIGHEST_IDS,
    Warehouse,
    WarehouseLike,
    open_warehouse,
)

_DERIVED_FACT_COLUMNS = ("job_id", "skill_count", "benefit_count")


def _find_duplicate_jobs(wh: Warehouse) -> DataFrame:
    """Among null-role jobs, map each duplicate job_id to its title's lowest id, ``kept_id``."""
    null_role_jobs = wh.table(DIM_JOB).filter("role IS NULL")
    min_ids = null_role_jobs.groupBy("job_title").agg(F.min("job_id").alias("kept_id"))
    jobs = lookup(null_role_jobs, min_ids, "job_title", spread_by=["job_id"])
    return jobs.filter("job_id > kept_id").select("job_id", "kept_id")


def _select_orphan_links(orphans: DataFrame, kind: str) -> DataFrame:
    violations = orphans.filter(
        F.col("constraint_name").isin(f"fk_{kind}", f"fk_fact_job_{kind}")
    )
    return violations.selectExpr("fact_job_id", f"member_id AS {kind}_id")


def _repair_fact(wh: Warehouse, duplicate_jobs: DataFrame) -> DataFrame:
    postings = lookup(
        wh.fact, duplicate_jobs, "job_id", "left", spread_by=["fact_job_id"]
    )
    counts = {f"{kind}_count": F.col(f"{kind}_links").cast("int") for kind in BRIDGES}
    return (
        with_bridge_row_counts(wh, postings, *BRIDGES)
        .withColumns({"job_id": F.coalesce("kept_id", "job_id"), **counts})
        .select(*wh.fact.columns)
    )


def repair_warehouse(
    spark: SparkSession, warehouse: WarehouseLike, output_dir: str | None = None
) -> DataFrame:
    """Repair data quality issues that have an unambiguous fix and publish a new snapshot.

    Calendar fields are recomputed from full_date. Null-role jobs are deduplicated by title, keeping
    the lowest id and remapping postings to it. Links without a posting or a label are dropped,
    links are deduplicated, and link counts are recomputed. No posting is removed, and out-of-range
    values are left for manual review. Returns the affected ``row_count`` for each ``repair``.
    """
    wh = open_warehouse(spark, warehouse)
    duplicate_jobs, orphans, max_ids = run_concurrently(
        spark,
        [
            lambda: materialize(_find_duplicate_jobs(wh)),
            lambda: materialize(check_references(spark, wh)),
            lambda: highest_ids(wh, [*MEMBER_TABLES, FACT]),
        ],
    )
    dates = wh.table(DIM_TIME)
    affected = {
        "date_fields": dates.filter(INCONSISTENT_DATE_FIELDS),
        "repeated_null_role": duplicate_jobs,
    }
    tables = {
        DIM_TIME.name: dates.withColumns(
            {name: F.expr(v) for name, v in CALENDAR_FIELDS.items()}
        ),
        DIM_JOB.name: wh.table(DIM_JOB).join(duplicate_jobs, "job_id", "left_anti"),
    }
    for kind, bridge in BRIDGES.items():
        links = wh.table(bridge)
        orphan_links = _select_orphan_links(orphans, kind)
        key = [*bridge.primary_key]
        affected[f"orphan_{kind}_links"] = links.join(orphan_links, key, "left_semi")
        link_counts = materialize(
            links.join(orphan_links, key, "left_anti").groupBy(*key).count()
        )
        duplicate_links = link_counts.filter("count > 1").selectExpr(
            "explode(sequence(2, count))"
        )
        affected[f"repeated_{kind}_links"], tables[bridge.name] = (
            duplicate_links,
            link_counts.drop("count"),
        )

    draft = wh.next_snapshot(output_dir)
    draft.notes[HIGHEST_IDS] = max_ids
    run_concurrently(
        spark, [partial(draft.rewrite, *table) for table in tables.items()]
    )
    repaired_wh = wh.with_tables(**{name: draft.read(name) for name in tables})
    fact = draft.rewrite(FACT.name, _repair_fact(repaired_wh, duplicate_jobs))
    draft.commit()

    after = fact.select("fact_job_id", F.struct(*_DERIVED_FACT_COLUMNS).alias("after"))
    is_changed = "{0} IS DISTINCT FROM after.{0}".format
    postings = join_by_posting(
        wh.fact.select("fact_job_id", *_DERIVED_FACT_COLUMNS), after
    )
    changed = materialize(
        postings.filter(" OR ".join(map(is_changed, _DERIVED_FACT_COLUMNS)))
    )
    affected |= {
        name: changed.filter(is_changed(name)) for name in _DERIVED_FACT_COLUMNS
    }
    return row_counts(affected).withColumnRenamed("table_name", "repair")
