"""Answering all 43 business questions in one run."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hiremart.maintenance.layout import bucket_warehouse
from hiremart.matching import recommend, similar
from hiremart.models import forecast
from hiremart.models.salary import predict_salary
from hiremart.operators.frames import row_counts
from hiremart.operators.partitions import scaled_shuffle_partitions
from hiremart.plans.links import SKILL_MONTHS, skill_counts
from hiremart.reports import (
    benefits,
    employers,
    geography,
    salary,
    skills,
    trends,
    workforce,
)
from hiremart.reports.skill_sets import skill_combinations
from hiremart.schema import FACT, RECRUIT_REQUESTS
from hiremart.session import run_concurrently
from hiremart.sources import files
from hiremart.sources.scratch import materialize, resolve_output_folder, scratch_path
from hiremart.sources.snapshots import Draft, StoredTable, open_snapshot
from hiremart.sources.warehouse import (
    Warehouse,
    WarehouseLike,
    open_warehouse,
    table_path,
)

QUESTIONS = (
    salary.salary_by_country,
    salary.salary_by_industry,
    salary.salary_by_work_type,
    salary.salary_by_qualification,
    salary.salary_by_experience,
    salary.top_paying_roles,
    salary.salary_by_company_size,
    salary.salary_by_preference,
    skills.top_skills,
    skills.salary_by_skill,
    skill_combinations,
    skills.skills_per_industry,
    skills.top_skills_by_industry,
    skills.skill_demand_over_time,
    geography.jobs_by_country,
    geography.top_paying_locations,
    geography.hiring_trend_by_country,
    geography.work_type_mix,
    geography.remote_hotspots,
    employers.jobs_by_industry,
    employers.hiring_trend_by_sector,
    employers.top_hiring_companies,
    employers.jobs_by_portal,
    employers.portal_specialization,
    employers.hiring_diversity,
    trends.postings_by_year,
    trends.salary_trend,
    trends.skill_demand_trend,
    trends.hiring_trend_by_industry,
    trends.growing_industries,
    trends.growing_skills,
    benefits.top_benefits,
    benefits.salary_by_benefit,
    benefits.benefits_per_industry,
    benefits.benefits_by_company_size,
    workforce.preference_by_role,
    workforce.qualifications_by_industry,
    workforce.experience_demand,
    workforce.experience_by_work_type,
    predict_salary,
    forecast.forecast_hot_skills,
    similar.similar_postings,
    recommend.recommend_markets,
)


def _fingerprint(wh: Warehouse, requests: str) -> str:
    """Text that identifies the input files, and changes when any of them does."""
    sources = [wh.sources[table.name] for table in wh.layout]
    if not all(isinstance(source, StoredTable) for source in sources):
        raise ValueError(
            "Reports are published from a stored warehouse, not from a view of one."
        )
    paths = [requests, *(part for source in sources for part in source.parts)]
    stamps = "\n".join(files.path_fingerprint(wh.spark, path) for path in paths)
    return hashlib.sha256(stamps.encode()).hexdigest()


def _precompute_shared_tables(wh: Warehouse) -> Warehouse:
    """``wh`` after the work that many questions have in common.

    The fact and each bridge are shuffled once, into the same buckets, so that no question shuffles
    them again to join them. The four questions on skills over time share one table of months.
    """
    if not wh.sources[FACT.name].buckets:
        bucket_warehouse(wh.spark, wh, folder := scratch_path(wh.spark))
        wh = open_warehouse(wh.spark, folder)
    return wh.with_tables(**{SKILL_MONTHS: materialize(skill_counts(wh, "month"))})


def publish_all_reports(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    requests: str | None = None,
    at_once: int = 8,
) -> DataFrame:
    """Answer every business question from one snapshot, each under ``<output_dir>/<report>``.

    Each answer is published on its own, with a fingerprint of the input. A run that follows a stop
    computes only the answers that are missing or came from other input. ``at_once`` reports run
    side by side. Returns each ``report`` with its ``row_count``.
    """
    wh = open_warehouse(spark, warehouse)
    root = resolve_output_folder(spark, output_dir)
    requests = requests or table_path(wh.folder, RECRUIT_REQUESTS)
    fingerprint = _fingerprint(wh, requests)
    arguments = {
        predict_salary: {"output_dir": f"{root}/salary_model"},
        similar.similar_postings: {"requests": requests},
        recommend.recommend_markets: {"requests": requests},
    }

    published = {
        q.__name__: open_snapshot(spark, f"{root}/{q.__name__}") for q in QUESTIONS
    }
    inputs = {name: own and own.notes.get("input") for name, own in published.items()}
    # The last questions take longest, so they start first.
    pending = [q for q in reversed(QUESTIONS) if inputs[q.__name__] != fingerprint]

    def answer(question, shared: Warehouse) -> None:
        name = question.__name__
        draft = Draft(spark, f"{root}/{name}")
        draft.write(name, question(spark, shared, **arguments.get(question, {})))
        draft.notes["input"] = fingerprint
        published[name] = draft.commit()

    if pending:
        with scaled_shuffle_partitions(wh.bridge("skill")):
            shared = _precompute_shared_tables(wh)
            run_concurrently(
                spark, [partial(answer, q, shared) for q in pending], at_once
            )
    answers = {name: snapshot.read(name) for name, snapshot in published.items()}
    return row_counts(answers).withColumnRenamed("table_name", "report")
