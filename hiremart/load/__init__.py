"""Jobs that load the posting feed into a warehouse, or run a single load step standalone.

``feed`` is a directory containing posting_feed.parquet, or a DataFrame like the one returned by
``read_postings``. Jobs that take a warehouse read the feed from its directory by default.
Jobs that write publish a snapshot under ``output_dir`` and never modify their input.
"""

from hiremart.load.dimensions import (
    build_dim_benefit,
    build_dim_company,
    build_dim_experience,
    build_dim_job,
    build_dim_location,
    build_dim_portal,
    build_dim_preference,
    build_dim_qualification,
    build_dim_skill,
    build_dim_time,
    build_dim_work_type,
    extend_dim_job,
    extend_name_dimensions,
    upsert_dim_company,
)
from hiremart.load.exchange import ingest_posting_files
from hiremart.load.facts import (
    build_benefit_bridge,
    build_fact,
    build_skill_bridge,
    derive_measures,
)
from hiremart.load.keys import assign_posting_keys
from hiremart.load.merge import append_new_postings, build_warehouse, upsert_postings
from hiremart.load.preview import preview_corrections, refresh_salary_report
from hiremart.load.strict import load_batches_strict
from hiremart.load.typed import load_typed_postings

__all__ = [
    "append_new_postings",
    "assign_posting_keys",
    "build_benefit_bridge",
    "build_dim_benefit",
    "build_dim_company",
    "build_dim_experience",
    "build_dim_job",
    "build_dim_location",
    "build_dim_portal",
    "build_dim_preference",
    "build_dim_qualification",
    "build_dim_skill",
    "build_dim_time",
    "build_dim_work_type",
    "build_fact",
    "build_skill_bridge",
    "build_warehouse",
    "derive_measures",
    "extend_dim_job",
    "extend_name_dimensions",
    "ingest_posting_files",
    "load_batches_strict",
    "load_typed_postings",
    "preview_corrections",
    "refresh_salary_report",
    "upsert_dim_company",
    "upsert_postings",
]
