"""Streaming upserts that maintain the current version of each posting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hiremart.plans.feed import (
    validate_and_deduplicate,
    newest_versions,
    split_valid_and_rejected,
    with_link_counts,
    without_repeats,
)
from hiremart.session import run_concurrently
from hiremart.sources.scratch import brief_scratch
from hiremart.sources.snapshots import Draft
from hiremart.streaming.running import IncrementalTable, run_stream

# Both tables derive their increments from the output of ``validate_and_deduplicate``.
CURRENT_POSTINGS = IncrementalTable(
    "current_postings",
    lambda rows: with_link_counts(split_valid_and_rejected(rows)[0]),
    newest_versions,
)
REJECTED_ROWS = IncrementalTable(
    "rejected_rows", lambda rows: split_valid_and_rejected(rows)[1], without_repeats
)


def _apply_batch(draft: Draft, batch: DataFrame) -> None:
    tables = (CURRENT_POSTINGS, REJECTED_ROWS)
    with brief_scratch(draft.spark) as materialize:
        rows = materialize(validate_and_deduplicate(batch))
        run_concurrently(
            draft.spark, [partial(t.add, draft, t.increment(rows)) for t in tables]
        )


def stream_upsert_postings(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each posting, handling duplicate, late and out-of-order rows.

    An older or invalid version never replaces a newer one. Invalid rows are saved to rejected_rows
    with their failed validation rules. Use ``CURRENT_POSTINGS.read`` to get all table columns.
    """
    snapshot = run_stream(
        spark, feed_dir, output_dir, _apply_batch, files_per_batch, every
    )
    return CURRENT_POSTINGS.read(snapshot).select(
        "source_job_id",
        "feed_id",
        "posting_date",
        "country",
        "company_name",
        "role",
        "min_salary",
        "max_salary",
        "job_count",
        "skill_count",
    )
