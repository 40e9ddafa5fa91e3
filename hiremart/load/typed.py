"""Load unversioned posting files, which have no column to identify the latest row."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.load.loader import load_into
from hiremart.operators.frames import union_all
from hiremart.operators.joins import lookup, materialize_for_size_estimate
from hiremart.plans.feed import (
    restore_raw_rows,
    validate_rows,
    clean,
    cast_rows,
    without_repeats,
)
from hiremart.plans.links import with_name_list
from hiremart.plans.star import star_join
from hiremart.schema import LINK_KINDS, POSTING_FEED
from hiremart.sources.feed import read_postings
from hiremart.sources.scratch import materialize
from hiremart.sources.warehouse import Warehouse

# Ingestion metadata, not attributes of the posting.
DELIVERY_COLUMNS = ("feed_id", "batch_id", "received_at")

# Normalize cleaned rows for comparison: treat arrays as sets and -0.0 as 0.0.
_COMPARISON_EXPRS = {
    **{name: name for name in POSTING_FEED.columns if name not in DELIVERY_COLUMNS},
    **{f"{kind}s": f"sort_array({kind}s)" for kind in LINK_KINDS},
    **{name: f"{name} + 0D" for name in ("latitude", "longitude")},
}

_STATUS_EXPR = """CASE min(digest) = max(digest)
    WHEN true THEN 'loaded' WHEN false THEN 'conflict' ELSE 'invalid' END AS status"""


def _read_folder(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    df = read_postings(spark, folder, file_format, skill_lists=True)
    skills_is_string = dict(df.dtypes)["skills"] == "string"
    return df.withColumn("skills", F.split("skills", ",")) if skills_is_string else df


def _verdicts(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``status`` per source_job_id, shuffling hashes instead of full rows."""
    hash_expr = f"IF(is_valid, sha2(to_json(struct({', '.join(_COMPARISON_EXPRS.values())})), 256), NULL)"
    return (
        clean(validate_rows(df.filter("source_job_id IS NOT NULL")), "is_valid")
        .selectExpr("source_job_id", f"unhex({hash_expr}) AS digest")
        .groupBy("source_job_id")
        .agg(F.count("*").alias("n_rows"), F.expr(_STATUS_EXPR))
    )


def load_typed_postings(
    spark: SparkSession, folders: str | Mapping[str, str], output_dir: str | None = None
) -> DataFrame:
    """Load unversioned files with native date, decimal and array types into a new warehouse.

    ``folders`` is either a single Parquet folder or a mapping of folders to file formats.
    Valid rows are deduplicated after cleaning. If a posting's valid rows conflict, none is
    loaded; they go to the rejected_rows table along with the invalid rows.

    Returns each source_job_id with its input row count (``n_rows``), its ``status`` (loaded,
    conflict or invalid), and selected posting columns if it was loaded.
    """
    formats = {folders: "parquet"} if isinstance(folders, str) else folders
    input_df = materialize(
        union_all(_read_folder(spark, *source) for source in formats.items())
    )
    statuses = materialize(_verdicts(input_df))
    conflicting_keys = materialize_for_size_estimate(
        statuses.filter("status = 'conflict'").select("source_job_id")
    )
    join_conflicts = partial(
        lookup, input_df, conflicting_keys, "source_job_id", spread_by=["feed_id"]
    )

    empty_wh = Warehouse.empty(spark)
    draft = empty_wh.next_snapshot(output_dir)
    load_into(draft, empty_wh, join_conflicts("left_anti"))
    rejected = restore_raw_rows(cast_rows(without_repeats(join_conflicts("left_semi"))))
    rules = F.expr("IF(size(rules) = 0, array('conflicting_rows'), rules)")
    draft.append("rejected_rows", rejected.withColumn("rules", rules))
    wh = Warehouse.of(draft.commit())

    postings = star_join(wh, ["full_date", "company_name", "role"])
    for kind in LINK_KINDS:
        postings = with_name_list(wh, postings, kind)
    columns = (
        "company_name",
        "role",
        "min_salary",
        "max_salary",
        "job_count",
        "skills",
        "benefits",
    )
    loaded = postings.selectExpr("source_job_id", "full_date AS posting_date", *columns)
    return statuses.join(loaded.hint("merge"), "source_job_id", "left")
