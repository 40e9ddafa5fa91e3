"""Feed export and import in CSV, JSON Lines and Parquet formats."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.text import cleaned, clean_array_entries
from hiremart.operators.frames import union_all
from hiremart.plans.feed import cast_rows
from hiremart.session import run_concurrently
from hiremart.sources.feed import (
    FILE_FORMATS,
    FeedLike,
    open_feed,
    read_postings,
    write_postings,
)
from hiremart.sources.scratch import resolve_output_folder


def export_feed(postings: DataFrame, output_dir: str | None = None) -> dict[str, str]:
    """Write ``postings`` in every file format to new folders, and return each format's folder."""
    spark = postings.sparkSession
    export_dir = (
        f"{resolve_output_folder(spark, output_dir)}/export-{uuid.uuid4().hex[:12]}"
    )
    folders = {
        file_format: f"{export_dir}/{file_format}" for file_format in FILE_FORMATS
    }
    write_tasks = [
        partial(write_postings, postings, folders[fmt], fmt) for fmt in folders
    ]
    run_concurrently(spark, write_tasks)
    return folders


def read_posting_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read each folder and count identical rows per ``file_format`` and feed_id as ``copies``.

    Text is cleaned and values are cast, with null for failed casts. No row is rejected.
    """
    rows = union_all(
        cast_rows(read_postings(spark, folder, file_format)).selectExpr(
            f"'{file_format}' AS file_format",
            "feed_id",
            "source_job_id",
            *(
                f"{cleaned(name)} AS {name}"
                for name in ("company_name", "job_title", "skills")
            ),
            "posting_date",
            "min_salary",
            f"size({clean_array_entries('benefits')}) AS benefit_count",
        )
        for file_format, folder in folders.items()
    )
    key_columns = rows.columns[:2]
    value_columns = rows.columns[2:]
    row_counts = rows.groupBy(*key_columns, *value_columns).agg(
        F.count("*").alias("copies")
    )
    return row_counts.select(*key_columns, "copies", *value_columns)


def ingest_posting_files(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Export a feed in all three file formats, and read each back for reconciliation.

    Every run exports to a new folder ``<output_dir>/export-<run>/<format>``.
    """
    return read_posting_folders(spark, export_feed(open_feed(spark, feed), output_dir))
