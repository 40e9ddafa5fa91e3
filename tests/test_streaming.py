"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from hiremart import open_snapshot, streaming
from hiremart.quality.sql import QUARANTINE_FEED_ROWS
from hiremart.schema import POSTING_FEED
from hiremart.sources.snapshots import Draft, list_versions
from hiremart.streaming import sql
from hiremart.streaming.postings import REJECTED_ROWS
from hiremart.streaming.running import FAN_IN
from tests.comparison import assert_matches_sql, assert_rows
from tests.tables import generate_edge_case_tables, delivered, write_rows


def write_feed_file(input_dir: Path, file_index: int, rows: list[dict]) -> None:
    """Add a file to the feed atomically, so the stream never reads a partial write."""
    hidden_path = input_dir / "posting_feed.parquet" / f".{file_index}"
    write_rows(hidden_path, POSTING_FEED, rows)
    hidden_path.rename(hidden_path.with_name(f"{file_index}.parquet"))


@pytest.mark.parametrize("name", streaming.__all__)
def test_micro_batches_across_restart_match_batch_query(spark, tmp_path, name):
    job = getattr(streaming, name)
    output_dir = f"{tmp_path}/out"
    num_files = FAN_IN + 1
    rows = generate_edge_case_tables()["posting_feed"]
    for file_indices in (range(2), range(2, num_files)):
        for file_index in file_indices:
            write_feed_file(tmp_path, file_index, rows[file_index::num_files])
        result_df = job(spark, str(tmp_path), output_dir, files_per_batch=1)
    assert_matches_sql(result_df, getattr(sql, name.upper()), str(tmp_path))

    snapshot = open_snapshot(spark, output_dir)
    assert snapshot.version == num_files
    assert all(len(table.parts) <= 2 for table in snapshot.tables.values())
    if REJECTED_ROWS.name in snapshot.tables:
        rejected_df = REJECTED_ROWS.read(snapshot).select(
            "feed_id", "source_job_id", "rules"
        )
        assert_matches_sql(rejected_df, QUARANTINE_FEED_ROWS, str(tmp_path))


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_interrupted_batch_is_counted_exactly_once(
    spark, tmp_path, monkeypatch, published
):
    original_commit = Draft.commit
    output_dir = f"{tmp_path}/out"

    def inject_failure(draft):
        if published:
            original_commit(draft)
        raise OSError("stopped")

    write_feed_file(tmp_path, 1, [delivered(1), delivered(1), delivered(2, city=None)])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Draft, "commit", inject_failure)
        streaming.stream_feed_quality(spark, str(tmp_path), output_dir)
    counts_df = streaming.stream_feed_quality(spark, str(tmp_path), output_dir)
    assert_rows(counts_df, [(date(2024, 3, 10), "BoardA", 3, 2, 1, 0)])


def test_correction_updates_aggregates_and_late_original_is_ignored(
    cluster_like, tmp_path
):
    def run_hiring_stream():
        return streaming.stream_hiring_by_country(
            cluster_like, str(tmp_path), f"{tmp_path}/out"
        )

    (tmp_path / "posting_feed.parquet").mkdir()
    assert_rows(run_hiring_stream(), [])
    write_feed_file(
        tmp_path,
        1,
        [delivered(2, source_job_id=7, min_salary="0.01", max_salary="0.02")],
    )
    assert_rows(run_hiring_stream(), [("Vietnam", date(2024, 3, 1), 1, 1, 0.015)])
    correction = delivered(
        3, source_job_id=7, country="UK", posting_date="2001-02-03", job_count=4
    )
    for file_index, row in enumerate(
        [correction, delivered(1, source_job_id=7)], start=2
    ):
        write_feed_file(tmp_path, file_index, [row])
        assert_rows(run_hiring_stream(), [("UK", date(2001, 2, 1), 1, 4, None)])


def test_running_stream_processes_new_files(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    (tmp_path / "posting_feed.parquet").mkdir()
    with ThreadPoolExecutor() as pool:
        job = streaming.stream_upsert_postings
        future = pool.submit(
            job, spark, str(tmp_path), output_dir, every="200 milliseconds"
        )
        deadline = time.monotonic() + 120
        for version in (1, 2):
            write_feed_file(tmp_path, version, [delivered(version)])
            while (
                version not in list_versions(spark, output_dir)
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert_rows(future.result().select("source_job_id"), [(1,), (2,)])
