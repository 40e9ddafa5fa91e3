"""Tests for streaming exact deduplication, checked against grouping by case-normalized text."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hiremart.llm import copies, drop_copies, find_copies
from tests.comparison import assert_rows, explain_plan, rows_of
from tests.conftest import SimulatedJobKill
from tests.llm.corpora import Row, documents, normalize_case, make_edge_case_rows

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]
ROWS = [
    *make_edge_case_rows(),
    *((n, f"{'Tt'[n % 2]}ext {min(n, 5)}") for n in range(40)),
]


def compute_expected_duplicates(rows: list[Row]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids_by_text[normalize_case(text)].append(doc_id)
    return [
        (doc_id, ids[-1], len(ids), row_number == len(ids))
        for ids in ids_by_text.values()
        for row_number, doc_id in enumerate(ids, start=1)
    ]


@pytest.mark.parametrize("digest", [copies.sha256, F.length])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    cluster_like, tmp_path, digest
):
    documents(cluster_like, ROWS).write.parquet(
        docs_dir := str(tmp_path / "with space")
    )
    assert_rows(
        find_copies(cluster_like, docs_dir, digest=digest).select(RESULT_COLUMNS),
        compute_expected_duplicates(ROWS),
    )


def test_state_survives_restart_and_only_new_files_are_hashed(
    spark, tmp_path, monkeypatch
):
    docs_dir = str(tmp_path / "docs")
    index_dir = str(tmp_path / "index")
    documents(spark, ROWS[0::2]).write.parquet(docs_dir)
    assert_rows(
        find_copies(spark, docs_dir, index_dir).select(RESULT_COLUMNS),
        compute_expected_duplicates(ROWS[0::2]),
    )

    def kill_job(*_) -> None:
        raise SimulatedJobKill

    documents(spark, ROWS[1::2]).write.parquet(docs_dir, mode="append")
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobKill):
        patch.setattr(copies, "settings_held", kill_job)
        find_copies(spark, docs_dir, index_dir)
    assert_rows(
        find_copies(spark, docs_dir, index_dir).select(RESULT_COLUMNS),
        compute_expected_duplicates(ROWS),
    )
    assert spark.read.parquet(f"{index_dir}/ledger").count() == len(ROWS)


def test_keeps_one_unchanged_row_per_text_without_python_udfs(spark, tmp_path):
    documents(spark, ROWS).write.parquet(docs_dir := str(tmp_path / "docs"))
    source_df = spark.read.parquet(docs_dir)
    for docs_df in (source_df, source_df.filter("doc_id < 20")):
        deduped_df, rows = drop_copies(docs_df), rows_of(docs_df, "doc_id", "text")
        assert_rows(
            deduped_df.select("doc_id"),
            [row[:1] for row in compute_expected_duplicates(rows) if row[-1]],
        )
        assert set(rows_of(deduped_df)) <= set(rows_of(docs_df))
        assert "Python" not in explain_plan(deduped_df) and "Arrow" not in explain_plan(
            deduped_df
        )


def test_empty_input(spark):
    assert rows_of(drop_copies(documents(spark, []))) == []
