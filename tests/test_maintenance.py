"""Tests for warehouse deletes, repairs and storage layout changes."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from hiremart import lookups, maintenance, open_warehouse, quality, reports
from hiremart.maintenance.layout import FACT_SORT_ORDERS
from hiremart.schema import BRIDGES, STAR_LAYOUT
from tests.comparison import assert_rows, collect_tables, explain_plan, rows_of


def has_same_contents(spark, left: str, right: str) -> bool:
    """Return whether two warehouses hold the same rows, using ``repr`` so NaN equals NaN."""
    return (
        len(
            {
                repr(collect_tables(open_warehouse(spark, path)))
                for path in (left, right)
            }
        )
        == 1
    )


def is_sorted_in_every_file(df, order) -> bool:
    for file_uri in df.inputFiles():
        rows = pq.ParquetFile(urlparse(file_uri).path).read(list(order)).to_pylist()
        sort_keys = [
            [(row[column] is not None, row[column]) for column in order] for row in rows
        ]
        if sort_keys != sorted(sort_keys):
            return False
    return True


def test_cascade_delete_removes_only_the_posting_and_its_bridge_rows(
    spark, six, tmp_path, stopped_before_publishing
):
    output = str(tmp_path)
    request_df = spark.sql("SELECT 102L AS source_job_id")
    open_warehouse(spark, six).next_snapshot(output).commit()
    before = collect_tables(open_warehouse(spark, output))
    with stopped_before_publishing():
        maintenance.delete_postings_cascade(spark, output, output, request_df)
    assert collect_tables(open_warehouse(spark, output)) == before

    expected = {
        name: [row for row in rows if name.startswith("dim_") or row[0] != 2]
        for name, rows in before.items()
    }
    for _ in range(2):
        maintenance.delete_postings_cascade(spark, output, output, request_df)
        assert collect_tables(open_warehouse(spark, output)) == expected


def test_restrict_delete_is_atomic_per_request(spark, six, tmp_path):
    output = str(tmp_path)
    maintenance.delete_postings_cascade(
        spark,
        six,
        output,
        spark.sql("VALUES (105L), (106L) AS requests(source_job_id)"),
    )
    before = collect_tables(open_warehouse(spark, output))
    skill_ids = {name: skill_id for skill_id, name in before["dim_skill"]}
    (cedar_id,) = (row[0] for row in before["dim_company"] if row[1] == "Cedar")
    requests_df = spark.createDataFrame(
        [(1, cedar_id, None), (1, None, skill_ids["SQL"]), (2, 99, skill_ids["Excel"])],
        "request_id bigint, company_id bigint, label_id bigint",
    )
    result_df = maintenance.delete_members_restrict(spark, output, output, requests_df)
    assert_rows(result_df, [(1, 2, 2, 1, "refused", 0), (2, 2, 1, 0, "done", 1)])
    before["dim_skill"].remove((skill_ids["Excel"], "Excel"))
    assert collect_tables(open_warehouse(spark, output)) == before


def test_repair_leaves_only_findings_that_need_manual_review(spark, awkward, tmp_path):
    output = str(tmp_path)
    maintenance.repair_warehouse(spark, awkward, output)
    findings_df = quality.audit_consistency(spark, output)
    assert set(rows_of(findings_df, "finding")) == {("negative_maximum",)}
    violations_df = quality.check_references(spark, output)
    assert violations_df.filter("constraint_name RLIKE 'skill|benefit'").isEmpty()
    wh = open_warehouse(spark, awkward)
    deduplicated_wh = wh.with_tables(
        **{t.name: wh.table(t).distinct() for t in BRIDGES.values()}
    )
    for view in (lookups.posting_star_view, lookups.posting_link_rows):
        assert rows_of(view(spark, output)) == rows_of(view(spark, deduplicated_wh))


@pytest.mark.parametrize("order", FACT_SORT_ORDERS)
def test_clustering_sorts_within_files_and_preserves_rows(
    spark, awkward, tmp_path, order
):
    maintenance.cluster_warehouse(spark, awkward, str(tmp_path), order)
    wh = open_warehouse(spark, str(tmp_path))
    assert is_sorted_in_every_file(wh.fact, FACT_SORT_ORDERS[order])
    assert is_sorted_in_every_file(wh.bridge("skill"), ["fact_job_id"])
    assert has_same_contents(spark, awkward, str(tmp_path))


def test_clustering_enables_partition_pruning_and_predicate_pushdown(
    spark, awkward, tmp_path
):
    maintenance.cluster_warehouse(spark, awkward, str(tmp_path))
    for job in (lookups.slice_period, lookups.search_postings, reports.growing_skills):
        assert rows_of(job(spark, str(tmp_path))) == rows_of(job(spark, awkward))
    plan = explain_plan(lookups.slice_period(spark, str(tmp_path)))
    assert "PartitionFilters: [isnotnull(posting_year" in plan
    assert (
        "GreaterThanOrEqual(posting_date,2022-11-15)" in plan
        and "In(location_id" in plan
    )
    plan = explain_plan(reports.growing_industries(spark, str(tmp_path)))
    assert "PartitionFilters: [isnotnull(posting_year" in plan


def test_bucketed_fact_to_bridge_join_avoids_shuffle(spark, awkward, tmp_path):
    output = str(tmp_path / "Anna's copy")
    report = reports.top_skills_by_industry
    maintenance.bucket_warehouse(spark, awkward, output, buckets=3)
    assert "hashpartitioning(fact_job_id" in explain_plan(report(spark, awkward))
    assert "hashpartitioning(fact_job_id" not in explain_plan(report(spark, output))
    assert rows_of(report(spark, output)) == rows_of(report(spark, awkward))
    assert has_same_contents(spark, awkward, output)
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_published_snapshot_is_self_contained_and_queryable_with_sql(
    spark, awkward, tmp_path
):
    session = spark.newSession()
    maintenance.publish_warehouse_snapshot(session, awkward, str(tmp_path))
    for table in STAR_LAYOUT:
        view_df = session.table(table.name)
        assert view_df.dtypes == list(table.columns.items())
        assert all(str(tmp_path) in file_uri for file_uri in view_df.inputFiles())
    names_df = session.sql("SELECT preference_name FROM dim_preference")
    assert rows_of(names_df) == [("Both",), ("Female",)]
