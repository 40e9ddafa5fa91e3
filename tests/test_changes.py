"""Check that changes to a published warehouse process only affected data and preserve the rest."""

from __future__ import annotations

from dataclasses import replace

import pytest

from hiremart import load, lookups, maintenance, open_warehouse, reports
from hiremart.quality.constraints import schema_differences
from hiremart.schema import BRIDGES, FACT
from hiremart.sources.snapshots import Draft, expired_paths, open_snapshot
from hiremart.streaming.running import key_range_filter
from tests.comparison import assert_rows, collect_tables, explain_plan, rows_of
from tests.tables import delivered, make_fact_row, write_tables

LAYOUTS = [
    maintenance.cluster_warehouse,
    maintenance.bucket_warehouse,
    maintenance.index_links_by_label,
]


def delete(spark, folder: str, source_job_id: int) -> None:
    request_df = spark.sql(f"SELECT {source_job_id} AS source_job_id")
    maintenance.delete_postings_cascade(spark, folder, folder, request_df)


@pytest.mark.parametrize("lay_out", LAYOUTS)
def test_delete_rewrites_only_affected_files_and_preserves_layout(
    spark, six, tmp_path, lay_out
):
    lay_out(spark, six, folder := str(tmp_path / "Anna's copy"))
    before = open_warehouse(spark, folder)
    delete(spark, folder, 999)
    assert open_warehouse(spark, folder).sources == before.sources

    delete(spark, folder, 102)
    after = open_warehouse(spark, folder)
    (rewritten_path,) = set(before.fact.inputFiles()) - set(after.fact.inputFiles())
    expected = collect_tables(before)
    for name in (table.name for table in (FACT, *BRIDGES.values())):
        assert replace(after.sources[name], parts=()) == replace(
            before.sources[name], parts=()
        )
        expected[name] = [row for row in expected[name] if row[0] != 2]
    assert collect_tables(after) == expected
    if lay_out is maintenance.bucket_warehouse:
        assert "partitioning(fact_job_id" not in explain_plan(
            reports.salary_by_skill(spark, after)
        )
        (expired_path,) = (
            path for path in expired_paths(spark, folder) if FACT.name in path
        )
        assert expired_path.endswith(rewritten_path.rpartition("/")[2])


def test_delete_and_publish_preserve_auxiliary_tables_and_attachments(
    spark, six, tmp_path
):
    folder = f"{tmp_path}/out"
    feed_path = write_tables(tmp_path, posting_feed=[delivered(107)])
    load.assign_posting_keys(spark, six, folder, feed_path)
    draft = Draft.continuing(spark, folder)
    spark.range(1).write.parquet(attachment_path := draft.attach("model"))
    draft.commit()
    stale_warehouse = open_warehouse(spark, folder)
    delete(spark, folder, 101)
    with pytest.raises(FileExistsError):
        maintenance.publish_warehouse_snapshot(spark, stale_warehouse, folder)
    maintenance.publish_warehouse_snapshot(spark.newSession(), folder, folder)
    snapshot = open_snapshot(spark, folder)
    assert (
        "rejected_rows" in snapshot.tables
        and snapshot.attachment("model") == attachment_path
    )
    assert_rows(snapshot.read("reserved_keys"), [(7, 107)])


@pytest.mark.parametrize(
    ("job", "column", "first_new"),
    [
        (load.upsert_dim_company, "company_id", 41),
        (load.extend_dim_job, "job_id", 31),
        (load.extend_name_dimensions, "label_id", 61),
    ],
)
def test_new_surrogate_keys_do_not_collide_with_orphaned_foreign_keys(
    spark, tmp_path, job, column, first_new
):
    folder = write_tables(
        tmp_path,
        fact_job_posting=[make_fact_row(1, job_id=30, company_id=40, portal_id=50)],
        bridge_job_benefit=[(9, 60)],
        posting_feed=[delivered(2)],
    )
    assert min(rows_of(job(spark, folder), column)) == (first_new,)


def test_schema_validation_checks_types_in_every_table_part(spark, six, tmp_path):
    draft = open_warehouse(spark, six).next_snapshot(str(tmp_path))
    draft.append(
        "bridge_job_skill", spark.sql("SELECT 1L AS fact_job_id, 'x' AS skill_id")
    )
    draft.commit()
    differences = schema_differences(open_warehouse(spark, str(tmp_path)))
    assert differences == ["bridge_job_skill.skill_id should be bigint but is string"]


def test_search_pushes_down_label_filters_to_both_bridges_without_shuffling_postings(
    spark, six
):
    search_labels = ["SQL", "Spark"], ["Health", "Bonus"]
    plan = explain_plan(
        lookups.postings_with_skills_or_benefits(spark, six, *search_labels)
    )
    assert (
        "In(skill_id" in plan
        and "In(benefit_id" in plan
        and "SortMergeJoin" not in plan
    )


def test_micro_batch_key_ranges_are_pushed_down_to_scan(spark, six):
    batch_df = spark.sql("VALUES (102L), (103L), (9000L) AS batch(source_job_id)")
    history_df = open_warehouse(spark, six).fact.filter(
        key_range_filter(batch_df, "source_job_id")
    )
    assert (
        "LessThanOrEqual(source_job_id,103)" in explain_plan(history_df)
        and history_df.count() == 2
    )
