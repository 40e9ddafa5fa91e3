"""Tests for table integrity and surrogate key stability in repeated, aborted and chained loads."""

from __future__ import annotations

import pytest

from hiremart import load, lookups, maintenance, open_snapshot, open_warehouse, quality
from hiremart.load.loader import PostingConflictError
from hiremart.schema import DIM_COMPANY, DIM_JOB, RESERVED_KEYS, STAR_LAYOUT
from tests.comparison import assert_rows, collect_tables, rows_of
from tests.tables import delivered, make_sample_postings, make_fact_row, write_tables


@pytest.fixture(scope="module")
def increment(tmp_path_factory):
    """An incremental feed with an update to posting 101, new posting 107, and an invalid row."""
    rows = [
        delivered(
            101, industry="Games", latitude=21.0, skills="Rust, SQL", min_salary="1"
        ),
        delivered(
            107, company_name="Dune", city="Hue", job_title="Analyst", skills="Go"
        ),
        delivered(108, company_name="Never", job_count=0),
    ]
    return write_tables(tmp_path_factory.mktemp("increment"), posting_feed=rows)


def test_build_creates_fourteen_valid_tables(spark, six):
    assert open_warehouse(spark, six).layout == STAR_LAYOUT
    results = quality.validate_warehouse(spark, six).collect()
    assert len(results) == 14 * 4 and all(result.passed for result in results)
    assert quality.audit_consistency(spark, six).isEmpty()


def test_aborted_build_publishes_nothing_and_rerun_is_deterministic(
    spark, cluster_like, six, tmp_path, stopped_before_publishing
):
    feed = write_tables(
        tmp_path / "feed", posting_feed=make_sample_postings()[::-1] * 2
    )
    output = f"{tmp_path}/warehouse"
    with stopped_before_publishing():
        load.build_warehouse(spark, feed, output)
    assert open_snapshot(spark, output) is None
    load.build_warehouse(cluster_like, feed, output)
    assert collect_tables(open_warehouse(spark, output)) == collect_tables(
        open_warehouse(spark, six)
    )


def test_append_inserts_only_new_rows_and_is_idempotent(
    spark, six, increment, tmp_path
):
    output = str(tmp_path)
    load.append_new_postings(spark, six, output, increment)
    before = collect_tables(open_warehouse(spark, six))
    after = collect_tables(open_warehouse(spark, output))
    assert all(set(before[name]) <= set(after[name]) for name in before)
    changed = {name for name in before if len(after[name]) == len(before[name]) + 1}
    assert changed == {
        "fact_job_posting",
        "bridge_job_skill",
        "dim_skill",
        "dim_company",
        "dim_time",
    }
    assert all(after[name] == before[name] for name in before.keys() - changed)
    rejected_df = open_snapshot(spark, output).read("rejected_rows")
    assert rows_of(rejected_df, "feed_id", "rules") == [(108, ["range_job_count"])]

    rerun_df = load.append_new_postings(spark, output, output, increment)
    assert collect_tables(open_warehouse(spark, output)) == after
    assert rows_of(rerun_df.filter("action != 'kept'"), "source_job_id", "action") == [
        (101, "skipped"),
        (107, "skipped"),
    ]


def test_upsert_updates_facts_bridges_and_dimensions_preserving_surrogate_keys(
    spark, six, increment, tmp_path
):
    output = str(tmp_path)
    load.upsert_postings(spark, six, output, increment)
    wh = open_warehouse(spark, output)
    updated_df = wh.fact.filter("source_job_id = 101")
    assert rows_of(updated_df, "fact_job_id", "skill_count", "benefit_count") == [
        (1, 2, 0)
    ]
    profile_df = lookups.posting_profile(spark, wh).filter("source_job_id = 101")
    assert_rows(profile_df, [(101, ["Rust", "SQL"], [])])
    after = collect_tables(wh)
    assert (1, "Acme", None, "Games", None, None, None) in after["dim_company"]
    assert (3, "Vietnam", "Hanoi", 21.0, None) in after["dim_location"]

    load.upsert_postings(spark, output, output, increment)
    assert collect_tables(open_warehouse(spark, output)) == after
    assert load.preview_corrections(spark, output, increment).isEmpty()


@pytest.mark.parametrize(
    "lay_out", [maintenance.cluster_warehouse, maintenance.bucket_warehouse]
)
def test_append_works_after_clustering_or_bucketing(
    spark, six, increment, tmp_path, lay_out
):
    output = str(tmp_path)
    lay_out(spark, six, output)
    load.append_new_postings(spark, output, output, increment)
    result_df = lookups.slice_period(
        spark, output, "2023-12-31", "2024-12-31", {"all": {}}
    )
    assert rows_of(result_df, "source_job_id") == [(106,), (107,)]
    assert (107, ["Go"], []) in rows_of(lookups.posting_profile(spark, output))


def test_fail_on_conflict_raises_and_publishes_nothing(spark, six, increment, tmp_path):
    with pytest.raises(PostingConflictError, match="101"):
        load.append_new_postings(
            spark, six, str(tmp_path), increment, fail_on_conflict=True
        )
    assert open_snapshot(spark, str(tmp_path)) is None


def test_load_from_stale_snapshot_cannot_overwrite_newer_commit(
    spark, six, increment, tmp_path
):
    output = str(tmp_path)
    open_warehouse(spark, six).next_snapshot(output).commit()
    stale_wh = open_warehouse(spark, output)
    stale_wh.next_snapshot(output).commit()
    with pytest.raises(FileExistsError):
        load.upsert_dim_company(spark, stale_wh, output, increment)


def test_new_surrogate_keys_do_not_collide_with_orphaned_foreign_keys(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        fact_job_posting=[make_fact_row(1, company_id=40, portal_id=50)],
        bridge_job_benefit=[(9, 60)],
        posting_feed=[delivered(2)],
    )
    load.append_new_postings(spark, input_dir, f"{tmp_path}/out")
    new_row = (
        open_warehouse(spark, f"{tmp_path}/out")
        .fact.filter("source_job_id = 2")
        .first()
    )
    assert (new_row.fact_job_id, new_row.company_id, new_row.portal_id) == (10, 41, 61)


def test_deleted_keys_are_not_reused_and_reserved_keys_are_honoured(
    spark, six, increment, tmp_path
):
    output = f"{tmp_path}/warehouse"
    maintenance.delete_postings_cascade(
        spark, six, output, spark.sql("SELECT 106L source_job_id")
    )
    for _ in range(2):
        keys_df = load.assign_posting_keys(spark, output, output, increment)
        assert_rows(keys_df.filter("is_new"), [(107, 7, True)])
        assert open_warehouse(spark, output).highest_ids["fact_job_posting"] == 7

    feed = write_tables(tmp_path / "feed", posting_feed=[delivered(50), delivered(107)])
    inserted_df = load.append_new_postings(spark, output, output, feed).filter(
        "action = 'inserted'"
    )
    assert dict(rows_of(inserted_df, "source_job_id", "fact_job_id")) == {107: 7, 50: 8}
    assert open_warehouse(spark, output).table(RESERVED_KEYS).isEmpty()


def test_dimension_loads_publish_existing_and_new_members(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        dim_job=[(4, "Engineer", None), (2, "Engineer", None)],
        dim_company=[(3, "Acme", "Large"), (5, "Birch", "Small")],
        posting_feed=[delivered(1), delivered(2, role="Data", company_name="acme")],
    )
    output = f"{tmp_path}/out"
    jobs_df = load.extend_dim_job(spark, input_dir, output)
    assert_rows(
        jobs_df, [("Engineer", None, 2, 2, 1), ("Engineer", "Data", None, 5, 1)]
    )
    load.upsert_dim_company(spark, output, output, input_dir)
    wh = open_warehouse(spark, output)
    assert rows_of(wh.table(DIM_JOB), "job_id") == [(2,), (4,), (5,)]
    companies = rows_of(
        wh.table(DIM_COMPANY), "company_id", "company_name", "company_size"
    )
    assert companies == [(3, "Acme", None), (5, "Birch", "Small"), (6, "acme", None)]


def test_new_skills_are_added_only_to_dim_skill_in_star_schema(
    spark, six, increment, tmp_path
):
    load.extend_name_dimensions(spark, six, str(tmp_path), increment)
    before, after = (
        collect_tables(open_warehouse(spark, path)) for path in (six, str(tmp_path))
    )
    added = set(after.pop("dim_skill")) - set(before.pop("dim_skill"))
    assert {name for _, name in added} == {"Go", "Rust"} and after == before
