"""Hand-computed test cases for member consolidation, export, nightly refresh and typed loads."""

from __future__ import annotations

from datetime import date

import pytest

from hiremart import load, maintenance, open_snapshot, open_warehouse
from hiremart.maintenance import nightly
from hiremart.sources.feed import write_postings
from tests.comparison import assert_rows, collect_tables, rows_of
from tests.tables import delivered, make_fact_row, write_tables


def test_consolidate_members_is_idempotent_and_reserves_merged_ids(spark, tmp_path):
    warehouse_dir = write_tables(
        tmp_path,
        dim_company=[(1, "Café Uno"), (9, " CAFÉ \tuno")],
        dim_label=[(2, "skill", "SQL"), (3, "skill", "sql "), (4, "benefit", "sql")],
        fact_job_posting=[
            make_fact_row(1, company_id=9, skill_count=7),
            make_fact_row(2, skill_count=7),
        ],
        bridge_job_skill=[(1, 2), (1, 3), (1, 4), (2, 3), (2, 99)],
    )
    consolidated_df = maintenance.consolidate_members(
        spark, warehouse_dir, warehouse_dir
    )
    assert rows_of(consolidated_df, "company_id", "skill_ids") == [
        (1, [2, 4]),
        (1, [2, 99]),
    ]
    first_wh = open_warehouse(spark, warehouse_dir)
    assert rows_of(first_wh.fact, "fact_job_id", "skill_count") == [(1, 2), (2, 7)]

    maintenance.consolidate_members(spark, warehouse_dir, warehouse_dir)
    rerun_wh = open_warehouse(spark, warehouse_dir)
    assert (
        collect_tables(rerun_wh) == collect_tables(first_wh)
        and rerun_wh.highest_ids["dim_company"] == 9
    )
    merged_members_df = open_snapshot(spark, warehouse_dir).read("merged_members")
    assert_rows(merged_members_df, [("dim_company", 9, 1), ("dim_label", 3, 2)])


def test_export_quarantines_invalid_member_and_dependent_rows(spark, six, tmp_path):
    wh = open_warehouse(spark, six)
    latitude_expr = "IF(country = 'Canada', 91D, latitude) AS latitude"
    locations_df = wh.members("location").selectExpr(
        "* EXCEPT (latitude)", latitude_expr
    )
    result_df = maintenance.export_for_database(
        spark, wh.with_tables(dim_location=locations_df), output_dir := str(tmp_path)
    )
    expected = [(101, 2), (102, 3), (103, 1), (105, 1), (106, 2)]
    assert rows_of(result_df, "source_job_id", "location_id") == expected
    assert rows_of(
        open_snapshot(spark, output_dir).read("set_aside"), "table_name", "reasons"
    ) == [
        ("bridge_job_benefit", ["fk_fact_job_benefit"]),
        *[("bridge_job_skill", ["fk_fact_job_skill"])] * 2,
        ("dim_location", ["range_latitude"]),
        ("fact_job_posting", ["fk_location"]),
    ]
    with pytest.raises(ValueError, match="folder of its own"):
        maintenance.export_for_database(spark, six, six)


def test_nightly_refresh_is_idempotent_and_reuses_summary_until_stale(
    spark, six, tmp_path, stopped_before_publishing
):
    feed_dir = write_tables(
        tmp_path, posting_feed=[delivered(7, industry="Robots"), delivered(8)]
    )
    changes = {
        "feed": feed_dir,
        "requests": spark.sql("SELECT explode(array(8, 102)) source_job_id"),
    }
    with stopped_before_publishing():
        maintenance.nightly_refresh(
            spark, six, output_dir := f"{tmp_path}/out", **changes
        )
    assert open_snapshot(spark, output_dir) is None

    summary_rows = rows_of(
        maintenance.nightly_refresh(spark, six, output_dir, **changes)
    )
    assert ("industry", None, date(2022, 1, 1), 1, 1, 50_000) in summary_rows
    assert {row[1] for row in summary_rows if row[0] == "industry"} == {"Banking", None}
    assert date(2022, 6, 1) not in {row[2] for row in summary_rows}
    assert (
        rows_of(maintenance.nightly_refresh(spark, output_dir, output_dir, **changes))
        == summary_rows
    )

    def is_summary_reused() -> bool:
        summary_df = nightly._get_or_build_summary(open_warehouse(spark, output_dir))
        return nightly.SUMMARY_TABLE in summary_df.inputFiles()[0]

    assert is_summary_reused()
    maintenance.delete_postings_cascade(
        spark, output_dir, output_dir, changes["requests"]
    )
    assert not is_summary_reused()


def test_typed_load_rejects_conflicting_rows_without_adding_members(spark, tmp_path):
    rows = [
        delivered(1, skills="a, b|c"),
        delivered(2, company_name="Birch"),
        delivered(3, source_job_id=1, skills=" c|a, b|c", city=" Hanoi"),
        delivered(4, source_job_id=2, company_name="Cedar"),
        delivered(5, city=None),
    ]
    feed_df = spark.read.parquet(
        f"{write_tables(tmp_path, posting_feed=rows)}/posting_feed.parquet"
    )
    feed_df = feed_df.selectExpr("* EXCEPT (skills)", "split(skills, '[|]') AS skills")
    formats_by_dir = {
        f"{tmp_path}/{file_format}": file_format for file_format in ("parquet", "json")
    }
    for predicate, target in zip(
        ("feed_id < 3", "feed_id >= 3"), formats_by_dir.items()
    ):
        write_postings(feed_df.filter(predicate).drop("feed_id"), *target)

    result_df = load.load_typed_postings(
        spark, formats_by_dir, output_dir := f"{tmp_path}/out"
    )
    expected = [
        (1, 2, "loaded", ["a, b", "c"]),
        (2, 2, "conflict", None),
        (5, 1, "invalid", None),
    ]
    assert rows_of(result_df, "source_job_id", "n_rows", "status", "skills") == expected
    snapshot = open_snapshot(spark, output_dir)
    assert rows_of(snapshot.read("dim_company"), "company_name") == [("Acme",)]
    rejected_rows = rows_of(snapshot.read("rejected_rows"), "source_job_id", "rules")
    assert rejected_rows == [*[(2, ["conflicting_rows"])] * 2, (5, ["missing_city"])]
