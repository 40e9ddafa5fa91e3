"""Tests for data quality checks on stored tables, including key and schema violations."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hiremart import open_snapshot, quality
from hiremart.quality.constraints import SchemaMismatch
from hiremart.quality.sql import VALIDATE_WAREHOUSE
from tests.comparison import assert_matches_sql, assert_rows, rows_of
from tests.tables import make_fact_row, write_tables


def test_violations_are_published_with_table_rule_and_key(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        dim_company=[(1, "Acme"), (1, "Birch"), (2, "Acme"), (3, None), (4, None)],
        dim_job=[(1, "Clerk", None), (2, "Clerk", None)],
        dim_location=[(None, "Vietnam", "Hue", 91.0)],
        bridge_job_skill=[(7, None)],
    )
    result_df = quality.validate_warehouse(spark, input_dir, f"{tmp_path}/out")
    assert_matches_sql(result_df, VALIDATE_WAREHOUSE, input_dir)
    assert_rows(
        open_snapshot(spark, f"{tmp_path}/out").read("violations"),
        [
            (
                "dim_company",
                '{"company_id":1}',
                ["unique:natural_key", "unique:primary_key"],
            ),
            ("dim_company", '{"company_id":1}', ["unique:primary_key"]),
            ("dim_company", '{"company_id":2}', ["unique:natural_key"]),
            ("dim_company", '{"company_id":3}', ["not_null:company_name"]),
            ("dim_company", '{"company_id":4}', ["not_null:company_name"]),
            ("dim_location", "{}", ["not_null:location_id", "range:latitude"]),
            (
                "bridge_job_skill",
                '{"fact_job_id":7}',
                ["not_null:skill_id", "reference:fk_fact_job_skill"],
            ),
        ],
    )


def test_schema_mismatch_is_raised_before_row_validation(spark, tmp_path):
    path = write_tables(tmp_path)
    pq.write_table(
        pa.table({"job_id": ["1"], "job_title": ["Clerk"]}), f"{path}/dim_job.parquet"
    )
    error_pattern = "job_id should be bigint but is string.*role.*missing"
    with pytest.raises(SchemaMismatch, match=error_pattern):
        quality.validate_warehouse(spark, path)


def test_outliers_are_detected_per_country_with_minimum_sample_size(spark, tmp_path):
    salaries = {1: [50_000] * 30 + [25, 0, 500_000, None], 2: [25] * 5, 3: [1, 50_000]}
    rows = [(loc_id, pay) for loc_id in salaries for pay in salaries[loc_id]]
    input_dir = write_tables(
        tmp_path,
        dim_job=[(1, "Engineer", "Backend")],
        dim_location=[(loc_id, f"Country {loc_id}", "Capital") for loc_id in salaries],
        fact_job_posting=[
            make_fact_row(n, pay, location_id=loc_id)
            for n, (loc_id, pay) in enumerate(rows)
        ],
    )
    outliers = rows_of(
        quality.salary_outliers(spark, input_dir), "source_job_id", "finding"
    )
    assert outliers == [(30, "too_low"), (31, "too_low"), (32, "too_high")]


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_name_variants_differ_only_in_case_whitespace_or_unicode_form(
    request, tmp_path, session
):
    names = ["Café Bar", "Café Bar", " CAFÉ  bar\n", "Cafe Bar", "CaféBar"]
    input_dir = write_tables(
        tmp_path,
        dim_company=list(enumerate(names, start=1)),
        dim_job=[(n, "clerk"[:n].upper() + "clerk"[n:], None) for n in range(30)],
        dim_location=[(1, "UK", "London"), (2, "Canada", "london")],
        dim_label=[(1, "skill", "SQL"), (2, "benefit", "sql"), (3, "skill", "Sql")],
    )
    variants_df = quality.member_name_variants(
        request.getfixturevalue(session), input_dir
    )
    assert sorted(rows_of(variants_df, "table_name", "member_id", "group_id")) == [
        *(("dim_company", member_id, 1) for member_id in (1, 2, 3)),
        *(("dim_job", member_id, 0) for member_id in range(30)),
        *(("dim_label", member_id, 1) for member_id in (1, 3)),
    ]
