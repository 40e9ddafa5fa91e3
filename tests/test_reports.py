"""Tests for report results, argument validation, approximation accuracy and publishing."""

from __future__ import annotations

import math
from datetime import date

import pytest

from hiremart import (
    lookups,
    maintenance,
    models,
    open_snapshot,
    open_warehouse,
    quality,
    reports,
)
from hiremart.lookups.filters import filter_by_dimensions
from hiremart.reports import publish
from hiremart.reports.sql import EXACT_SKILL_REACH, PAYS_BY_ROLE_AND_COUNTRY
from hiremart.sources.snapshots import Draft, list_versions
from tests.comparison import assert_matches_sql, assert_rows, rows_of, sql_rows
from tests.tables import make_fact_row, write_tables
from tests.test_against_sql import SQL_STATEMENTS

# (job, arguments, expected rows), computed by hand for the six-posting fixture.
REPORT_CASES = [
    (
        reports.salary_by_country,
        {"k": 2},
        [("Canada", 120000.0, 1, 1), ("UK", 90000.0, 1, 2)],
    ),
    (reports.jobs_by_country, {}, [("Canada", 3, 1), ("Vietnam", 3, 2), ("UK", 2, 3)]),
    (reports.top_skills, {"k": 2}, [("SQL", 4, 1), ("Python", 3, 2)]),
    (
        reports.salary_by_skill,
        {"min_salaried": 3},
        [("Python", 80000.0, 3, 1), ("SQL", 70000.0, 3, 2)],
    ),
    (
        reports.skill_combinations,
        {"k": 3},
        [("Python", "SQL", 2, 1), ("Python", "Spark", 2, 2), ("Excel", "SQL", 1, 3)],
    ),
    (reports.skill_combinations, {"size": 3}, [("Python", "SQL", "Spark", 1, 1)]),
    (reports.skill_combinations, {"size": 5}, []),
    (
        reports.related_skills,
        {"k": 1, "min_postings": 2},
        [
            ("Python", "Spark", 2, 2 / 3, 5 / 3, 1),
            ("Spark", "Python", 2, 1.0, 5 / 3, 1),
            ("SQL", "Python", 2, 0.5, 5 / 6, 1),
        ],
    ),
    (
        reports.skills_per_industry,
        {},
        [
            ("Software", 3, 7, 3, 7 / 3, 1),
            ("Banking", 2, 3, 2, 1.5, 2),
            (None, 1, 0, 0, 0.0, 3),
        ],
    ),
    (
        reports.remote_hotspots,
        {"labels": ["Contract"]},
        [("UK", "London", 1, 2, 0.5, 1.0, 1)],
    ),
    (
        reports.work_type_mix,
        {"level": "country"},
        [
            ("Canada", "Remote", 3, 1.0),
            ("UK", "Contract", 1, 0.5),
            ("UK", "Full-Time", 1, 0.5),
            ("Vietnam", "Full-Time", 1, 1 / 3),
            ("Vietnam", "Remote", 2, 2 / 3),
        ],
    ),
    (reports.postings_by_year, {}, [(2022, 3, 3), (2023, 3, 5)]),
    (
        reports.salary_trend,
        {"grains": ["year"]},
        [
            ("year", date(2022, 1, 1), 70000.0, 3, None),
            ("year", date(2023, 1, 1), 12e4, 1, 5 / 7),
        ],
    ),
    (
        reports.growing_industries,
        {"k": 2},
        [("Software", 2023, 2, 3, 0.5, 1), ("Banking", 2023, 1, 1, 0.0, 2)],
    ),
    (
        reports.growing_industries,
        {"as_of": "2023-12-30"},
        [("Banking", 2022, 0, 1, None, 1), ("Software", 2022, 0, 2, None, 2)],
    ),
    (
        reports.growing_skills,
        {"grain": "quarter", "as_of": date(2022, 6, 30), "k": 1},
        [("Python", date(2022, 4, 1), 1, 1, 0.0, 1)],
    ),
    (
        reports.salary_by_benefit,
        {},
        [
            ("Bonus", 95000.0, 2, 70000.0, 25000.0, 1),
            ("Health", 60000.0, 2, 105000.0, -45000.0, 2),
        ],
    ),
    (models.forecast_hot_skills, {"k": 1}, [("Excel", 1, 1 / 286, 97 / 858, 1)]),
    (
        models.forecast_hot_skills,
        {"history": 2, "horizon": 1, "as_of": "2022-11-30"},
        [("SQL", 1, 1.0, 2.0, 1)],
    ),
    (
        lookups.search_postings,
        {
            "all_skills": ["Python", "SQL", "SQL"],
            "any_benefits": [],
            "work_types": [],
            "k": 1,
        },
        [(102, "Vietnam", "Hue", date(2022, 6, 1), 70000.0, 1)],
    ),
]


@pytest.mark.parametrize(("job", "arguments", "expected"), REPORT_CASES)
def test_report_returns_expected_rows(spark, six, job, arguments, expected):
    assert_rows(job(spark, six, **arguments), expected)


def test_filter_supports_all_nine_dimensions(spark, six):
    conditions = {
        "year": 2022,
        "city": ["Hanoi", "Hue"],
        "company_size": "Large",
        "role": "Backend",
        "min_years": range(2, 5),
        "qualification_name": "Master",
        "work_type_name": "Full-Time",
        "preference_name": "Female",
        "portal_name": {"BoardA", "Unknown"},
    }
    filtered_df = filter_by_dimensions(open_warehouse(spark, six), conditions)
    assert rows_of(filtered_df, "source_job_id") == [(102,)]


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (reports.hiring_trend_by_country, {"grain": "week"}),
        (reports.salary_trend, {"grains": ["day"]}),
        (reports.work_type_mix, {"level": "street"}),
        (reports.skill_combinations, {"size": 1}),
        (models.forecast_hot_skills, {"history": 1}),
        (lookups.slice_by_members, {"conditions": {"colour": "red"}}),
    ],
)
def test_invalid_argument_raises_value_error(spark, six, job, arguments):
    with pytest.raises(ValueError):
        job(spark, six, **arguments)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write tables with groups too large for the sketches to represent exactly."""
    posting_ids = range(60_000)
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        dim_job=[(job_id, "Title", None) for job_id in range(9000)],
        dim_location=[(1, "Vietnam", "Hue")],
        dim_time=[(n, date(2020 + n, 1, 1), 1, 1, 1, 2020) for n in range(2)],
        dim_label=[(n, "skill", f"Skill {n}") for n in range(1, 12)],
        fact_job_posting=[
            make_fact_row(
                n,
                n * n % 99_991,
                time_id=n // 40_000,
                company_id=n % 25_013,
                job_id=n % 9001,
            )
            for n in posting_ids
        ],
        bridge_job_skill=[
            (n, skill) for skill in range(1, 12) for n in posting_ids[:: skill**3]
        ],
    )


@pytest.mark.parametrize("tables", ["small_sample", "awkward", "crowded", "empty"])
def test_approx_quartiles_are_within_one_percent_rank_error(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    groups = {
        (role, country): salaries
        for role, country, salaries in sql_rows(PAYS_BY_ROLE_AND_COUNTRY, input_dir)
    }
    for role, country, n, *estimates in rows_of(
        reports.salary_percentiles_approx(spark, input_dir)
    ):
        salaries = groups.pop((role, country))
        assert n == len(salaries) and estimates == sorted(estimates)
        for q, estimate in zip((0.25, 0.5, 0.75), estimates):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = math.ceil((q + 0.01) * n)
            assert salaries[min_rank - 1] <= estimate <= salaries[max_rank - 1]
    assert not groups


@pytest.mark.parametrize("tables", ["small_sample", "awkward", "crowded", "empty"])
def test_approx_skill_reach_is_within_five_percent_of_exact_count(
    request, spark, tables
):
    input_dir = request.getfixturevalue(tables)
    exact_counts = {row[:3]: row[3:] for row in sql_rows(EXACT_SKILL_REACH, input_dir)}
    for row in rows_of(reports.skill_reach_approx(spark, input_dir)):
        assert row[3:] == pytest.approx(exact_counts.pop(row[:3]), rel=0.05, abs=2)
    assert not exact_counts


def test_publish_all_reports_resumes_after_failure(
    spark, awkward, tmp_path, monkeypatch
):
    original_commit = Draft.commit

    def fail_for_one_report(draft):
        if "salary_by_country" in draft.tables:
            raise OSError("disk full")
        return original_commit(draft)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Draft, "commit", fail_for_one_report)
        reports.publish_all_reports(spark, awkward, str(tmp_path))
    assert open_snapshot(spark, f"{tmp_path}/salary_by_country") is None

    row_counts = dict(
        rows_of(reports.publish_all_reports(spark, awkward, str(tmp_path)))
    )
    assert len(row_counts) == 43 and all(row_counts.values())
    assert all(list_versions(spark, f"{tmp_path}/{name}") == [1] for name in row_counts)
    for name in row_counts.keys() & SQL_STATEMENTS.keys():
        report_df = open_snapshot(spark, f"{tmp_path}/{name}").read(name)
        assert_matches_sql(report_df, SQL_STATEMENTS[name], awkward)


def test_reports_are_republished_when_input_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publish, "QUESTIONS", [reports.top_skills])
    for links in ([], [(1, 1)]):
        input_dir = write_tables(
            tmp_path, dim_label=[(1, "skill", "SQL")], bridge_job_skill=links
        )
        published_df = reports.publish_all_reports(
            spark, input_dir, f"{tmp_path}/reports"
        )
        assert_rows(published_df, [("top_skills", len(links))])


def test_posting_is_counted_once_per_label_name(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        fact_job_posting=[make_fact_row(1, 100), make_fact_row(2, 400)],
        dim_label=[(7, "skill", "SQL"), (8, "benefit", "SQL")],
        bridge_job_skill=[(1, 7), (1, 8), (1, 8), (2, 7)],
    )
    assert_rows(reports.salary_by_skill(spark, input_dir), [("SQL", 250.0, 2, 1)])
    repair_counts = dict(
        rows_of(maintenance.repair_warehouse(spark, input_dir, f"{tmp_path}/out"))
    )
    assert repair_counts["repeated_skill_links"] == 1
    assert rows_of(open_warehouse(spark, f"{tmp_path}/out").fact, "skill_count") == [
        (1,),
        (2,),
    ]


def test_salary_outliers_groups_null_roles_together(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        fact_job_posting=[
            *(make_fact_row(n, 100) for n in range(5)),
            make_fact_row(9, 6400),
        ],
        dim_job=[(1, "Title", None)],
        dim_location=[(1, "UK", "London")],
    )
    expected = [(9, None, "UK", 6400.0, 200.0, "too_high")]
    assert_rows(quality.salary_outliers(spark, input_dir), expected)
