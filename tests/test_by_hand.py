"""Additional tests against hand-computed results, so jobs are not validated by their SQL alone."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from hiremart.cli import JOBS
from tests.comparison import assert_rows
from tests.tables import delivered, make_sample_postings, make_fact_row, write_tables

Y22, Y23 = date(2022, 1, 1), date(2023, 1, 1)
ALL_ROWS_FILTER = "true"

# Job name -> (keyword arguments, result filter, expected rows) for the six sample postings.
REPORT_CASES = {
    "salary_by_work_type": (
        {"k": 2},
        ALL_ROWS_FILTER,
        [("Remote", 85e3, 2, 1), ("Full-Time", 80e3, 2, 2)],
    ),
    "salary_by_qualification": (
        {},
        "n_salaried = 2",
        [("Bachelor", 70e3, 2, 40_000, 100_000)],
    ),
    "salary_by_experience": (
        {},
        "min_years > 0",
        [
            (1, "Entry", 70e3, 2, None),
            (3, "Mid", 70e3, 1, 0.0),
            (8, "Senior", 120e3, 1, 50e3),
        ],
    ),
    "salary_by_company_size": (
        {},
        ALL_ROWS_FILTER,
        [("Large", 80e3, 3), ("Small", 90e3, 1), (None, None, 0)],
    ),
    "salary_by_preference": ({}, "gap < 0", [("Female", 70e3, 1, -12_500.0)]),
    "top_paying_roles": (
        {"k": 2},
        ALL_ROWS_FILTER,
        [("Data", 90e3, 1, 1), ("Backend", 80e3, 3, 2)],
    ),
    "top_paying_locations": (
        {"k": 1},
        ALL_ROWS_FILTER,
        [("Canada", "London", 120e3, 1, 1)],
    ),
    "jobs_by_industry": (
        {},
        ALL_ROWS_FILTER,
        [("Software", 5, 1), ("Banking", 2, 2), (None, 1, 3)],
    ),
    "jobs_by_portal": ({}, ALL_ROWS_FILTER, [("BoardB", 5, 1), ("BoardA", 3, 2)]),
    "top_hiring_companies": (
        {"k": 2},
        ALL_ROWS_FILTER,
        [("Acme", 5, 3, 1), ("Birch", 2, 2, 2)],
    ),
    "top_benefits": ({}, ALL_ROWS_FILTER, [("Health", 3, 1), ("Bonus", 2, 2)]),
    "benefits_per_industry": (
        {"k": 1},
        ALL_ROWS_FILTER,
        [("Software", 3, 4, 2, 4 / 3, 1)],
    ),
    "benefits_by_company_size": ({}, "rank = 2", [("Small", 2, 1, 1, 0.5, 2)]),
    "experience_demand": ({}, "jobs != 2", [("Senior", 3, 0.375), (None, 1, 0.125)]),
    "experience_by_work_type": (
        {},
        "experience_band = 'Mid'",
        [("Mid", "Contract", 1, 0.5), ("Mid", "Full-Time", 1, 0.5)],
    ),
    "preference_by_role": ({}, "jobs > 1", [("Backend", "Both", 4, 0.8)]),
    "qualifications_by_industry": (
        {"k": 1},
        "jobs > 1",
        [("Software", "PhD", 3, 0.6, 1)],
    ),
    "hiring_diversity": ({}, "industry = 'Software'", [("Software", 5, 1, 1.0, 0.0)]),
    "hiring_trend_by_industry": (
        {"grain": "year"},
        "growth > 0",
        [("Software", Y23, 3, 2, 0.5)],
    ),
    "hiring_trend_by_sector": (
        {"grain": "year"},
        "growth = 0",
        [("Finance", Y23, 1, 1, 0.0)],
    ),
    "skill_demand_over_time": ({"grain": "year"}, "postings > 2", [("SQL", Y22, 3)]),
    "skill_demand_trend": (
        {"grain": "year"},
        "skill_name = 'SQL'",
        [("SQL", Y22, 3, 1.0, None), ("SQL", Y23, 1, 1 / 3, -2 / 3)],
    ),
    "frequent_skill_sets": (
        {"min_postings": 2},
        ALL_ROWS_FILTER,
        [(["Python", "SQL"], 2, 2, 0.4), (["Python", "Spark"], 2, 2, 0.4)],
    ),
    "industry_scorecard": (
        {},
        "industry = 'Software'",
        [("Software", 3, 1, 5, 80e3, 7 / 3, 4 / 3, "Python", "Bonus")],
    ),
    "hiring_rollup": (
        {},
        "time_level = 'year' AND place_level = 'country' AND postings > 1",
        [("year", "country", Y22, "Vietnam", None, 2, 2, 60e3, 2)],
    ),
    "backtest_skill_forecast": (
        {"history": 10, "horizon": 1},
        "skill_name = 'SQL'",
        [("SQL", 2 / 15, 0, 2 / 15, 0.1)],
    ),
    "salary_features": (
        {},
        "source_job_id = 103",
        [(103, 1, 3, "Bachelor", "Data", "Full-Time", "UK", "Banking", ["SQL"], 90e3)],
    ),
}

# Same structure, for the feed of the six sample postings plus a few synthetic invalid rows.
FEED_JOB_CASES = {
    "build_dim_time": ({}, "time_id = 3", [(date(2022, 11, 30), 3, 30, 11, 4, 2022)]),
    "build_dim_location": ({}, "country = 'UK'", [("UK", "London", 2, None, None)]),
    "build_dim_company": (
        {},
        "sector = 'Tech'",
        [(1, "Acme", "Large", "Software", "Tech", None, None)],
    ),
    "build_dim_job": ({}, "job_id < 3", [(1, "Analyst", None), (2, "Analyst", "Data")]),
    "build_dim_qualification": (
        {},
        ALL_ROWS_FILTER,
        [(1, "Bachelor"), (2, "Master"), (3, "PhD")],
    ),
    "build_dim_work_type": (
        {},
        ALL_ROWS_FILTER,
        [(1, "Contract"), (2, "Full-Time"), (3, "Remote")],
    ),
    "build_dim_preference": (
        {},
        ALL_ROWS_FILTER,
        [(1, "Both"), (2, "Female"), (3, "Male")],
    ),
    "build_dim_portal": ({}, ALL_ROWS_FILTER, [(1, "BoardA"), (2, "BoardB")]),
    "build_dim_skill": (
        {},
        ALL_ROWS_FILTER,
        [(1, "Excel"), (2, "Python"), (3, "SQL"), (4, "Spark")],
    ),
    "build_dim_benefit": ({}, ALL_ROWS_FILTER, [(1, "Bonus"), (2, "Health")]),
    "build_skill_bridge": (
        {},
        "fact_job_id = 5",
        [(105, "Excel", 5, 1), (105, "SQL", 5, 3)],
    ),
    "build_benefit_bridge": (
        {},
        "benefit_id = 1",
        [(102, "Bonus", 2, 1), (104, "Bonus", 4, 1)],
    ),
    "check_feed_types": ({}, ALL_ROWS_FILTER, [(200, "posting_date", "2023-02-30")]),
    "check_feed_required": ({}, "n_null + n_blank > 0", [("BoardA", "city", 4, 0, 1)]),
    "check_feed_unique_keys": (
        {},
        "key_1 = '101'",
        [("fact_job_posting", "101", None, 2, 2)],
    ),
    "check_warehouse_ranges": (
        {},
        ALL_ROWS_FILTER,
        [("fact_job_posting", 101, "job_count")],
    ),
    "unused_members": ({}, ALL_ROWS_FILTER, [("dim_location", 2)]),
    "refresh_salary_report": ({}, "country = 'UK'", [("UK", 1, 2, 10.0, 90e3)]),
}


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    invalid_row = delivered(200, source_job_id=101, posting_date="2023-02-30", city=" ")
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        posting_feed=[*make_sample_postings(), invalid_row],
        fact_job_posting=[make_fact_row(101, 10, job_count=0)],
        dim_location=[(1, "UK", "Here", 1.0, 0.0), (2, "UK", "There", 2.0, 0.0)],
    )


@pytest.mark.parametrize("name", REPORT_CASES | FEED_JOB_CASES)
def test_job_matches_hand_computed_result(spark, six, feed, name):
    job_kwargs, condition, expected = (REPORT_CASES | FEED_JOB_CASES)[name]
    result_df = JOBS[name](spark, six if name in REPORT_CASES else feed, **job_kwargs)
    assert_rows(result_df.filter(condition), expected)


def test_cleaned_postings_match_across_file_formats(spark, tmp_path):
    quoted_row = delivered(
        1, company_name=' A "b",\nc ', min_salary="1.005", benefits=["x,y", "z"]
    )
    unparsable_row = delivered(
        2, posting_date="2023-02-30", min_salary="much", skills="SQL, R"
    )
    folder = write_tables(
        tmp_path, posting_feed=[quoted_row, quoted_row, unparsable_row]
    )
    expected = [
        (1, 2, 1, 'A "b",\nc', "Engineer", None, date(2024, 3, 1), Decimal("1.01"), 2),
        (2, 1, 2, "Acme", "Engineer", "SQL, R", None, None, 0),
    ]
    result_df = JOBS["ingest_posting_files"](spark, folder)
    assert_rows(
        result_df,
        [
            (file_format, *row)
            for file_format in ("csv", "json", "parquet")
            for row in expected
        ],
    )


def test_skill_demand_counts_posting_once_per_sliding_window(spark, tmp_path):
    def make_feed_row(feed_id: int, source_job_id: int, day: int) -> dict:
        received_at = datetime(2024, 3, day, 23, 59, tzinfo=UTC)
        return delivered(
            feed_id, source_job_id=source_job_id, received_at=received_at, skills="SQL"
        )

    invalid_row = make_feed_row(4, 9, 10) | {"city": None}
    rows = [
        make_feed_row(1, 7, 10),
        make_feed_row(2, 7, 12),
        make_feed_row(3, 8, 13),
        invalid_row,
    ]
    # Posting 7 falls in the 7-day windows starting March 4-12, posting 8 in those starting March 7-13.
    window_counts = enumerate([1, 1, 1, 2, 2, 2, 2, 2, 2, 1], start=4)
    result_df = JOBS["stream_skill_demand"](
        spark, write_tables(tmp_path, posting_feed=rows)
    )
    assert_rows(
        result_df,
        [(date(2024, 3, day), "SQL", n_postings) for day, n_postings in window_counts],
    )


def test_postings_near_computes_distance_and_filters_by_radius(spark, feed):
    (posting,) = JOBS["postings_near"](spark, feed, 0, 0, 112).collect()
    assert posting.distance_km == pytest.approx(6371 * math.pi / 180, rel=1e-4)
    assert JOBS["postings_near"](spark, feed, 0, 0, 111).isEmpty()
