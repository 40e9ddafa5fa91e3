"""DuckDB reference queries for the views and example searches, used to verify results in tests."""

from __future__ import annotations

from hiremart.reports.sql import PAY, members, postings, ranked


def name_list_sql(kind: str) -> str:
    """Build a correlated subquery that returns a posting's sorted skill or benefit names."""
    return f"""(
        SELECT coalesce(list_sort(list(DISTINCT {kind}_name)), [])
        FROM bridge_job_{kind} b JOIN {members(kind)} USING ({kind}_id)
        WHERE b.fact_job_id = fact_job_posting.fact_job_id)"""


_ALL_DIMENSIONS = (
    "time location company job experience qualification work_type preference portal"
)

POSTING_STAR_VIEW = f"""
    SELECT source_job_id, full_date, country, city, company_name, company_size, industry, sector,
        job_title, role, min_years, max_years, experience_band, qualification_name, work_type_name,
        preference_name, portal_name, min_salary, max_salary, job_count, {PAY} AS pay
    FROM {postings(*_ALL_DIMENSIONS.split())}"""

POSTING_LINK_ROWS = " UNION ALL ".join(f"""
    SELECT '{kind}' AS link_kind, source_job_id, {kind}_id AS label_id, {kind}_name AS label_name,
        {PAY} AS pay
    FROM {postings(kind)}""" for kind in ("skill", "benefit"))

POSTING_PROFILE = f"""
    SELECT source_job_id, {name_list_sql("skill")} AS skills, {name_list_sql("benefit")} AS benefits
    FROM fact_job_posting"""

SLICE_BY_MEMBERS = f"""
    SELECT source_job_id, sector, experience_band, work_type_name, qualification_name,
        min_salary, max_salary
    FROM {postings("location", "company", "experience", "work_type", "qualification")}
    WHERE country = 'Orvenna' AND sector IN ('Technology', 'Finance', 'Services')
        AND experience_band IN ('Entry', 'Mid') AND work_type_name IN ('Full-Time', 'Remote')
        AND qualification_name IN ('Bachelor', 'Master')"""

SLICE_PERIOD = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS lookup, source_job_id, full_date, job_count
    FROM {postings("time", dimension)}
    WHERE full_date BETWEEN DATE '2022-11-15' AND DATE '2023-06-30' AND {condition}"""
    for dimension, condition in {
        "location": "country = 'Orvenna'",
        "company": "company_name = 'Quillamar Staffing'",
        "job": "job_title = 'Software Engineer'",
    }.items()
)

POSTINGS_IN_SALARY_RANGE = """
    SELECT source_job_id, min_salary, max_salary,
        min_salary >= 50000 AND max_salary <= 80000 AS is_within,
        min_salary <= 80000 AND max_salary >= 50000 AS is_overlapping
    FROM fact_job_posting
    WHERE min_salary IS NOT NULL AND max_salary IS NOT NULL AND (is_within OR is_overlapping)"""

POSTINGS_NEAR = f"""
    SELECT source_job_id, country, city,
        2 * 6371 * asin(least(1, sqrt(abs(sin(radians(latitude - 21) / 2) ** 2 + cos(radians(21))
            * cos(radians(latitude)) * sin(radians(longitude - 105.8) / 2) ** 2)))) AS distance_km
    FROM {postings("location")}
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND distance_km <= 2500"""

POSTINGS_WITH_SKILLS_OR_BENEFITS = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS link_kind, source_job_id,
        CAST(count(DISTINCT {kind}_name) AS INT) AS n_matched, n_matched = {len(names)} AS has_all
    FROM {postings(kind)} WHERE {kind}_name IN {names} GROUP BY source_job_id"""
    for kind, names in {
        "skill": ("Teamwork", "Planning", "Communication"),
        "benefit": ("Health Cover", "Pension Plan"),
    }.items()
)

SEARCH_POSTINGS = ranked(
    f"""
    SELECT source_job_id, country, city, full_date, {PAY} AS pay
    FROM {postings("time", "location", "work_type")}
    WHERE full_date >= DATE '2022-01-01' AND work_type_name IN ('Full-Time', 'Remote')
        AND min_salary <= 120000 AND max_salary >= 60000
        AND list_has_all({name_list_sql("skill")}, ['Communication', 'Teamwork'])
        AND list_has_any({name_list_sql("benefit")}, ['Paid Leave', 'Flexible Hours'])""",
    "pay",
    "source_job_id",
    10,
    within="country",
)
