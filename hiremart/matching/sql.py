"""Brute-force DuckDB reference queries that tests use to verify the matching jobs."""

from __future__ import annotations

from hiremart.lookups.sql import name_list_sql
from hiremart.reports.sql import MEAN_PAY, PAY, postings, ranked

_PROFILES = f"""
    profiles AS (
        SELECT source_job_id, role, min_salary + max_salary AS span, {PAY} AS pay,
            list(DISTINCT skill_id) AS skills
        FROM {postings("job", join="LEFT JOIN")} JOIN bridge_job_skill USING (fact_job_id)
        GROUP BY ALL)"""

_INTERSECTION_SIZE = "len(list_intersect(a.skills, b.skills))"
_UNION_SIZE = f"(len(a.skills) + len(b.skills) - {_INTERSECTION_SIZE})"
_SCORE = f"""0.6 * ({_INTERSECTION_SIZE} / {_UNION_SIZE})
    + 0.2 * CASE WHEN a.pay > 0 AND b.pay > 0 THEN least(a.pay, b.pay) / greatest(a.pay, b.pay)
        WHEN a.pay = 0 AND b.pay = 0 THEN 1 ELSE 0 END
    + 0.2 * if(a.role = b.role, 1, 0)"""

SIMILAR_POSTINGS = ranked(
    f"""
    WITH {_PROFILES}
    SELECT a.source_job_id AS example_job_id, b.source_job_id, {_SCORE} AS score
    FROM (FROM profiles WHERE source_job_id IN (SELECT example_job_id FROM recruit_requests)) a
    JOIN profiles b ON a.source_job_id != b.source_job_id AND {_INTERSECTION_SIZE} > 0""",
    "round(score, 9)",
    "source_job_id",
    5,
    within="example_job_id",
)

# Scores every pair that shares a skill, which is feasible for a few thousand postings.
ALL_PAIR_SCORES = f"""
    WITH {_PROFILES}
    SELECT a.source_job_id, b.source_job_id AS similar_job_id, {_SCORE} AS score
    FROM profiles a JOIN profiles b ON a.source_job_id != b.source_job_id AND {_INTERSECTION_SIZE} > 0"""

SIMILAR_POSTING_GROUPS = f"""
    WITH RECURSIVE {_PROFILES},
    alike AS (
        SELECT a.source_job_id AS id, b.source_job_id AS other
        FROM profiles a JOIN profiles b USING (role)
        WHERE a.span > 0 AND 10 * a.span >= 9 * b.span AND 10 * b.span >= 9 * a.span
            AND 5 * {_INTERSECTION_SIZE} >= 4 * {_UNION_SIZE}),
    reached AS (
        SELECT source_job_id, source_job_id AS id FROM fact_job_posting
        UNION
        SELECT source_job_id, other FROM reached JOIN alike USING (id))
    SELECT source_job_id, min(id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""

RECOMMEND_MARKETS = ranked(
    f"""
    WITH offers AS (
        SELECT *, {name_list_sql("skill")} AS listed FROM {postings("job", "location", "company")}),
    fits AS (
        SELECT *, len(list_intersect(listed, skills)) AS found, len(list_distinct(skills)) AS wanted
        FROM recruit_requests JOIN offers USING (role)
        WHERE min_salary + max_salary <= 2 * budget AND list_has_any(listed, skills))
    SELECT request_id, market_type, market,
        sum(found * coalesce(job_count, 1)) / max(wanted) AS score, {MEAN_PAY} AS avg_salary
    FROM (
        SELECT *, 'country' AS market_type, country AS market FROM fits
        UNION ALL SELECT *, 'industry', industry FROM fits)
    GROUP BY ALL""",
    "round(score, 6)",
    "avg_salary, market",
    5,
    within="request_id, market_type",
)
