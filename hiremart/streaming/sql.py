"""DuckDB reference queries for tests: each stream's expected output over the full feed."""

from __future__ import annotations

from hiremart.quality.sql import FEED
from hiremart.reports.sql import JOBS, MEAN_PAY

_RECEIVED_DATE = "CAST(make_timestamp(epoch_us(received_at)) AS DATE)"

STREAM_UPSERT_POSTINGS = f"""
    WITH {FEED}
    SELECT source_job_id, feed_id, posting_date, country, company_name, role, min_salary,
        max_salary, job_count, CAST(len(skill_names) AS INT) AS skill_count
    FROM latest"""

STREAM_HIRING_BY_COUNTRY = f"""
    WITH {FEED}
    SELECT country, CAST(date_trunc('month', posting_date) AS DATE) AS period,
        count(*) AS postings, {JOBS} AS jobs, {MEAN_PAY} AS avg_salary
    FROM latest GROUP BY ALL"""

STREAM_SKILL_DEMAND = f"""
    WITH {FEED}
    SELECT {_RECEIVED_DATE} - CAST(days_back AS INT) AS start_date, skill_name,
        count(DISTINCT source_job_id) AS postings
    FROM versions, unnest(skill_names) AS s(skill_name), range(7) AS r(days_back)
    WHERE len(rules) = 0 GROUP BY ALL"""

STREAM_FEED_QUALITY = f"""
    WITH {FEED}
    SELECT {_RECEIVED_DATE} AS received_date, portal_name,
        count(*) AS n_rows, count(DISTINCT feed_id) AS n_versions,
        count(DISTINCT feed_id) FILTER (len(rules) > 0) AS n_invalid,
        count(DISTINCT feed_id) FILTER (len(rules) = 0 AND {_RECEIVED_DATE} - posting_date > 30)
            AS n_late
    FROM checked GROUP BY ALL"""
