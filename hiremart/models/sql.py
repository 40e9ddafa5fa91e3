"""DuckDB reference queries for the model features and the forecast, used as test oracles."""

from __future__ import annotations

from hiremart.lookups.sql import name_list_sql
from hiremart.quality.sql import FEED
from hiremart.reports.sql import PAY, SKILL_DEMAND_OVER_TIME, postings, ranked

_DIMENSIONS = ("experience", "qualification", "job", "work_type", "location", "company")

SALARY_FEATURES = f"""
    SELECT source_job_id, min_years, max_years, qualification_name, role, work_type_name, country,
        industry, {name_list_sql("skill")} AS skills, {PAY} AS pay
    FROM {postings(*_DIMENSIONS, join="LEFT JOIN")}"""

# The new feed postings that get scored, with their stated pay.
NEW_POSTING_PAYS = f"""
    WITH {FEED}
    SELECT source_job_id, {PAY} AS pay
    FROM latest ANTI JOIN fact_job_posting USING (source_job_id)"""


def _series_cte(months: int) -> str:
    """Build the ``series`` CTE: count y per skill for the last complete months, indexed x from 0."""
    return f"""
        months AS (
            SELECT x, CAST((SELECT date_trunc('month', max(full_date) + 1) FROM {postings("time")})
                - to_months({months} - CAST(x AS INT)) AS DATE) AS period
            FROM range({months}) AS r(x)),
        demand AS (FROM ({SKILL_DEMAND_OVER_TIME}) SEMI JOIN months USING (period)),
        series AS (
            SELECT skill_name, x, coalesce(postings, 0) AS y
            FROM (SELECT DISTINCT skill_name FROM demand) JOIN months ON true
            LEFT JOIN demand USING (skill_name, period))"""


FORECAST_HOT_SKILLS = ranked(
    f"""
    WITH {_series_cte(12)}
    SELECT skill_name, CAST(sum(y) AS BIGINT) AS postings, regr_slope(y, x) AS slope,
        greatest(regr_intercept(y, x) + 14 * slope, 0) AS forecast
    FROM series GROUP BY skill_name""",
    "round(forecast, 6)",
    "skill_name",
    10,
)

BACKTEST_SKILL_FORECAST = f"""
    WITH {_series_cte(15)}
    SELECT skill_name,
        greatest(regr_intercept(known, x) + 14 * regr_slope(known, x), 0) AS forecast,
        max(y) FILTER (x = 14) AS actual, forecast - actual AS error,
        avg(known) - actual AS flat_error
    FROM (SELECT *, if(x < 12, y, NULL) AS known FROM series) GROUP BY skill_name"""
