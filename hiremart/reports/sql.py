"""Reference DuckDB SQL for the reports, written against the compact layout.

The queries are written for clarity rather than speed. The tests compare each report with its query.
"""

from __future__ import annotations

PAY = "CAST(min_salary + max_salary AS DOUBLE) / 2"
MEAN_PAY = """CAST(CAST(sum(min_salary + max_salary) * 100 AS HUGEINT) AS DOUBLE)
    / nullif(200 * count(min_salary + max_salary), 0)"""
JOBS = "CAST(sum(coalesce(job_count, 1)) AS BIGINT)"

_SALARY = f"{MEAN_PAY} AS avg_salary, count(min_salary + max_salary) AS n_salaried"


def members(dimension: str) -> str:
    """Return a dimension's table expression; name-only dimensions are views of dim_label."""
    if dimension in ("time", "location", "company", "job", "experience"):
        return f"dim_{dimension}"
    return f"(SELECT label_id AS {dimension}_id, label_name AS {dimension}_name FROM dim_label)"


def postings(*dimensions: str, join: str = "JOIN") -> str:
    """Build the fact table's join to ``dimensions``, via bridge tables for skills and benefits."""
    from_clause = "fact_job_posting"
    for name in dimensions:
        if name in ("skill", "benefit"):
            from_clause += f" {join} bridge_job_{name} USING (fact_job_id)"
        from_clause += f" {join} {members(name)} USING ({name}_id)"
    return from_clause


def ranked(
    rows: str, measure: str, tiebreakers: str, k: int | None = None, within: str = ""
) -> str:
    """Add a rank column to the ``rows`` query. DuckDB sorts nulls last in both directions."""
    partition = f"PARTITION BY {within}" if within else ""
    return f"""
        SELECT *, CAST(row_number() OVER ({partition} ORDER BY {measure} DESC, {tiebreakers}) AS INT) rank
        FROM ({rows}) {f"QUALIFY rank <= {k}" if k else ""}"""


def _pay_by(keys: str, *dimensions: str) -> str:
    return f"SELECT {keys}, {_SALARY} FROM {postings(*dimensions)} GROUP BY {keys}"


def _jobs_by(keys: str, *dimensions: str) -> str:
    return f"SELECT {keys}, {JOBS} AS jobs FROM {postings(*dimensions)} GROUP BY {keys}"


def _shares(within: str, by: str, *dimensions: str) -> str:
    return f"""
        SELECT *, jobs / nullif(sum(jobs) OVER (PARTITION BY {within}), 0) AS share
        FROM ({_jobs_by(f"{within}, {by}", *dimensions)})"""


def _top_labels(kind: str) -> str:
    counts_sql = f"""
        SELECT {kind}_name, count(*) AS postings
        FROM bridge_job_{kind} JOIN {members(kind)} USING ({kind}_id) GROUP BY ALL"""
    return ranked(counts_sql, "postings", f"{kind}_name", 10)


def _links_per_posting(kind: str, by: str) -> str:
    averages_sql = f"""
        SELECT {by}, count(DISTINCT fact_job_id) AS postings, count({kind}_id) AS links,
            count(DISTINCT {kind}_id) AS distinct_{kind}s, links / postings AS {kind}s_per_posting
        FROM {postings("company")} LEFT JOIN bridge_job_{kind} USING (fact_job_id) GROUP BY {by}"""
    return ranked(averages_sql, f"{kind}s_per_posting", by)


def _calendar_ctes(grain: str, *dimensions: str) -> str:
    """Build two CTEs: ``dated`` (postings with their period) and ``calendar`` (the date spine)."""
    return f"""
        dated AS (
            SELECT *, CAST(date_trunc('{grain}', full_date) AS DATE) AS period
            FROM {postings("time", *dimensions)}),
        calendar AS (
            SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 {grain}))
                AS DATE) AS period
            FROM dated)"""


def _hiring_trend(by: str, dimension: str, grain: str) -> str:
    return f"""
        WITH {_calendar_ctes(grain, dimension)},
        totals AS (SELECT {by}, period, {JOBS} AS jobs FROM dated GROUP BY ALL),
        series AS (
            SELECT g.{by}, c.period, coalesce(t.jobs, 0) AS jobs
            FROM (SELECT DISTINCT {by} FROM dated) g JOIN calendar c ON true
            LEFT JOIN totals t ON t.{by} IS NOT DISTINCT FROM g.{by} AND t.period = c.period)
        SELECT *, lag(jobs) OVER (PARTITION BY {by} ORDER BY period) AS previous_jobs,
            (jobs - previous_jobs) / nullif(previous_jobs, 0) AS growth
        FROM series"""


def _fastest_growing(
    by: str, measure: str, value_expr: str, dated: str, rows: str
) -> str:
    growth_sql = f"""
        WITH aged AS (
            SELECT {by}, {value_expr} AS amount, year(full_date) AS own_year,
                (SELECT year(max(full_date) + 1) - 1 FROM {dated}) AS last_year
            FROM {rows})
        SELECT {by}, CAST(last_year AS INT) AS year,
            CAST(sum(if(own_year < last_year, amount, 0)) AS BIGINT) AS previous_{measure},
            CAST(sum(if(own_year = last_year, amount, 0)) AS BIGINT) AS {measure},
            ({measure} - previous_{measure}) / nullif(previous_{measure}, 0) AS growth
        FROM aged WHERE last_year - own_year IN (0, 1) GROUP BY {by}, last_year"""
    return ranked(growth_sql, "growth", by, 10)


SALARY_BY_COUNTRY = ranked(_pay_by("country", "location"), "avg_salary", "country")

SALARY_BY_INDUSTRY = ranked(_pay_by("industry", "company"), "avg_salary", "industry")

SALARY_BY_WORK_TYPE = ranked(
    _pay_by("work_type_name", "work_type"), "avg_salary", "work_type_name"
)

SALARY_BY_QUALIFICATION = f"""
    SELECT qualification_name, {_SALARY},
        min(min_salary) AS lowest_salary, max(max_salary) AS highest_salary
    FROM {postings("qualification")} GROUP BY ALL"""

SALARY_BY_EXPERIENCE = f"""
    SELECT *, if(min_years IS NULL, NULL,
        avg_salary - lag(avg_salary) OVER (ORDER BY min_years, experience_band)) AS step
    FROM ({_pay_by("min_years, experience_band", "experience")})"""

TOP_PAYING_ROLES = ranked(_pay_by("role", "job"), "avg_salary", "role", 10)

SALARY_BY_COMPANY_SIZE = _pay_by("company_size", "company")

SALARY_BY_PREFERENCE = f"""
    SELECT *, avg_salary - (SELECT {MEAN_PAY} FROM {postings("preference")}) AS gap
    FROM ({_pay_by("preference_name", "preference")})"""

TOP_SKILLS = _top_labels("skill")

SALARY_BY_SKILL = ranked(
    f"""
    SELECT skill_name, {_SALARY} FROM (
        SELECT DISTINCT fact_job_id, min_salary, max_salary, skill_name FROM {postings("skill")})
    GROUP BY ALL HAVING n_salaried > 0""",
    "avg_salary",
    "skill_name",
    10,
)

_NAMED_SKILLS = f"""
    named AS (
        SELECT DISTINCT fact_job_id, skill_name
        FROM bridge_job_skill JOIN {members("skill")} USING (skill_id)),
    baskets AS (SELECT count(DISTINCT fact_job_id) AS n FROM named)"""

_MIN_SUPPORT_COUNT = "(SELECT greatest(10, (n + 499) // 500) FROM baskets)"

SKILL_COMBINATIONS = ranked(
    f"""
    WITH {_NAMED_SKILLS}
    SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS postings
    FROM named a JOIN named b ON a.fact_job_id = b.fact_job_id AND a.skill_name < b.skill_name
    GROUP BY ALL""",
    "postings",
    "skill_a, skill_b",
    20,
)

FREQUENT_SKILL_SETS = f"""
    WITH RECURSIVE {_NAMED_SKILLS},
    sets AS (
        SELECT fact_job_id, [skill_name] AS skills FROM named
        UNION ALL
        SELECT fact_job_id, list_append(skills, skill_name)
        FROM sets JOIN named USING (fact_job_id) WHERE skill_name > skills[-1]
        QUALIFY count(*) OVER (PARTITION BY skills, skill_name) >= {_MIN_SUPPORT_COUNT})
    SELECT skills, CAST(len(skills) AS INT) AS n_skills, count(*) AS postings,
        count(*) / (SELECT n FROM baskets) AS support
    FROM sets WHERE len(skills) > 1 GROUP BY skills"""

RELATED_SKILLS = ranked(
    f"""
    WITH {_NAMED_SKILLS},
    counted AS (SELECT *, count(*) OVER (PARTITION BY skill_name) AS n FROM named)
    SELECT a.skill_name, b.skill_name AS related_skill, count(*) AS postings,
        count(*) / a.n AS confidence,
        count(*) * (SELECT n FROM baskets) / (a.n * b.n) AS lift
    FROM counted a JOIN counted b ON a.fact_job_id = b.fact_job_id AND a.skill_name != b.skill_name
    GROUP BY a.skill_name, b.skill_name, a.n, b.n HAVING count(*) >= {_MIN_SUPPORT_COUNT}""",
    "lift",
    "related_skill",
    5,
    within="skill_name",
)

SKILLS_PER_INDUSTRY = _links_per_posting("skill", "industry")

TOP_SKILLS_BY_INDUSTRY = ranked(
    f"""
    SELECT industry, skill_name, count(*) AS postings
    FROM {postings("company", "skill")} GROUP BY ALL""",
    "postings",
    "skill_name",
    5,
    within="industry",
)

SKILL_DEMAND_OVER_TIME = f"""
    SELECT skill_name, CAST(date_trunc('month', full_date) AS DATE) AS period, count(*) AS postings
    FROM {postings("time", "skill")} GROUP BY ALL"""

JOBS_BY_COUNTRY = ranked(_jobs_by("country", "location"), "jobs", "country")

TOP_PAYING_LOCATIONS = ranked(
    _pay_by("country, city", "location"), "avg_salary", "country, city", 10
)

HIRING_TREND_BY_COUNTRY = _hiring_trend("country", "location", "month")

WORK_TYPE_MIX = _shares("country, city", "work_type_name", "location", "work_type")

REMOTE_HOTSPOTS = ranked(
    f"""
    WITH cities AS (
        SELECT country, city,
            CAST(sum(if(work_type_name IN ('Remote', 'REMOTE'), coalesce(job_count, 1), 0))
                AS BIGINT) AS remote_jobs,
            {JOBS} AS jobs
        FROM {postings("location", "work_type")} GROUP BY ALL)
    SELECT *, remote_jobs / nullif(jobs, 0) AS local_share,
        remote_jobs / (SELECT nullif(sum(remote_jobs), 0) FROM cities) AS global_share
    FROM cities WHERE remote_jobs > 0""",
    "remote_jobs",
    "country, city",
    10,
)

JOBS_BY_INDUSTRY = ranked(_jobs_by("industry", "company"), "jobs", "industry")

HIRING_TREND_BY_SECTOR = _hiring_trend("sector", "company", "quarter")

TOP_HIRING_COMPANIES = ranked(
    f"""
    SELECT company_name, {JOBS} AS jobs, count(*) AS postings
    FROM {postings("company")} GROUP BY ALL""",
    "jobs",
    "company_name",
    10,
)

JOBS_BY_PORTAL = ranked(_jobs_by("portal_name", "portal"), "jobs", "portal_name")

PORTAL_SPECIALIZATION = ranked(
    f"""
    SELECT *, (jobs * sum(jobs) OVER ()) / nullif(
        sum(jobs) OVER (PARTITION BY portal_name) * sum(jobs) OVER (PARTITION BY role), 0) AS lift
    FROM ({_jobs_by("portal_name, role", "portal", "job")})""",
    "lift",
    "role",
    3,
    within="portal_name",
)

HIRING_DIVERSITY = f"""
    SELECT industry, CAST(sum(r.jobs) AS BIGINT) AS jobs, count(*) AS n_roles,
        sum(CAST(r.jobs AS HUGEINT) * r.jobs) / nullif(sum(r.jobs) * sum(r.jobs), 0) AS hhi,
        1 - hhi AS diversity
    FROM ({_jobs_by("industry, role", "company", "job")}) r
    WHERE role IS NOT NULL GROUP BY industry"""

POSTINGS_BY_YEAR = f"""
    SELECT CAST(year(full_date) AS INT) AS year, count(*) AS postings, {JOBS} AS jobs
    FROM {postings("time")} GROUP BY 1"""

SALARY_TREND = " UNION ALL ".join(
    f"""(
    WITH {_calendar_ctes(grain)},
    means AS (SELECT period, {_SALARY} FROM calendar LEFT JOIN dated USING (period) GROUP BY ALL)
    SELECT '{grain}' AS grain, *,
        (avg_salary - lag(avg_salary) OVER w) / nullif(lag(avg_salary) OVER w, 0) AS growth
    FROM means WINDOW w AS (ORDER BY period))"""
    for grain in ("month", "quarter", "year")
)

SKILL_DEMAND_TREND = f"""
    WITH {_calendar_ctes("month")},
    demand AS ({SKILL_DEMAND_OVER_TIME}),
    series AS (
        SELECT skill_name, period, coalesce(postings, 0) AS postings
        FROM (SELECT DISTINCT skill_name FROM demand) JOIN calendar ON true
        LEFT JOIN demand USING (skill_name, period))
    SELECT skill_name, period, postings, postings / all_postings AS share,
        (postings - lag(postings) OVER w) / nullif(lag(postings) OVER w, 0) AS growth
    FROM series
    LEFT JOIN (SELECT period, count(*) AS all_postings FROM dated GROUP BY ALL) USING (period)
    WINDOW w AS (PARTITION BY skill_name ORDER BY period)"""

HIRING_TREND_BY_INDUSTRY = _hiring_trend("industry", "company", "month")

GROWING_INDUSTRIES = _fastest_growing(
    "industry",
    "jobs",
    "coalesce(job_count, 1)",
    dated=postings("time", "company"),
    rows=postings("time", "company"),
)

GROWING_SKILLS = _fastest_growing(
    "skill_name",
    "postings",
    "1",
    dated=postings("time"),
    rows=postings("time", "skill"),
)

TOP_BENEFITS = _top_labels("benefit")

SALARY_BY_BENEFIT = ranked(
    f"""
    WITH offers AS (
        SELECT DISTINCT fact_job_id, min_salary, max_salary, benefit_name
        FROM {postings("benefit")})
    SELECT *, avg_salary - avg_without AS premium FROM (
        SELECT *, (
            SELECT {MEAN_PAY} FROM fact_job_posting WHERE fact_job_id NOT IN (
                SELECT fact_job_id FROM offers WHERE benefit_name = b.benefit_name)) AS avg_without
        FROM (SELECT benefit_name, {_SALARY} FROM offers GROUP BY ALL) b)""",
    "premium",
    "benefit_name",
)

BENEFITS_PER_INDUSTRY = _links_per_posting("benefit", "industry")

BENEFITS_BY_COMPANY_SIZE = _links_per_posting("benefit", "company_size")

PREFERENCE_BY_ROLE = _shares("role", "preference_name", "job", "preference")

QUALIFICATIONS_BY_INDUSTRY = ranked(
    _shares("industry", "qualification_name", "company", "qualification"),
    "jobs",
    "qualification_name",
    3,
    within="industry",
)

EXPERIENCE_DEMAND = f"""
    SELECT *, jobs / nullif(sum(jobs) OVER (), 0) AS share
    FROM ({_jobs_by("experience_band", "experience")})"""

EXPERIENCE_BY_WORK_TYPE = _shares(
    "experience_band", "work_type_name", "experience", "work_type"
)

HIRING_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{time_level}' AS time_level, '{place_level}' AS place_level,
        CAST({"NULL" if time_level == "all" else f"date_trunc('{time_level}', full_date)"} AS DATE) AS period,
        if('{place_level}' = 'all', NULL, country) AS country, if('{place_level}' = 'city', city, NULL) AS city,
        count(*) AS postings, {JOBS} AS jobs, {_SALARY}
    FROM {postings("time", "location")} GROUP BY 1, 2, 3, 4, 5"""
    for time_level in ("all", "year", "quarter", "month")
    for place_level in ("all", "country", "city")
)


def _industry_links(kind: str, select_expr: str, extra_clauses: str = "") -> str:
    return f"""(
        SELECT {select_expr} FROM {postings("company", kind)}
        WHERE industry IS NOT DISTINCT FROM i.industry {extra_clauses})"""


_MOST_LINKED = "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"

INDUSTRY_SCORECARD = f"""
    SELECT *,
        {_industry_links("skill", "count(*)")} / postings AS skills_per_posting,
        {_industry_links("benefit", "count(*)")} / postings AS benefits_per_posting,
        {_industry_links("skill", "skill_name", _MOST_LINKED)} AS top_skill,
        {_industry_links("benefit", "benefit_name", _MOST_LINKED)} AS top_benefit
    FROM (
        SELECT industry, count(*) AS postings, count(DISTINCT company_id) AS companies,
            {JOBS} AS jobs, {MEAN_PAY} AS avg_salary
        FROM {postings("company")} GROUP BY ALL) i"""

# The exact values that the two sketch-based reports estimate.
PAYS_BY_ROLE_AND_COUNTRY = f"""
    SELECT role, country, list_sort(list({PAY})) AS pays
    FROM {postings("job", "location")} WHERE {PAY} IS NOT NULL GROUP BY ALL"""

EXACT_SKILL_REACH = f"""
    SELECT skill_name, year(full_date) AS year, count(*) AS postings,
        count(DISTINCT company_id) AS companies, count(DISTINCT job_id) AS job_kinds
    FROM {postings("time", "skill")} GROUP BY skill_name, ROLLUP (year(full_date))"""
