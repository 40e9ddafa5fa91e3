"""DuckDB reference queries that the tests compare with the load jobs' results."""

from __future__ import annotations

from hiremart.lookups.sql import name_list_sql
from hiremart.quality.sql import FEED
from hiremart.reports.sql import MEAN_PAY, postings

_LATEST_FIRST = "ORDER BY posting_date DESC, source_job_id DESC"
_COMPANY_ATTRIBUTES = "company_size, industry, sector, website, ticker"

# The feed columns that form each posting dimension's natural key.
_NATURAL_KEYS = {
    "time": "posting_date",
    "location": "country, city",
    "company": "company_name",
    "job": "job_title, role",
    "experience": "experience_text",
    "qualification": "qualification_name",
    "work_type": "work_type_name",
    "preference": "preference_name",
    "portal": "portal_name",
}


def _id(dimension: str) -> str:
    return f"dense_rank() OVER (ORDER BY {_NATURAL_KEYS[dimension]} NULLS FIRST) AS {dimension}_id"


def _max_id_sql(**id_columns: str) -> str:
    """Build SQL for the maximum id across the given ``table=column`` pairs."""
    return f"greatest(0, {', '.join(f'(SELECT max({c}) FROM {t})' for t, c in id_columns.items())})"


def _latest_per_key_sql(dimension: str) -> str:
    return f"(SELECT DISTINCT ON ({_NATURAL_KEYS[dimension]}) * FROM latest {_LATEST_FIRST})"


def _name_usage_sql(kind: str) -> str:
    """Build a subquery with one row per current posting version and label name of ``kind``."""
    name_expr = (
        f"unnest({kind}_names)" if kind in ("skill", "benefit") else f"{kind}_name"
    )
    return f"(SELECT source_job_id, '{kind}' AS kind, {name_expr} AS name FROM latest)"


def _name_dimension_sql(kind: str) -> str:
    return f"""
        WITH {FEED}
        SELECT row_number() OVER (ORDER BY name) AS {kind}_id, name AS {kind}_name
        FROM {_name_usage_sql(kind)} GROUP BY name"""


def _bridge_sql(kind: str) -> str:
    return f"""
        WITH {FEED}
        SELECT source_job_id, name AS {kind}_name, fact_job_id,
            dense_rank() OVER (ORDER BY name) AS {kind}_id
        FROM {_name_usage_sql(kind)} JOIN (
            SELECT source_job_id, row_number() OVER (ORDER BY source_job_id) AS fact_job_id
            FROM latest) USING (source_job_id)"""


def _links(kind: str) -> str:
    return f"""(
        SELECT count(*) FROM bridge_job_{kind} WHERE fact_job_id = fact_job_posting.fact_job_id)"""


BUILD_DIM_TIME = f"""
    WITH {FEED}
    SELECT posting_date AS full_date, {_id("time")},
        CAST(day(posting_date) AS INT) AS day, CAST(month(posting_date) AS INT) AS month,
        CAST(quarter(posting_date) AS INT) AS quarter, CAST(year(posting_date) AS INT) AS year
    FROM {_latest_per_key_sql("time")}"""

BUILD_DIM_LOCATION = f"""
    WITH {FEED}
    SELECT country, city, {_id("location")}, latitude, longitude FROM {_latest_per_key_sql("location")}"""

BUILD_DIM_COMPANY = f"""
    WITH {FEED}
    SELECT {_id("company")}, company_name, {_COMPANY_ATTRIBUTES} FROM {_latest_per_key_sql("company")}"""

BUILD_DIM_JOB = f"WITH {FEED} SELECT {_id('job')}, job_title, role FROM {_latest_per_key_sql('job')}"

BUILD_DIM_EXPERIENCE = f"""
    WITH {FEED}
    SELECT experience_text, {_id("experience")}, min_years, max_years,
        CASE WHEN min_years <= 1 THEN 'Entry' WHEN min_years <= 4 THEN 'Mid'
            WHEN min_years <= 9 THEN 'Senior' WHEN min_years > 9 THEN 'Lead' END AS experience_band
    FROM {_latest_per_key_sql("experience")}"""

BUILD_DIM_QUALIFICATION = _name_dimension_sql("qualification")
BUILD_DIM_WORK_TYPE = _name_dimension_sql("work_type")
BUILD_DIM_PREFERENCE = _name_dimension_sql("preference")
BUILD_DIM_PORTAL = _name_dimension_sql("portal")
BUILD_DIM_SKILL = _name_dimension_sql("skill")
BUILD_DIM_BENEFIT = _name_dimension_sql("benefit")
BUILD_SKILL_BRIDGE = _bridge_sql("skill")
BUILD_BENEFIT_BRIDGE = _bridge_sql("benefit")

_MEASURES = """min_salary, max_salary, CAST(len(skill_names) AS INT) AS skill_count,
    CAST(len(benefit_names) AS INT) AS benefit_count, job_count"""

DERIVE_MEASURES = f"WITH {FEED} SELECT source_job_id, {_MEASURES} FROM latest"

BUILD_FACT = f"""
    WITH {FEED}
    SELECT source_job_id, row_number() OVER (ORDER BY source_job_id) AS fact_job_id,
        {", ".join(map(_id, _NATURAL_KEYS))}, {_MEASURES}
    FROM latest"""

UPSERT_DIM_COMPANY = f"""
    WITH {FEED}, delivered AS {_latest_per_key_sql("company")}
    SELECT company_name, company_id, {_COMPANY_ATTRIBUTES}, 'unchanged' AS action
    FROM dim_company ANTI JOIN delivered USING (company_name)
    UNION ALL
    SELECT company_name, company_id, {_COMPANY_ATTRIBUTES},
        if(stored IS NOT DISTINCT FROM [{_COMPANY_ATTRIBUTES}], 'unchanged', 'updated')
    FROM delivered JOIN (
        SELECT company_name, company_id, [{_COMPANY_ATTRIBUTES}] AS stored FROM dim_company
    ) USING (company_name)
    UNION ALL
    SELECT company_name,
        {_max_id_sql(dim_company="company_id", fact_job_posting="company_id")}
            + row_number() OVER (ORDER BY company_name),
        {_COMPANY_ATTRIBUTES}, 'inserted'
    FROM delivered ANTI JOIN dim_company USING (company_name)"""

EXTEND_DIM_JOB = f"""
    WITH {FEED},
    pairs AS (
        SELECT job_title, role, min(job_id) AS stored_job_id, count(feed_id) AS postings
        FROM (FROM dim_job UNION ALL BY NAME FROM latest) GROUP BY ALL)
    SELECT job_title, role, stored_job_id,
        coalesce(stored_job_id, {_max_id_sql(dim_job="job_id", fact_job_posting="job_id")}
            + row_number() OVER (PARTITION BY stored_job_id ORDER BY job_title, role NULLS FIRST)
        ) AS job_id,
        postings
    FROM pairs"""

_KINDS = ("qualification", "work_type", "preference", "portal", "skill", "benefit")

_MAX_LABEL_ID = _max_id_sql(
    dim_label="label_id",
    fact_job_posting="greatest(qualification_id, work_type_id, preference_id, portal_id)",
    bridge_job_skill="skill_id",
    bridge_job_benefit="benefit_id",
)

EXTEND_NAME_DIMENSIONS = f"""
    WITH {FEED},
    used AS (
        SELECT kind, name AS label_name, count(*) AS n
        FROM ({" UNION ALL ".join(map(_name_usage_sql, _KINDS))}) GROUP BY ALL)
    SELECT kind, label_name,
        coalesce(d.label_id, {_MAX_LABEL_ID}
            + row_number() OVER (PARTITION BY d.label_id ORDER BY kind, label_name)) AS label_id,
        d.label_id IS NULL AS is_new, coalesce(n, 0) AS postings
    FROM dim_label d FULL JOIN used USING (kind, label_name)"""

# Defines the ``keyed`` CTE: current versions with their existing or newly assigned fact_job_id.
_KEYED_CTES = """
    highest AS (
        SELECT coalesce(max(fact_job_id), 0) AS id FROM (
            SELECT fact_job_id FROM fact_job_posting
            UNION ALL SELECT fact_job_id FROM bridge_job_skill
            UNION ALL SELECT fact_job_id FROM bridge_job_benefit)),
    keyed AS (
        SELECT latest.*, f.fact_job_id IS NULL AS is_new,
            coalesce(f.fact_job_id, (SELECT id FROM highest) + row_number()
                OVER (PARTITION BY f.fact_job_id ORDER BY source_job_id)) AS fact_job_id
        FROM latest LEFT JOIN fact_job_posting f USING (source_job_id))"""

ASSIGN_POSTING_KEYS = f"""
    WITH {FEED}, {_KEYED_CTES}
    SELECT source_job_id, fact_job_id, is_new FROM keyed WHERE is_new
    UNION ALL SELECT source_job_id, fact_job_id, false FROM fact_job_posting"""

APPEND_NEW_POSTINGS = f"""
    WITH {FEED}, {_KEYED_CTES}
    SELECT source_job_id, 'inserted' AS action, fact_job_id, posting_date, company_name, role,
        min_salary, max_salary, job_count,
        len(skill_names) AS skill_links, len(benefit_names) AS benefit_links
    FROM keyed WHERE is_new
    UNION ALL
    SELECT source_job_id,
        if(source_job_id IN (SELECT source_job_id FROM latest), 'skipped', 'kept'),
        fact_job_id, full_date, company_name, role, min_salary, max_salary, job_count,
        {_links("skill")}, {_links("benefit")}
    FROM {postings("time", "company", "job", join="LEFT JOIN")}"""

UPSERT_POSTINGS = f"""
    WITH {FEED}, {_KEYED_CTES},
    delivered AS (
        SELECT company_name, industry AS new_industry, true AS is_delivered
        FROM {_latest_per_key_sql("company")})
    SELECT source_job_id, if(is_new, 'inserted', 'replaced') AS action, fact_job_id, posting_date,
        city, new_industry AS industry, min_salary, max_salary, list_sort(skill_names) AS skills,
        len(benefit_names) AS benefit_links
    FROM keyed JOIN delivered USING (company_name)
    UNION ALL
    SELECT source_job_id, 'kept', fact_job_id, full_date, city,
        if(is_delivered, new_industry, industry), min_salary, max_salary, (
            SELECT coalesce(list_sort(list(label_name)), [])
            FROM bridge_job_skill JOIN dim_label ON label_id = skill_id
            WHERE fact_job_id = fact_job_posting.fact_job_id),
        {_links("benefit")}
    FROM {postings("time", "location", "company", join="LEFT JOIN")}
    LEFT JOIN delivered USING (company_name)
    WHERE source_job_id NOT IN (SELECT source_job_id FROM latest)"""

BUILD_WAREHOUSE = " UNION ALL ".join(
    [
        f"""
        WITH {FEED}
        SELECT 'fact_job_posting' AS table_name, count(*) AS row_count, count(*) AS postings_reached
        FROM latest""",
        *(
            f"SELECT 'dim_{dimension}', count(DISTINCT row({key})), count(*) FROM latest"
            for dimension, key in _NATURAL_KEYS.items()
        ),
        *(
            f"SELECT '{prefix}_{kind}', {count_expr}, count(DISTINCT source_job_id) FROM {_name_usage_sql(kind)}"
            for prefix, count_expr in (
                ("dim", "count(DISTINCT name)"),
                ("bridge_job", "count(*)"),
            )
            for kind in ("skill", "benefit")
        ),
    ]
)

# Strict load input. Batch status depends on earlier batches, so the tests compute it sequentially.
CHECKED_VERSIONS = f"""
    WITH {FEED} SELECT batch_id, source_job_id, len(rules) = 0 AS is_valid FROM versions"""

INGEST_POSTING_FILES = f"""
    WITH {FEED}
    SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM (
        SELECT feed_id, count(*) AS copies, source_job_id, company_name, job_title, skills,
            posting_date, min_salary, CAST(len(benefit_names) AS INT) AS benefit_count
        FROM checked GROUP BY ALL)"""

REFRESH_SALARY_REPORT = f"""
    WITH {FEED},
    stored AS (SELECT source_job_id, country, min_salary, max_salary FROM {postings("location")}),
    merged AS (
        FROM stored ANTI JOIN latest USING (source_job_id)
        UNION ALL SELECT source_job_id, country, min_salary, max_salary FROM latest)
    SELECT country, coalesce(b.n, 0) AS postings_before, coalesce(a.n, 0) AS postings_after,
        b.pay AS avg_salary_before, a.pay AS avg_salary_after
    FROM (SELECT country, count(*) AS n, {MEAN_PAY} AS pay FROM stored GROUP BY ALL) b
    FULL JOIN (SELECT country, count(*) AS n, {MEAN_PAY} AS pay FROM merged GROUP BY ALL) a
    USING (country)"""

_COMPARED_COLUMNS = [
    *", ".join(_NATURAL_KEYS.values()).replace("posting_date", "full_date").split(", "),
    *("min_salary", "max_salary", "job_count", "skills", "benefits"),
]
_CHANGE_EXPRS = ", ".join(
    f"if(a.{c} IS DISTINCT FROM b.{c}, '{c}', NULL)" for c in _COMPARED_COLUMNS
)

PREVIEW_CORRECTIONS = f"""
    WITH {FEED},
    stored AS (
        SELECT *, {name_list_sql("skill")} AS skills, {name_list_sql("benefit")} AS benefits
        FROM {postings(*_NATURAL_KEYS, join="LEFT JOIN")}),
    delivered AS (
        SELECT * REPLACE (list_sort(skill_names) AS skills, list_sort(benefit_names) AS benefits),
            posting_date AS full_date
        FROM latest)
    SELECT source_job_id, list_sort(list_distinct([{_CHANGE_EXPRS}])) AS changed
    FROM stored a JOIN delivered b USING (source_job_id) WHERE len(changed) > 0"""
