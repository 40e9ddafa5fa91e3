"""DuckDB SQL reference implementations of the feed validation rules and data quality checks.

Tests compare against these queries. The rules are duplicated on purpose, so that a mistake in
``hiremart.schema`` is caught.
"""

from __future__ import annotations

from hiremart.reports.sql import PAY, postings

_TEXT_COLUMNS = (
    """posting_date country city company_name company_size industry sector website
    ticker job_title role experience_text qualification_name work_type_name preference_name
    portal_name min_salary max_salary skills""".split()
)

_REQUIRED_COLUMNS = (
    """source_job_id posting_date country city company_name job_title experience_text
    qualification_name work_type_name preference_name portal_name""".split()
)


def _trim(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(13) || chr(10))"


def _clean_entries(list_expr: str) -> str:
    return (
        f"coalesce(list_distinct([nullif({_trim('e')}, '') FOR e IN {list_expr}]), [])"
    )


def _parse_money(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+([.][0-9]+)?')
        THEN TRY_CAST(regexp_extract({expr}, '[^.]+([.][0-9]{{1,3}})?') AS DECIMAL(30, 3)) END"""


def _cast_money(expr: str) -> str:
    rounded = f"round({_parse_money(expr)}, 2)"
    return f"CAST(if(abs({rounded}) < 10000000000, {rounded}, NULL) AS DECIMAL(12, 2))"


_CLEAN_EXPRS = ", ".join(
    f"nullif({_trim(name)}, '') AS {name}" for name in _TEXT_COLUMNS
)
_MISSING_CHECKS = ", ".join(
    f"if({name} IS NULL, 'missing_{name}', NULL)" for name in _REQUIRED_COLUMNS
)

# CTEs: ``checked`` has every row, typed, with its rule violations; ``versions`` is deduplicated
# by feed_id; ``latest`` has the latest valid version of each posting.
FEED = f"""
    cleaned AS (SELECT * REPLACE ({_CLEAN_EXPRS}) FROM posting_feed),
    typed AS (
        SELECT *,
            CASE WHEN regexp_full_match(posting_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND posting_date NOT LIKE '0000%' THEN TRY_CAST(posting_date AS DATE) END AS dated,
            {_cast_money("min_salary")} AS low,
            {_cast_money("max_salary")} AS high,
            regexp_extract_all(experience_text, '[0-9]+') AS runs,
            TRY_CAST(runs[1] AS INT) AS min_years,
            TRY_CAST(runs[2] AS INT) AS max_years
        FROM cleaned),
    checked AS (
        SELECT * REPLACE (dated AS posting_date, low AS min_salary, high AS max_salary),
            {_clean_entries("string_split(skills, ',')")} AS skill_names,
            {_clean_entries("benefits")} AS benefit_names,
            list_sort(list_distinct([
                {_MISSING_CHECKS},
                if(posting_date IS NOT NULL AND dated IS NULL, 'type_posting_date', NULL),
                if(min_salary IS NOT NULL AND low IS NULL, 'type_min_salary', NULL),
                if(max_salary IS NOT NULL AND high IS NULL, 'type_max_salary', NULL),
                if(len(runs) > 0 AND min_years IS NULL OR len(runs) > 1 AND max_years IS NULL,
                    'type_experience_text', NULL),
                if(dated < DATE '2000-01-01', 'range_year', NULL),
                if(abs(latitude) > 90, 'range_latitude', NULL),
                if(abs(longitude) > 180, 'range_longitude', NULL),
                if(max_years < min_years, 'range_max_years', NULL),
                if(low < 0, 'range_min_salary', NULL),
                if(high < low, 'range_max_salary', NULL),
                if(job_count < 1, 'range_job_count', NULL)])) AS rules
        FROM typed),
    versions AS (SELECT DISTINCT ON (feed_id) * FROM checked),
    latest AS (
        SELECT * FROM versions WHERE len(rules) = 0
        QUALIFY feed_id = max(feed_id) OVER (PARTITION BY source_job_id))"""

QUARANTINE_FEED_ROWS = f"""
    WITH {FEED} SELECT feed_id, source_job_id, rules FROM versions WHERE len(rules) > 0"""

CHECK_FEED_TYPES = f"WITH {FEED} " + " UNION ".join(
    f"""
    SELECT feed_id, '{name}' AS column_name, posting_feed.{name} AS raw_value
    FROM versions JOIN posting_feed USING (feed_id) WHERE list_contains(rules, 'type_{name}')"""
    for name in ("posting_date", "min_salary", "max_salary", "experience_text")
)

CHECK_FEED_REQUIRED = " UNION ALL ".join(
    f"""
    SELECT nullif({_trim("f.portal_name")}, '') AS portal_name, '{name}' AS column_name,
        count(*) AS n_rows, count(*) - count(f.{name}) AS n_null,
        count(*) FILTER ({_trim(f"CAST(f.{name} AS VARCHAR)")} = '') AS n_blank
    FROM (SELECT DISTINCT ON (feed_id) * FROM posting_feed) f GROUP BY 1"""
    for name in _REQUIRED_COLUMNS
)

CHECK_FEED_UNIQUE_KEYS = f"""
    WITH {FEED}
    SELECT * FROM (
        SELECT 'fact_job_posting' AS table_name, CAST(source_job_id AS VARCHAR) AS key_1,
            CAST(NULL AS VARCHAR) AS key_2, count(*) AS n_rows, count(*) AS n_variants
        FROM versions GROUP BY source_job_id
        UNION ALL
        SELECT 'dim_company', company_name, NULL, count(*),
            count(DISTINCT [company_size, industry, sector, website, ticker])
        FROM versions GROUP BY company_name
        UNION ALL
        SELECT 'dim_location', country, city, count(*), count(DISTINCT [latitude, longitude])
        FROM versions WHERE city IS NOT NULL GROUP BY country, city)
    WHERE key_1 IS NOT NULL AND n_variants > 1"""

# Maps (table, id column) to the out-of-range condition for each checked column.
_OUT_OF_RANGE = {
    ("dim_time", "time_id"): {
        "day": "day < 1 OR day > 31",
        "month": "month < 1 OR month > 12",
        "quarter": "quarter < 1 OR quarter > 4",
        "year": "year < 2000",
    },
    ("dim_location", "location_id"): {
        "latitude": "abs(latitude) > 90",
        "longitude": "abs(longitude) > 180",
    },
    ("dim_experience", "experience_id"): {
        "min_years": "min_years < 0",
        "max_years": "max_years < min_years",
    },
    ("fact_job_posting", "fact_job_id"): {
        "min_salary": "min_salary < 0",
        "max_salary": "max_salary < min_salary",
        "skill_count": "skill_count < 0",
        "benefit_count": "benefit_count < 0",
        "job_count": "job_count < 1",
    },
}

CHECK_WAREHOUSE_RANGES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {id_column} AS row_id, '{column}' AS column_name
    FROM {table} WHERE {condition}"""
    for (table, id_column), conditions in _OUT_OF_RANGE.items()
    for column, condition in conditions.items()
)

_LABEL_IDS = "SELECT label_id FROM dim_label"
_POSTING_IDS = "SELECT fact_job_id FROM fact_job_posting"

# One entry per foreign key: (constraint name, table, id column to report, violation condition).
_ORPHAN_CHECKS = [
    *(
        (
            f"fk_{d}",
            "fact_job_posting",
            f"{d}_id",
            f"{d}_id NOT IN (SELECT {d}_id FROM dim_{d})",
        )
        for d in ("time", "location", "company", "job", "experience")
    ),
    *(
        (f"fk_{d}", "fact_job_posting", f"{d}_id", f"{d}_id NOT IN ({_LABEL_IDS})")
        for d in ("qualification", "work_type", "preference", "portal")
    ),
    *(
        (f"fk_{d}", f"bridge_job_{d}", f"{d}_id", f"{d}_id NOT IN ({_LABEL_IDS})")
        for d in ("skill", "benefit")
    ),
    *(
        (
            f"fk_fact_job_{d}",
            f"bridge_job_{d}",
            f"{d}_id",
            f"fact_job_id NOT IN ({_POSTING_IDS})",
        )
        for d in ("skill", "benefit")
    ),
]

CHECK_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS constraint_name, fact_job_id, {id_column} AS member_id
    FROM {table} WHERE {condition}"""
    for name, table, id_column, condition in _ORPHAN_CHECKS
)

# Maps each table to (unique keys, other non-nullable columns).
_KEYS = {
    "fact_job_posting": (
        ["fact_job_id", "source_job_id"],
        [
            column
            for _, table, column, _ in _ORPHAN_CHECKS
            if table == "fact_job_posting"
        ],
    ),
    "bridge_job_skill": (["fact_job_id, skill_id"], []),
    "bridge_job_benefit": (["fact_job_id, benefit_id"], []),
    "dim_time": (["time_id", "full_date"], ["day", "month", "quarter", "year"]),
    "dim_location": (["location_id", "country, city"], []),
    "dim_company": (["company_id", "company_name"], []),
    "dim_job": (["job_id", "job_title, role"], []),
    "dim_experience": (["experience_id", "experience_text"], []),
    "dim_label": (["label_id", "kind, label_name"], []),
}


def _violation_conditions(table: str) -> dict[str, list[str]]:
    keys, required = _KEYS[table]
    non_nullable = [
        column for column in ", ".join(keys).split(", ") if column != "role"
    ] + required
    return {
        "not_null": [f"{column} IS NULL" for column in non_nullable],
        "unique": [
            f"count(*) OVER (PARTITION BY {key}) > 1 AND "
            + " AND ".join(f"{column} IS NOT NULL" for column in key.split(", "))
            for key in keys
        ],
        "range": [
            c
            for (t, _), checks in _OUT_OF_RANGE.items()
            if t == table
            for c in checks.values()
        ],
        "reference": [
            condition
            for _, fk_table, _, condition in _ORPHAN_CHECKS
            if fk_table == table
        ],
    }


VALIDATE_WAREHOUSE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule_class}' AS rule_class, count(*) AS rows_checked,
        count(*) FILTER (is_bad) AS bad_rows, bad_rows = 0 AS passed
    FROM (SELECT {" OR ".join(conditions) or "false"} AS is_bad FROM {table})"""
    for table in _KEYS
    for rule_class, conditions in _violation_conditions(table).items()
)

AUDIT_CONSISTENCY = """
    SELECT 'dim_time' AS table_name, time_id AS row_id, 'date_fields' AS finding FROM dim_time
    WHERE day != day(full_date) OR month != month(full_date)
        OR quarter != quarter(full_date) OR year != year(full_date)
    UNION ALL
    SELECT 'dim_job', job_id, 'repeated_null_role' FROM dim_job
    WHERE role IS NULL QUALIFY count(*) OVER (PARTITION BY job_title) > 1
    UNION ALL
    SELECT 'dim_experience', experience_id, 'negative_maximum' FROM dim_experience
    WHERE min_years IS NULL AND max_years < 0
    UNION ALL
    SELECT 'fact_job_posting', fact_job_id, 'negative_maximum' FROM fact_job_posting
    WHERE min_salary IS NULL AND max_salary < 0
    UNION ALL
    SELECT 'fact_job_posting', fact_job_id, 'skill_count' FROM fact_job_posting f
    WHERE skill_count != (SELECT count(*) FROM bridge_job_skill WHERE fact_job_id = f.fact_job_id)
    UNION ALL
    SELECT 'fact_job_posting', fact_job_id, 'benefit_count' FROM fact_job_posting f
    WHERE benefit_count
        != (SELECT count(*) FROM bridge_job_benefit WHERE fact_job_id = f.fact_job_id)"""

SALARY_OUTLIERS = f"""
    WITH paid AS (
        SELECT source_job_id, role, country, {PAY} AS pay FROM {postings("job", "location")}),
    compared AS (
        SELECT *, exp(avg(ln(if(pay > 0, pay, NULL))) OVER peers) AS typical_pay
        FROM paid
        WINDOW peers AS (PARTITION BY role, country)
        QUALIFY count(*) FILTER (pay > 0) OVER peers >= 5)
    SELECT *, if(pay < typical_pay, 'too_low', 'too_high') AS finding
    FROM compared WHERE pay < typical_pay / 5 OR pay > typical_pay * 5"""
