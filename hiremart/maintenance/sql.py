"""DuckDB reference queries that tests use to verify the results of the maintenance jobs."""

from __future__ import annotations

from hiremart.quality.sql import FEED
from hiremart.reports.sql import MEAN_PAY
from hiremart.schema import NAME_DIMENSIONS, STAR_LAYOUT

DELETE_POSTINGS_CASCADE = """
    SELECT fact_job_id, source_job_id,
        coalesce(s.n, 0) AS skill_links, coalesce(b.n, 0) AS benefit_links
    FROM fact_job_posting f
    FULL JOIN (SELECT fact_job_id, count(*) AS n FROM bridge_job_skill GROUP BY ALL) s
        USING (fact_job_id)
    FULL JOIN (SELECT fact_job_id, count(*) AS n FROM bridge_job_benefit GROUP BY ALL) b
        USING (fact_job_id)
    WHERE NOT EXISTS (FROM delete_requests r WHERE r.source_job_id = f.source_job_id)"""

_USED_IDS = {
    **{
        name: f"SELECT {name}_id FROM fact_job_posting"
        for name in ("time", "location", "company", "job", "experience")
    },
    "label": """
        SELECT unnest([qualification_id, work_type_id, preference_id, portal_id])
        FROM fact_job_posting
        UNION SELECT skill_id FROM bridge_job_skill
        UNION SELECT benefit_id FROM bridge_job_benefit""",
}

_REQUESTED_MEMBERS = " UNION ALL ".join(
    f"""
    SELECT DISTINCT request_id, {name}_id AS id,
        {name}_id IN (SELECT {name}_id FROM dim_{name}) AS found, {name}_id IN ({used_ids}) AS used
    FROM delete_requests WHERE {name}_id IS NOT NULL"""
    for name, used_ids in _USED_IDS.items()
)

DELETE_MEMBERS_RESTRICT = f"""
    SELECT request_id, count(*) AS n_named, count(*) FILTER (found) AS n_found,
        count(*) FILTER (found AND used) AS n_in_use,
        if(n_in_use > 0, 'refused', 'done') AS status, if(n_in_use > 0, 0, n_found) AS n_deleted
    FROM ({_REQUESTED_MEMBERS}) GROUP BY request_id"""

CLUSTER_WAREHOUSE = """
    WITH dated AS (FROM fact_job_posting LEFT JOIN dim_time USING (time_id))
    SELECT CAST(year(full_date) AS INT) AS posting_year, count(location_id) AS postings,
        count(skill_id) AS skill_links, count(benefit_id) AS benefit_links,
        min(full_date) AS first_date, max(full_date) AS last_date,
        count(DISTINCT location_id) AS locations
    FROM (
        SELECT full_date, location_id FROM dated
        UNION ALL BY NAME
        SELECT full_date, skill_id FROM bridge_job_skill LEFT JOIN dated USING (fact_job_id)
        UNION ALL BY NAME
        SELECT full_date, benefit_id FROM bridge_job_benefit LEFT JOIN dated USING (fact_job_id))
    GROUP BY 1"""

_LABEL_SUBQUERIES = {
    table: f"(SELECT label_id, label_name FROM dim_label WHERE kind = '{kind}')"
    for kind, table in NAME_DIMENSIONS.items()
}

PUBLISH_WAREHOUSE_SNAPSHOT = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, count(*) AS row_count,
        min({table.id}) AS min_id, max({table.id}) AS max_id,
        {" + ".join(f"count(*) - count({column})" for column in table.columns)} AS null_cells
    FROM {_LABEL_SUBQUERIES.get(table, table.name)} AS t({", ".join(table.columns)})"""
    for table in STAR_LAYOUT
)

BUCKET_WAREHOUSE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("fact_job_posting", "bridge_job_skill", "bridge_job_benefit")
)

UNUSED_MEMBERS = " UNION ALL ".join(
    f"""
    SELECT 'dim_{name}' AS table_name, {name}_id AS member_id
    FROM dim_{name} WHERE {name}_id NOT IN ({used_ids})"""
    for name, used_ids in _USED_IDS.items()
)

_IS_VALID_LINK = """fact_job_id IN (SELECT fact_job_id FROM fact_job_posting)
    AND {0}_id IN (SELECT label_id FROM dim_label)"""

REPAIR_WAREHOUSE = """
    WITH repeats AS (
        SELECT job_id FROM dim_job
        WHERE role IS NULL QUALIFY job_id > min(job_id) OVER (PARTITION BY job_title))
    SELECT 'date_fields' AS repair, count(*) AS row_count FROM dim_time
    WHERE (day, month, quarter, year)
        != (day(full_date), month(full_date), quarter(full_date), year(full_date))
    UNION ALL SELECT 'repeated_null_role', count(*) FROM repeats
    UNION ALL SELECT 'job_id', count(*) FROM fact_job_posting SEMI JOIN repeats USING (job_id)
    """ + "".join(
    f"""
    UNION ALL SELECT 'orphan_{kind}_links', count(*) FROM bridge_job_{kind}
    WHERE NOT ({_IS_VALID_LINK.format(kind)})
    UNION ALL SELECT 'repeated_{kind}_links', count(*) - count(DISTINCT (fact_job_id, {kind}_id))
    FROM bridge_job_{kind} WHERE {_IS_VALID_LINK.format(kind)}
    UNION ALL SELECT '{kind}_count', count(*) FROM fact_job_posting f
    WHERE {kind}_count IS DISTINCT FROM (
        SELECT count(DISTINCT {kind}_id) FROM bridge_job_{kind}
        WHERE fact_job_id = f.fact_job_id AND {_IS_VALID_LINK.format(kind)})"""
    for kind in ("skill", "benefit")
)

INDEX_LINKS_BY_LABEL = """
    SELECT link_kind, label_id, label_name, count(*) AS links,
        count(DISTINCT f.fact_job_id) AS postings,
        min(b.fact_job_id) AS min_fact_job_id, max(b.fact_job_id) AS max_fact_job_id
    FROM (
        SELECT 'skill' AS link_kind, skill_id AS label_id, fact_job_id FROM bridge_job_skill
        UNION ALL SELECT 'benefit', benefit_id, fact_job_id FROM bridge_job_benefit) b
    LEFT JOIN fact_job_posting f USING (fact_job_id) LEFT JOIN dim_label USING (label_id)
    GROUP BY ALL"""

_POSTING_LABEL_KINDS = ("qualification", "work_type", "preference", "portal")


def _id_mapping_cte(dimension: str, *columns: str, exact: str = "") -> str:
    """Build the ``<dimension>_ids`` CTE, mapping ``old`` ids to ``new`` ids by normalized name."""
    normalized_columns = (
        rf"trim(regexp_replace(lower(nfc_normalize({column})), '[ \t\r\n\xA0]+', ' ', 'g'), ' ')"
        for column in columns
    )
    return f"""{dimension}_ids AS (
        SELECT {dimension}_id AS old,
            min({dimension}_id) OVER (PARTITION BY {exact} {", ".join(normalized_columns)}) AS new
        FROM dim_{dimension})"""


def _canonical_id(name: str, dimension: str) -> str:
    return f"coalesce((SELECT new FROM {dimension}_ids WHERE old = t.{name}_id), t.{name}_id)"


def _join_canonical_links(kind: str) -> str:
    return f"""LEFT JOIN (
        SELECT fact_job_id, list_sort(list(DISTINCT {_canonical_id(kind, "label")})) AS {kind}s
        FROM bridge_job_{kind} t GROUP BY 1) USING (fact_job_id)"""


_DIMENSION_BY_NAME = {
    name: name for name in ("location", "company", "job", "experience")
}
_DIMENSION_BY_NAME |= dict.fromkeys(_POSTING_LABEL_KINDS, "label")

CONSOLIDATE_MEMBERS = f"""
    WITH {_id_mapping_cte("location", "country", "city")}, {_id_mapping_cte("company", "company_name")},
        {_id_mapping_cte("job", "job_title", "role")}, {_id_mapping_cte("experience", "experience_text")},
        {_id_mapping_cte("label", "label_name", exact="kind,")}
    SELECT fact_job_id,
        {", ".join(f"{_canonical_id(*pair)} AS {pair[0]}_id" for pair in _DIMENSION_BY_NAME.items())},
        coalesce(skills, []) AS skill_ids, coalesce(benefits, []) AS benefit_ids
    FROM fact_job_posting t {_join_canonical_links("skill")} {_join_canonical_links("benefit")}"""

# Each dimension's natural key and the predicate that detects range constraint violations.
_EXPORT_RULES = {
    "time": (
        "full_date",
        """day NOT BETWEEN 1 AND 31 OR month NOT BETWEEN 1 AND 12
        OR quarter NOT BETWEEN 1 AND 4 OR year < 2000""",
    ),
    "location": ("country, city", "abs(latitude) > 90 OR abs(longitude) > 180"),
    "company": ("company_name", "false"),
    "job": ("job_title, role, if(role IS NULL, job_id, 0)", "false"),
    "experience": ("experience_text", "min_years < 0 OR max_years < min_years"),
    **dict.fromkeys(NAME_DIMENSIONS, ("label_name", "false")),
}


def _join_exported_ids(name: str) -> str:
    """Build a JOIN clause to a dimension's exported members that adds ``new_<name>``."""
    natural_key, is_out_of_range = _EXPORT_RULES[name]
    labels = f"(SELECT label_id AS {name}_id, label_name FROM dim_label WHERE kind = '{name}')"
    return f"""JOIN (
        SELECT {name}_id, CAST(row_number() OVER (ORDER BY {name}_id) AS INT) AS new_{name}
        FROM (
            FROM {labels if name in NAME_DIMENSIONS else f"dim_{name}"}
            QUALIFY {name}_id = min({name}_id) OVER (PARTITION BY {natural_key}))
        WHERE ({is_out_of_range}) IS NOT TRUE) USING ({name}_id)"""


def _join_exported_links(kind: str) -> str:
    return f"""LEFT JOIN (
        SELECT fact_job_id, list_sort(list(DISTINCT new_{kind})) AS {kind}s
        FROM bridge_job_{kind} {_join_exported_ids(kind)} GROUP BY 1) USING (fact_job_id)"""


EXPORT_FOR_DATABASE = f"""
    SELECT fact_job_id, source_job_id, min_salary, max_salary,
        {", ".join(f"new_{name} AS {name}_id" for name in ("time", *_DIMENSION_BY_NAME))},
        coalesce(skills, []) AS skill_ids, coalesce(benefits, []) AS benefit_ids
    FROM fact_job_posting {" ".join(map(_join_exported_ids, ("time", *_DIMENSION_BY_NAME)))}
    {_join_exported_links("skill")} {_join_exported_links("benefit")}
    WHERE (min_salary < 0 OR max_salary < min_salary OR skill_count < 0 OR benefit_count < 0
        OR job_count < 1) IS NOT TRUE"""

_FACT_COLUMNS = "source_job_id, posting_date, min_salary, max_salary, job_count"

_LINKED_NAMES = " UNION ".join(
    f"""
    SELECT '{kind}', label_name, {_FACT_COLUMNS}
    FROM kept JOIN bridge_job_{kind} USING (fact_job_id) JOIN dim_label ON label_id = {kind}_id
    UNION SELECT '{kind}', unnest({kind}_names), {_FACT_COLUMNS} FROM latest"""
    for kind in ("skill", "benefit")
)

NIGHTLY_REFRESH = f"""
    WITH {FEED},
    kept AS (
        SELECT f.*, full_date AS posting_date
        FROM fact_job_posting f JOIN dim_time USING (time_id)
        ANTI JOIN latest USING (source_job_id)),
    delivered AS (
        SELECT DISTINCT ON (company_name) company_name, industry AS new_industry, true AS is_new
        FROM latest ORDER BY posting_date DESC, source_job_id DESC),
    named AS (
        SELECT 'country' AS subject, country AS name, {_FACT_COLUMNS}
        FROM kept JOIN dim_location USING (location_id)
        UNION SELECT 'country', country, {_FACT_COLUMNS} FROM latest
        UNION SELECT 'industry', if(is_new, new_industry, industry), {_FACT_COLUMNS}
        FROM kept JOIN dim_company USING (company_id) LEFT JOIN delivered USING (company_name)
        UNION SELECT 'industry', new_industry, {_FACT_COLUMNS}
        FROM latest JOIN delivered USING (company_name)
        UNION {_LINKED_NAMES})
    SELECT subject, name, CAST(date_trunc('month', posting_date) AS DATE) AS period,
        count(*) AS postings, CAST(sum(coalesce(job_count, 1)) AS BIGINT) AS jobs,
        {MEAN_PAY} AS avg_salary
    FROM named ANTI JOIN delete_requests USING (source_job_id) GROUP BY 1, 2, 3"""
