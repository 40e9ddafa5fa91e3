"""Declarative warehouse schema: tables, column types, keys and constraints.

Parquet enforces none of this. The loaders produce conforming rows, and the jobs in
``hiremart.quality`` detect violations in stored data.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

MONEY = "decimal(12,2)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: columns, keys and constraints.

    ``ranges`` maps a column to an SQL predicate that must not be false. As with an SQL CHECK, a
    predicate that evaluates to null passes.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    ranges: Mapping[str, str] = field(default_factory=dict)

    @property
    def id(self) -> str:
        """The name of the first column: the surrogate key of a dimension or fact table."""
        return next(iter(self.columns))

    @property
    def attributes(self) -> tuple[str, ...]:
        """The columns that are not part of the primary or natural key."""
        keys = self.primary_key + self.natural_key
        return tuple(column for column in self.columns if column not in keys)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for ``DataFrameReader.schema``."""
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )


# Name-only dimensions.
POSTING_LABEL_KINDS = ("qualification", "work_type", "preference", "portal")
LINK_KINDS = ("skill", "benefit")
LABEL_KINDS = POSTING_LABEL_KINDS + LINK_KINDS

# Every posting references each of these dimensions through the foreign key ``<dimension>_id``.
POSTING_DIMENSIONS = (
    "time",
    "location",
    "company",
    "job",
    "experience",
    *POSTING_LABEL_KINDS,
)

DIM_TIME = Table(
    "dim_time",
    {
        "time_id": "bigint",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "quarter": "int",
        "year": "int",
    },
    primary_key=("time_id",),
    natural_key=("full_date",),
    required=("full_date", "day", "month", "quarter", "year"),
    ranges={
        "day": "day BETWEEN 1 AND 31",
        "month": "month BETWEEN 1 AND 12",
        "quarter": "quarter BETWEEN 1 AND 4",
        "year": "year >= 2000",
    },
)

DIM_LOCATION = Table(
    "dim_location",
    {
        "location_id": "bigint",
        "country": "string",
        "city": "string",
        "latitude": "double",
        "longitude": "double",
    },
    primary_key=("location_id",),
    natural_key=("country", "city"),
    required=("country", "city"),
    ranges={
        "latitude": "latitude BETWEEN -90 AND 90",
        "longitude": "longitude BETWEEN -180 AND 180",
    },
)

DIM_COMPANY = Table(
    "dim_company",
    {
        "company_id": "bigint",
        "company_name": "string",
        "company_size": "string",
        "industry": "string",
        "sector": "string",
        "website": "string",
        "ticker": "string",
    },
    primary_key=("company_id",),
    natural_key=("company_name",),
    required=("company_name",),
)

DIM_JOB = Table(
    "dim_job",
    {"job_id": "bigint", "job_title": "string", "role": "string"},
    primary_key=("job_id",),
    natural_key=("job_title", "role"),
    required=("job_title",),
)

DIM_EXPERIENCE = Table(
    "dim_experience",
    {
        "experience_id": "bigint",
        "experience_text": "string",
        "min_years": "int",
        "max_years": "int",
        "experience_band": "string",
    },
    primary_key=("experience_id",),
    natural_key=("experience_text",),
    required=("experience_text",),
    ranges={"min_years": "min_years >= 0", "max_years": "max_years >= min_years"},
)

DIM_LABEL = Table(
    "dim_label",
    {"label_id": "bigint", "kind": "string", "label_name": "string"},
    primary_key=("label_id",),
    natural_key=("kind", "label_name"),
    required=("kind", "label_name"),
)

NAME_DIMENSIONS = {
    kind: Table(
        f"dim_{kind}",
        {f"{kind}_id": "bigint", f"{kind}_name": "string"},
        primary_key=(f"{kind}_id",),
        natural_key=(f"{kind}_name",),
        required=(f"{kind}_name",),
    )
    for kind in LABEL_KINDS
}

KIND_BY_TABLE = {table: kind for kind, table in NAME_DIMENSIONS.items()}

ATTRIBUTE_DIMENSIONS = {
    "time": DIM_TIME,
    "location": DIM_LOCATION,
    "company": DIM_COMPANY,
    "job": DIM_JOB,
    "experience": DIM_EXPERIENCE,
}

DIMENSIONS = ATTRIBUTE_DIMENSIONS | NAME_DIMENSIONS

_DIMENSION_IDS = tuple(f"{dimension}_id" for dimension in POSTING_DIMENSIONS)

FACT = Table(
    "fact_job_posting",
    {
        "fact_job_id": "bigint",
        "source_job_id": "bigint",
        **dict.fromkeys(_DIMENSION_IDS, "bigint"),
        "min_salary": MONEY,
        "max_salary": MONEY,
        "skill_count": "int",
        "benefit_count": "int",
        "job_count": "int",
    },
    primary_key=("fact_job_id",),
    natural_key=("source_job_id",),
    required=("source_job_id", *_DIMENSION_IDS),
    ranges={
        "min_salary": "min_salary >= 0",
        "max_salary": "max_salary >= min_salary",
        "skill_count": "skill_count >= 0",
        "benefit_count": "benefit_count >= 0",
        "job_count": "job_count >= 1",
    },
)

BRIDGES = {
    kind: Table(
        f"bridge_job_{kind}",
        {"fact_job_id": "bigint", f"{kind}_id": "bigint"},
        primary_key=("fact_job_id", f"{kind}_id"),
    )
    for kind in LINK_KINDS
}

# A warehouse uses one of two layouts: the full fourteen-table star schema, or a compact
# nine-table layout in which dim_label replaces the six name-only dimensions.
MEMBER_TABLES = (*ATTRIBUTE_DIMENSIONS.values(), DIM_LABEL)
STAR_LAYOUT = (*DIMENSIONS.values(), FACT, *BRIDGES.values())
COMPACT_LAYOUT = (*MEMBER_TABLES, FACT, *BRIDGES.values())


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``child`` to the surrogate key of ``parent``."""

    name: str
    child: Table
    parent: Table

    @property
    def column(self) -> str:
        return self.parent.id


FOREIGN_KEYS = (
    *(ForeignKey(f"fk_{name}", FACT, DIMENSIONS[name]) for name in POSTING_DIMENSIONS),
    *(ForeignKey(f"fk_fact_job_{kind}", BRIDGES[kind], FACT) for kind in LINK_KINDS),
    *(ForeignKey(f"fk_{kind}", BRIDGES[kind], DIMENSIONS[kind]) for kind in LINK_KINDS),
)


def foreign_keys_referencing(table: Table) -> list[ForeignKey]:
    """Return the foreign keys that reference ``table``; dim_label covers all six label kinds."""
    parents = NAME_DIMENSIONS.values() if table is DIM_LABEL else [table]
    return [key for key in FOREIGN_KEYS if key.parent in parents]


# Surrogate keys reserved for postings before loading. The table exists only if any were reserved.
RESERVED_KEYS = Table(
    "reserved_keys",
    {"fact_job_id": "bigint", "source_job_id": "bigint"},
    primary_key=("fact_job_id",),
    natural_key=("source_job_id",),
)

# Raw postings from the job portals. A higher feed_id is a newer version of a posting, and rows
# with the same feed_id are exact duplicates.
POSTING_FEED = Table(
    "posting_feed",
    {
        "feed_id": "bigint",
        "batch_id": "bigint",
        "received_at": "timestamp",
        "source_job_id": "bigint",
        "posting_date": "string",
        "country": "string",
        "city": "string",
        "latitude": "double",
        "longitude": "double",
        "company_name": "string",
        "company_size": "string",
        "industry": "string",
        "sector": "string",
        "website": "string",
        "ticker": "string",
        "job_title": "string",
        "role": "string",
        "experience_text": "string",
        "qualification_name": "string",
        "work_type_name": "string",
        "preference_name": "string",
        "portal_name": "string",
        "min_salary": "string",
        "max_salary": "string",
        "job_count": "int",
        "skills": "string",
        "benefits": "array<string>",
    },
    required=(
        "source_job_id",
        "posting_date",
        "country",
        "city",
        "company_name",
        "job_title",
        "experience_text",
        *(f"{kind}_name" for kind in POSTING_LABEL_KINDS),
    ),
)

# Types that regular posting files use for columns the portals deliver as strings.
TYPED_FEED_COLUMNS = {
    "posting_date": "date",
    "min_salary": MONEY,
    "max_salary": MONEY,
    "skills": "array<string>",
}

# A posting counts as one opening unless it specifies a job_count.
DEFAULT_JOB_COUNT = 1

RECRUIT_REQUESTS = Table(
    "recruit_requests",
    {
        "request_id": "bigint",
        "budget": MONEY,
        "role": "string",
        "skills": "array<string>",
        "example_job_id": "bigint",
    },
    primary_key=("request_id",),
)

DELETE_REQUESTS = Table(
    "delete_requests",
    dict.fromkeys(
        ["request_id", "source_job_id", *(t.id for t in MEMBER_TABLES)], "bigint"
    ),
)
