"""Extract dimension members from current posting versions and match them to stored members."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.functions.periods import CALENDAR_FIELDS
from hiremart.operators.joins import is_broadcastable
from hiremart.operators.numbering import number_few_rows, number_rows
from hiremart.schema import (
    DIM_EXPERIENCE,
    DIM_LABEL,
    DIM_TIME,
    KIND_BY_TABLE,
    LABEL_KINDS,
    LINK_KINDS,
    Table,
)
from hiremart.sources.scratch import materialize

# Inclusive lower bound on min_years for each experience band.
EXPERIENCE_BANDS = {"Entry": 0, "Mid": 2, "Senior": 5, "Lead": 10}


def _count_postings(versions: DataFrame, *keys: str | Column) -> DataFrame:
    return versions.groupBy(*keys).agg(F.count("*").alias("postings"))


def used_dates(versions: DataFrame) -> DataFrame:
    """Return the distinct posting dates with their calendar fields."""
    dates = _count_postings(versions, F.col("posting_date").alias("full_date"))
    return dates.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in CALENDAR_FIELDS.items())
    )


def used_experience(
    versions: DataFrame, bands: Mapping[str, int] = EXPERIENCE_BANDS
) -> DataFrame:
    """Return each distinct experience text with its year range and a band based on min_years."""
    band = F.lit(None).cast("string")
    for name in sorted(bands, key=bands.get):
        band = F.when(F.col("min_years") >= bands[name], name).otherwise(band)
    experience_counts = _count_postings(
        versions, "experience_text", "min_years", "max_years"
    )
    return experience_counts.withColumn("experience_band", band)


def used_labels(versions: DataFrame, kinds: Sequence[str] = LABEL_KINDS) -> DataFrame:
    """Return the distinct (kind, label_name) pairs for all ``kinds`` in a single pass."""
    stack_args = ", ".join(
        f"'{kind}', {f'{kind}s' if kind in LINK_KINDS else f'array({kind}_name)'}"
        for kind in kinds
    )
    unpivoted = versions.selectExpr(
        f"stack({len(kinds)}, {stack_args}) AS (kind, names)"
    )
    return _count_postings(
        unpivoted.selectExpr("kind", "explode(names) AS label_name"),
        "kind",
        "label_name",
    )


def extract_members(versions: DataFrame, table: Table) -> DataFrame:
    """Return the members of ``table`` used by ``versions``, with a ``postings`` count but no id.

    When versions disagree on a member's attributes, all attributes (including nulls) come from
    the version with the latest posting_date, with ties broken by the highest source_job_id.
    """
    extractors = {
        DIM_TIME: used_dates,
        DIM_EXPERIENCE: used_experience,
        DIM_LABEL: used_labels,
    }
    if table in extractors:
        return extractors[table](versions)
    if table in KIND_BY_TABLE:
        labels = used_labels(versions, [KIND_BY_TABLE[table]])
        return labels.select("label_name", "postings").toDF(
            *table.natural_key, "postings"
        )
    if not table.attributes:
        return _count_postings(versions, *table.natural_key)
    latest = F.max_by(
        F.struct(*table.attributes), F.struct("posting_date", "source_job_id")
    )
    return (
        versions.groupBy(*table.natural_key)
        .agg(F.count("*").alias("postings"), latest.alias("latest"))
        .select(*table.natural_key, "postings", "latest.*")
    )


def member_key(columns: Sequence[str]) -> Column:
    """Combine natural key columns into a single join key, ``member``.

    Composite keys become a struct, so nullable fields such as role compare null-safely.
    """
    fields = ", ".join(
        f"{column} AS part_{index}" for index, column in enumerate(columns)
    )
    return F.expr(
        f"{columns[0]} AS member"
        if len(columns) == 1
        else f"struct({fields}) AS member"
    )


def assign_initial_member_ids(table: Table, members: DataFrame) -> DataFrame:
    """Assign surrogate keys to ``members`` for the initial load of ``table``.

    Ids follow natural key order, so they don't depend on how the input is partitioned.
    """
    number_fn = number_few_rows if is_broadcastable(members) else number_rows
    return number_fn(members, table.natural_key, table.id)


def resolve_member_ids(
    table: Table, members: DataFrame, stored: DataFrame, max_id: int
) -> DataFrame:
    """Return ``members``, materialized once, with their surrogate keys and an ``is_new`` flag.

    Stored members keep their id (the lowest, if duplicated). New members get ids above
    ``max_id`` in natural key order.
    """
    join_key = member_key(table.natural_key)
    stored_ids = stored.groupBy(join_key).agg(F.min(table.id).alias("stored_id"))
    joined = (
        members.select("*", join_key).join(stored_ids, "member", "left").drop("member")
    )
    sort_columns = ["stored_id", *table.natural_key]
    if is_broadcastable(members):
        numbered = materialize(number_few_rows(joined, sort_columns, "new_id", max_id))
    else:
        numbered = number_rows(joined, sort_columns, "new_id", max_id)
    return numbered.selectExpr(
        f"coalesce(stored_id, new_id) AS {table.id}",
        *members.columns,
        "stored_id IS NULL AS is_new",
    )


def select_new_members(table: Table, resolved: DataFrame) -> DataFrame:
    """Return the ``resolved`` members to insert into ``table``."""
    return resolved.filter("is_new").select(*table.columns)


def overwrite_member_attributes(
    table: Table, resolved: DataFrame, stored: DataFrame
) -> DataFrame:
    """Overwrite ``stored`` attributes from ``resolved`` (SCD type 1) and add ``is_changed``."""
    attributes = F.struct(*table.attributes)
    return (
        stored.select(table.id, *table.natural_key, attributes.alias("before"))
        .join(
            resolved.select(table.id, attributes.alias("delivered")), table.id, "left"
        )
        .withColumn("after", F.coalesce("delivered", "before"))
        .selectExpr(
            table.id, *table.natural_key, "after.*", "before != after AS is_changed"
        )
    )
