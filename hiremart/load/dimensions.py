"""Jobs that build one dimension from a feed, or merge a feed into one existing dimension.

Only current versions create members; rejected and superseded rows are ignored. Cleaned text is
compared exactly: names that differ in case or Unicode form are different members.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.load.keys import highest_ids
from hiremart.load.members import (
    EXPERIENCE_BANDS,
    assign_initial_member_ids,
    select_new_members,
    overwrite_member_attributes,
    resolve_member_ids,
    used_experience,
    extract_members,
)
from hiremart.operators.frames import union_all
from hiremart.plans.feed import current_versions
from hiremart.schema import (
    DIM_COMPANY,
    DIM_EXPERIENCE,
    DIM_JOB,
    DIM_LABEL,
    DIM_LOCATION,
    DIM_TIME,
    NAME_DIMENSIONS,
    Table,
)
from hiremart.sources.feed import FeedLike, resolve_feed, open_feed
from hiremart.sources.warehouse import (
    HIGHEST_IDS,
    Warehouse,
    WarehouseLike,
    open_warehouse,
)


def _build_dimension(spark: SparkSession, feed: FeedLike, table: Table) -> DataFrame:
    feed_members = extract_members(current_versions(open_feed(spark, feed)), table)
    return assign_initial_member_ids(table, feed_members).select(*table.columns)


def build_dim_time(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Build the time dimension: one row per posting date, with its day, month, quarter and year."""
    return _build_dimension(spark, feed, DIM_TIME).select(
        "full_date", "time_id", *DIM_TIME.attributes
    )


def build_dim_location(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Build the location dimension: one row per country and city.

    Coordinates come from the location's latest posting.
    """
    members = _build_dimension(spark, feed, DIM_LOCATION)
    return members.select("country", "city", "location_id", "latitude", "longitude")


def build_dim_company(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Build the company dimension: one row per name, with attributes from its latest posting."""
    return _build_dimension(spark, feed, DIM_COMPANY)


def build_dim_job(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Build the job dimension: one row per job title and role, including titles with no role."""
    return _build_dimension(spark, feed, DIM_JOB)


def build_dim_experience(
    spark: SparkSession, feed: FeedLike, bands: Mapping[str, int] = EXPERIENCE_BANDS
) -> DataFrame:
    """Build the experience dimension: one row per experience text, such as "2 to 5 Years".

    The first number is parsed as min_years and the second as max_years. ``bands`` maps each
    experience band to its inclusive lower bound on min_years.
    """
    feed_members = used_experience(current_versions(open_feed(spark, feed)), bands)
    members = assign_initial_member_ids(DIM_EXPERIENCE, feed_members)
    return members.select(
        "experience_text", "experience_id", *DIM_EXPERIENCE.attributes
    )


def build_dim_qualification(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Build the qualification dimension: one row per required qualification."""
    return _build_dimension(spark, feed, NAME_DIMENSIONS["qualification"])


def build_dim_work_type(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Build the work type dimension: one row per work type."""
    return _build_dimension(spark, feed, NAME_DIMENSIONS["work_type"])


def build_dim_preference(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Build the preference dimension: one row per stated gender preference."""
    return _build_dimension(spark, feed, NAME_DIMENSIONS["preference"])


def build_dim_portal(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Build the portal dimension: one row per job portal."""
    return _build_dimension(spark, feed, NAME_DIMENSIONS["portal"])


def build_dim_skill(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Build the skill dimension: one row per distinct entry in the comma-separated skills."""
    return _build_dimension(spark, feed, NAME_DIMENSIONS["skill"])


def build_dim_benefit(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Build the benefit dimension: one row per distinct element of the postings' benefit arrays."""
    return _build_dimension(spark, feed, NAME_DIMENSIONS["benefit"])


def _opened(spark: SparkSession, warehouse: WarehouseLike, table: Table) -> Warehouse:
    """Open the warehouse with the highest id of ``table`` in any dimension, fact or bridge row."""
    wh = open_warehouse(spark, warehouse)
    return replace(wh, highest_ids=highest_ids(wh, [table]))


def _resolve_feed_members(
    wh: Warehouse, feed: FeedLike | None, table: Table
) -> DataFrame:
    """Return the members referenced by a feed, with their existing or newly assigned ids."""
    feed_members = extract_members(current_versions(resolve_feed(wh, feed)), table)
    return resolve_member_ids(
        table, feed_members, wh.table(table), wh.highest_ids[table.name]
    )


def _publish_dimension(
    wh: Warehouse, table: Table, members: DataFrame, output_dir: str | None
) -> None:
    """Publish a new warehouse snapshot with one dimension replaced by ``members``."""
    snapshot = wh.next_snapshot(output_dir)
    snapshot.write_all(wh.in_own_layout(table, members.select(*table.columns)))
    max_id = members.agg(F.max(table.id)).first()[0] or 0
    snapshot.notes[HIGHEST_IDS][table.name] = max(max_id, wh.highest_ids[table.name])
    snapshot.commit()


def _extend_dimension(
    wh: Warehouse, feed: FeedLike | None, table: Table, output_dir: str | None
) -> DataFrame:
    """Append a feed's new members and publish; return each natural key's ids and posting count."""
    resolved = _resolve_feed_members(wh, feed, table)
    existing = wh.table(table).withColumn("stored_id", F.col(table.id))
    _publish_dimension(
        wh,
        table,
        union_all([existing, select_new_members(table, resolved)]),
        output_dir,
    )
    return (
        union_all([existing, resolved])
        .groupBy(*table.natural_key)
        .agg(
            F.min("stored_id").alias("stored_id"),
            F.min(table.id).alias(table.id),
            F.expr("coalesce(sum(postings), 0) AS postings"),
        )
    )


def upsert_dim_company(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    feed: FeedLike | None = None,
) -> DataFrame:
    """Upsert a feed's companies into the company dimension, without history (SCD Type 1).

    Returns every company with its ``action``: inserted, updated or unchanged. Existing ids are
    preserved.
    """
    wh = _opened(spark, warehouse, DIM_COMPANY)
    resolved = _resolve_feed_members(wh, feed, DIM_COMPANY)
    existing = overwrite_member_attributes(DIM_COMPANY, resolved, wh.table(DIM_COMPANY))
    companies = union_all([existing, select_new_members(DIM_COMPANY, resolved)])
    _publish_dimension(wh, DIM_COMPANY, companies, output_dir)
    action = "IF(is_changed IS NULL, 'inserted', IF(is_changed, 'updated', 'unchanged')) AS action"
    return companies.selectExpr(
        "company_name", "company_id", *DIM_COMPANY.attributes, action
    )


def extend_dim_job(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    feed: FeedLike | None = None,
) -> DataFrame:
    """Add a feed's new titles and roles to the job dimension.

    Returns every pair with the job_id that postings resolve to, its ``stored_job_id`` if it had
    one, and the number of feed ``postings`` that reference it. Role matching is null-safe.
    """
    members = _extend_dimension(
        _opened(spark, warehouse, DIM_JOB), feed, DIM_JOB, output_dir
    )
    return members.withColumnRenamed("stored_id", "stored_job_id")


def extend_name_dimensions(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    feed: FeedLike | None = None,
) -> DataFrame:
    """Add a feed's new qualifications, work types, preferences, portals, skills and benefits.

    Returns every label with its id, an ``is_new`` flag, and the number of feed ``postings`` that
    reference it.
    """
    labels = _extend_dimension(
        _opened(spark, warehouse, DIM_LABEL), feed, DIM_LABEL, output_dir
    )
    return labels.selectExpr(
        "kind", "label_name", "label_id", "stored_id IS NULL AS is_new", "postings"
    )
