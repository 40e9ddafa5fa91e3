"""Build the fact table and the two bridge tables from the current posting versions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.load.members import assign_initial_member_ids, member_key, extract_members
from hiremart.operators.joins import lookup, order_small_first
from hiremart.operators.numbering import number_rows
from hiremart.plans.feed import current_versions, with_link_counts
from hiremart.schema import DIMENSIONS, FACT, POSTING_DIMENSIONS
from hiremart.session import run_concurrently
from hiremart.sources.feed import FeedLike, open_feed

MEASURES = ("min_salary", "max_salary", "skill_count", "benefit_count", "job_count")


def _feed_key_columns(dimension: str) -> tuple[str, ...]:
    """Return the feed columns that form the natural key of ``dimension``."""
    return (
        ("posting_date",) if dimension == "time" else DIMENSIONS[dimension].natural_key
    )


def _with_dimension_id(
    df: DataFrame, dimension: str, members: DataFrame, source: DataFrame
) -> DataFrame:
    """Join the surrogate key from ``members`` onto ``df``, which is derived from ``source``."""
    table = DIMENSIONS[dimension]
    member_ids = members.select(member_key(table.natural_key), table.id)
    join_key = member_key(_feed_key_columns(dimension))
    keyed_df = df.select("*", join_key)
    source_keys = source.select(join_key)
    df = lookup(
        keyed_df,
        member_ids,
        "member",
        spread_by=["source_job_id"],
        sample_from=source_keys,
    )
    return df.drop("member")


def build_fact_rows(postings: DataFrame, members: Mapping[str, DataFrame]) -> DataFrame:
    """Add the surrogate keys of the nine dimensions to ``postings``.

    ``members`` maps each dimension to the members that the postings reference. In an incremental
    load that subset is small enough to broadcast, regardless of the stored dimension's size.
    """
    fact = postings
    for dimension in order_small_first(
        {name: members[name] for name in POSTING_DIMENSIONS}
    ):
        fact = _with_dimension_id(fact, dimension, members[dimension], postings)
    return fact


def build_bridge_rows(
    postings: DataFrame, dimension: str, members: DataFrame
) -> DataFrame:
    """Explode ``postings`` into one row per skill or benefit, with its name and id."""
    exploded = postings.withColumn(f"{dimension}_name", F.explode(f"{dimension}s"))
    return _with_dimension_id(exploded, dimension, members, exploded)


def _assign_initial_ids(postings: DataFrame, dimension: str) -> DataFrame:
    """Assign initial-load surrogate keys to the distinct natural keys in ``postings``."""
    table = DIMENSIONS[dimension]
    keys = (
        postings.select(*_feed_key_columns(dimension))
        .toDF(*table.natural_key)
        .distinct()
    )
    return assign_initial_member_ids(table, keys)


def derive_measures(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Derive each posting's five measures: typed salaries, skill and benefit counts, and openings.

    Missing skills, benefits and job_count columns give counts of 0, 0 and 1, respectively.
    """
    versions = with_link_counts(current_versions(open_feed(spark, feed)))
    return versions.select("source_job_id", *MEASURES)


def build_fact(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Build the initial-load fact table: each posting's id, nine dimension keys and measures."""
    versions = with_link_counts(current_versions(open_feed(spark, feed)))
    key_columns = [
        name
        for dimension in POSTING_DIMENSIONS
        for name in _feed_key_columns(dimension)
    ]
    postings = versions.select("source_job_id", *key_columns, *MEASURES)
    postings = number_rows(postings, ["source_job_id"], "fact_job_id")
    tasks = [
        partial(_assign_initial_ids, postings, dimension)
        for dimension in POSTING_DIMENSIONS
    ]
    fact = build_fact_rows(
        postings, dict(zip(POSTING_DIMENSIONS, run_concurrently(spark, tasks)))
    )
    return fact.select("source_job_id", "fact_job_id", *FACT.attributes)


def _build_bridge(spark: SparkSession, feed: FeedLike, dimension: str) -> DataFrame:
    versions = current_versions(open_feed(spark, feed)).select(
        "source_job_id", f"{dimension}s"
    )
    postings = number_rows(versions, ["source_job_id"], "fact_job_id")
    table = DIMENSIONS[dimension]
    bridge = build_bridge_rows(
        postings,
        dimension,
        assign_initial_member_ids(table, extract_members(postings, table)),
    )
    return bridge.select("source_job_id", f"{dimension}_name", "fact_job_id", table.id)


def build_skill_bridge(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Build the skill bridge table: one row per posting and distinct skill.

    Skills are split on every comma, even inside quotes.
    """
    return _build_bridge(spark, feed, "skill")


def build_benefit_bridge(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Build the benefit bridge table: one row per posting and distinct benefit.

    Each array element is one benefit, even if it contains commas.
    """
    return _build_bridge(spark, feed, "benefit")
