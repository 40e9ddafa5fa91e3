"""Data quality checks on a feed before it is loaded. Each check counts duplicate rows once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.rules import matching_rule_names
from hiremart.functions.text import cleaned, is_blank
from hiremart.operators.frames import union_all
from hiremart.plans.feed import (
    RAW_COLUMN_NAMES,
    TYPE_ERROR_CONDITIONS,
    clean,
    validate_and_deduplicate,
    split_valid_and_rejected,
    cast_rows,
)
from hiremart.schema import DIM_COMPANY, DIM_LOCATION, FACT, POSTING_FEED, Table
from hiremart.sources.feed import FeedLike, open_feed
from hiremart.sources.scratch import materialize
from hiremart.sources.snapshots import Draft


def quarantine_feed_rows(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Split a feed into valid and rejected rows, and return each rejected row's violated ``rules``.

    Publishes valid_rows, cleaned and cast, and rejected_rows, with their raw values. Superseded
    versions are validated like any other row.
    """
    feed_df = open_feed(spark, feed)
    draft = Draft.continuing(spark, output_dir)
    valid_df, rejected_df = split_valid_and_rejected(
        materialize(validate_and_deduplicate(feed_df, "feed_id"))
    )
    draft.write_all({"valid_rows": valid_df, "rejected_rows": rejected_df})
    return (
        draft.commit().read("rejected_rows").select("feed_id", "source_job_id", "rules")
    )


def check_feed_types(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Report every date, salary and number of years that fails to cast, with its ``raw_value``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {RAW_COLUMN_NAMES[name]}" for name in TYPE_ERROR_CONDITIONS
    )
    return (
        cast_rows(open_feed(spark, feed))
        .selectExpr(
            "*", f"explode({matching_rule_names(TYPE_ERROR_CONDITIONS)}) AS column_name"
        )
        .selectExpr(
            "feed_id",
            "column_name",
            f"CASE column_name {when_clauses} END AS raw_value",
        )
        .distinct()
    )


def check_feed_required(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Return the row, null and blank counts for each portal and required column."""
    required_cols = POSTING_FEED.required
    null_rules = {name: f"{name} IS NULL" for name in required_cols}
    blank_rules = {
        name: is_blank(name)
        for name in required_cols
        if POSTING_FEED.columns[name] == "string"
    }
    flagged_df = open_feed(spark, feed).selectExpr(
        "feed_id",
        f"{cleaned('portal_name')} AS portal_name",
        f"{matching_rule_names(null_rules)} AS nulls",
        f"{matching_rule_names(blank_rules)} AS blanks",
    )
    count_structs = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS n_rows, "
        f"count_if(array_contains(nulls, '{name}')) AS n_null, "
        f"count_if(array_contains(blanks, '{name}')) AS n_blank)"
        for name in required_cols
    )
    portal_counts = (
        flagged_df.distinct()
        .groupBy("portal_name")
        .agg(F.expr(f"array({count_structs}) AS counts"))
    )
    return portal_counts.select("portal_name", F.inline("counts"))


def _conflicting_keys(
    df: DataFrame, table: Table, compare_cols: Sequence[str]
) -> DataFrame:
    """Find the natural keys of ``table`` that have multiple distinct values of ``compare_cols``."""
    key = table.natural_key
    variant_count_expr = (
        f"count({', '.join(key)}) AS n_variants"  # 0 if the key contains a null
    )
    return (
        df.groupBy(*key, *compare_cols)
        .count()
        .groupBy(*key)
        .agg(F.sum("count").alias("n_rows"), F.expr(variant_count_expr))
        .filter("n_variants > 1")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"CAST({key[0]} AS string) AS key_1",
            f"CAST({key[1] if len(key) > 1 else 'NULL'} AS string) AS key_2",
            "n_rows",
            "n_variants",
        )
    )


def check_feed_unique_keys(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Report the postings, companies and locations that have conflicting records in a feed.

    Inserted as is, these would violate the warehouse's unique keys; a load keeps the latest record.
    """
    compare_cols_by_table = {
        FACT: ("feed_id",),
        **{t: t.attributes for t in (DIM_COMPANY, DIM_LOCATION)},
    }
    columns = [
        name
        for table, cols in compare_cols_by_table.items()
        for name in table.natural_key + cols
    ]
    distinct_df = clean(cast_rows(open_feed(spark, feed))).select(*columns).distinct()
    return union_all(
        _conflicting_keys(distinct_df, *item) for item in compare_cols_by_table.items()
    )
