"""Posting filters. Each restricts the fact rows, so they can be combined in any order.

A row store would serve these from indexes. Here they are pushed down to the Parquet scan, where
they skip most of the data in a warehouse clustered by ``cluster_warehouse``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.operators.joins import (
    is_broadcastable,
    materialize_for_size_estimate,
    order_small_first,
    push_down_id_filter,
)
from hiremart.plans.links import join_by_posting, named_links
from hiremart.plans.star import (
    DIMENSION_BY_COLUMN,
    is_clustered,
    join_dimensions,
    select_dimension_attributes,
)
from hiremart.sources.warehouse import Warehouse

Amount = int | Decimal


def filter_by_dimensions(
    wh: Warehouse, conditions: Mapping[str, Any], df: DataFrame | None = None
) -> DataFrame:
    """Return the postings that meet all ``conditions``, with the filtered attributes added.

    Each condition maps an attribute of any of the nine dimensions to a value or a collection of
    allowed values. Null attributes and ids with no matching dimension member fail the condition.
    """
    df = wh.fact if df is None else df
    dimensions = select_dimension_attributes(wh, list(conditions))
    for attribute, value in conditions.items():
        is_collection = isinstance(value, Collection) and not isinstance(value, str)
        key = f"{DIMENSION_BY_COLUMN[attribute]}_id"
        dimensions[key] = dimensions[key].filter(
            F.col(attribute).isin([*value] if is_collection else [value])
        )
    dimensions = order_small_first(
        {key: materialize_for_size_estimate(table) for key, table in dimensions.items()}
    )
    if is_clustered(wh):
        for key, table in dimensions.items():
            df = push_down_id_filter(df, table, key)
    return join_dimensions(wh, df.drop(*conditions), dimensions)


def salary_within(low: Amount, high: Amount) -> Column:
    """Return a predicate for salary ranges that lie entirely within the inclusive bounds."""
    return (F.col("min_salary") >= low) & (F.col("max_salary") <= high)


def salary_overlaps(low: Amount, high: Amount) -> Column:
    """Return a predicate for salary ranges that overlap the inclusive bounds."""
    return (F.col("min_salary") <= high) & (F.col("max_salary") >= low)


def count_link_matches(wh: Warehouse, kind: str, names: Sequence[str]) -> DataFrame:
    """Return ``n_matched`` and ``has_all`` for each fact_job_id linked to any of ``names``.

    Other links are filtered out at the scan, before any shuffle.
    """
    unique_names = sorted(set(names))
    match_flags = [
        F.max((F.col(f"{kind}_name") == name).cast("int")) for name in unique_names
    ]
    return (
        named_links(wh, kind, unique_names)
        .groupBy("fact_job_id")
        .agg(reduce(add, match_flags, F.lit(0)).alias("n_matched"))
        .withColumn("has_all", F.col("n_matched") == len(unique_names))
    )


def join_matches(df: DataFrame, matches: DataFrame, how: str = "inner") -> DataFrame:
    """Join postings to ``count_link_matches`` output, broadcast if small to avoid a shuffle."""
    if is_broadcastable(matches := materialize_for_size_estimate(matches)):
        return df.join(F.broadcast(matches), "fact_job_id", how)
    return join_by_posting(df, matches, how)


def filter_by_links(
    wh: Warehouse, df: DataFrame, kind: str, names: Sequence[str], match: str = "any"
) -> DataFrame:
    """Filter ``df`` to postings that list "any" or "all" of the given skills or benefits."""
    if match not in ("any", "all"):
        raise ValueError(f"match must be 'any' or 'all', not {match!r}")
    matches = count_link_matches(wh, kind, names)
    return join_matches(
        df, matches.filter("has_all") if match == "all" else matches, "semi"
    )
