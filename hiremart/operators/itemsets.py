"""Level-wise frequent itemset mining, based on Apriori (Agrawal and Srikant, VLDB 1994).

MLlib's FPGrowth keeps a tree of all distinct baskets that end in an item in one task's memory.
Here baskets are streamed and only counts are shuffled, so memory doesn't grow with basket count.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.operators.frames import empty_frame
from hiremart.operators.joins import lookup, sample_for_skew
from hiremart.sources.scratch import materialize

ITEMSET_COLUMNS = {"items": "array<bigint>", "count": "bigint"}


def to_baskets(rows: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Group rows into distinct baskets of sorted ``items``, with their frequency as ``weight``."""
    baskets = rows.groupBy(basket_col).agg(
        F.sort_array(F.collect_set(item_col)).alias("items")
    )
    return baskets.groupBy("items").agg(F.count("*").alias("weight"))


def _item_columns(size: int) -> list[str]:
    return [f"item_{i}" for i in range(1, size + 1)]


def _extend_itemsets(itemsets: DataFrame, item_col: str, n_remaining: int) -> DataFrame:
    """Extend each itemset by every later basket item with at least ``n_remaining`` after it."""
    next_position = F.expr(
        f"explode(sequence(position + 1, size(items) - 1 - {n_remaining}))"
    )
    next_item = F.expr("items[position]")
    new_cols = {item_col: next_item, "hash": F.xxhash64("hash", next_item)}
    return itemsets.withColumn("position", next_position).withColumns(new_cols)


def _generate_candidates(
    baskets: DataFrame, size: int, frequent: DataFrame
) -> DataFrame:
    """Generate each basket's ``size``-itemsets whose proper prefixes of 2+ items are ``frequent``.

    Prefixes are looked up by ``hash``, so one table serves every depth. A collision only adds an
    extra candidate to count. A sample of the baskets is extended the same way to detect hot keys.
    """
    prune = partial(lookup, table=frequent.select("hash"), on="hash", how="left_semi")
    rows = baskets.filter(f"size(items) >= {size}").selectExpr(
        "*", "-1 AS position", "0L AS hash"
    )
    sample = sample_for_skew(rows)
    for depth, item_col in enumerate(_item_columns(size), start=1):
        rows = _extend_itemsets(rows, item_col, size - depth)
        if 2 < depth < size:
            sample = prune(sample, spread_by=["items"], sample=sample)
        if depth < size:
            sample = _extend_itemsets(sample, item_col, size - depth)
        if 1 < depth < size:
            rows = prune(rows, spread_by=["items"], sample=sample)
    return rows


def frequent_itemsets(baskets: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield the itemsets of size 2, then 3, ... that occur in at least ``min_count`` baskets.

    Each result has the ``ITEMSET_COLUMNS`` schema. An itemset is counted only if its prefixes are
    already known to be frequent, so long baskets don't expand into all of their subsets.
    ``baskets`` is scanned once per size.
    """
    frequent = empty_frame(baskets.sparkSession, ITEMSET_COLUMNS | {"hash": "bigint"})
    for size in itertools.count(2):
        item_cols = _item_columns(size)
        support = (
            _generate_candidates(baskets, size, frequent)
            .groupBy(*item_cols, "hash")
            .agg(F.sum("weight").alias("count"))
            .select(F.array(*item_cols).alias("items"), "count", "hash")
        )
        frequent = materialize(
            frequent.unionByName(support.filter(F.col("count") >= min_count))
        )
        itemsets = frequent.filter(F.size("items") == size).drop("hash")
        yield itemsets
        # A frequent itemset of the next size requires size + 1 frequent subsets of this size.
        if len(itemsets.take(size + 1)) <= size:
            return
