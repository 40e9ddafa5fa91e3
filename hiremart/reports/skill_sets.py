"""Skill co-occurrence reports based on frequent itemset mining.

Only the skill bridge table and the labels are read. A posting's **basket** is its set of skill
names; labels with the same name are treated as one skill.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import islice
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators.frames import empty_frame, union_all
from hiremart.operators.itemsets import ITEMSET_COLUMNS, frequent_itemsets, to_baskets
from hiremart.operators.joins import lookup, materialize_for_size_estimate
from hiremart.operators.ranking import rank_by
from hiremart.plans.links import named_links
from hiremart.session import run_concurrently
from hiremart.sources.scratch import materialize
from hiremart.sources.warehouse import Warehouse, WarehouseLike, open_warehouse

# The top-k search starts with the INITIAL_SKILLS_PER_RANK * k most frequent skills, and divides
# the support threshold by SUPPORT_THRESHOLD_STEP while it finds fewer than k itemsets.
INITIAL_SKILLS_PER_RANK = 6
SUPPORT_THRESHOLD_STEP = 8


def _linked_skills(wh: Warehouse) -> DataFrame:
    """Return each linked label with the canonical ``item`` id and total ``links`` for its name."""
    counts = wh.bridge("skill").groupBy("skill_id").count()
    labels = counts.join(wh.members("skill"), "skill_id").selectExpr(
        "skill_id",
        "skill_name",
        "min(skill_id) OVER (PARTITION BY skill_name) AS item",
        "sum(count) OVER (PARTITION BY skill_name) AS links",
    )
    return materialize(labels)


def _build_baskets(wh: Warehouse, skills: DataFrame, min_count: int) -> DataFrame:
    """Build baskets, pruning skills too rare to be in an itemset with ``min_count`` postings."""
    frequent_skills = materialize_for_size_estimate(
        skills.filter(F.col("links") >= min_count).select("skill_id", "item")
    )
    links = lookup(
        wh.bridge("skill"), frequent_skills, "skill_id", spread_by=["fact_job_id"]
    )
    return to_baskets(links, "fact_job_id", "item")


def _prepare_frequent_baskets(
    wh: Warehouse, min_support: float, min_postings: int
) -> tuple[DataFrame, DataFrame, int, int]:
    """Return the linked skills, pruned baskets, unpruned basket count and minimum support count."""
    postings = named_links(wh, "skill").select("fact_job_id").distinct()
    skills, n_baskets = run_concurrently(
        wh.spark, [lambda: _linked_skills(wh), postings.count]
    )
    min_count = max(min_postings, math.ceil(Fraction(str(min_support)) * n_baskets))
    return (
        skills,
        materialize(_build_baskets(wh, skills, min_count)),
        n_baskets,
        min_count,
    )


def _item_names(skills: DataFrame) -> DataFrame:
    return skills.filter("skill_id = item").select("item", "skill_name")


def _resolve_skill_names(itemsets: DataFrame, skills: DataFrame) -> DataFrame:
    """Return each itemset with its sorted skill names (``skills``) and count (``postings``)."""
    exploded = itemsets.selectExpr(
        "items", "count AS postings", "explode(items) AS item"
    )
    return (
        lookup(exploded, _item_names(skills), "item", spread_by=["items"])
        .groupBy("items", "postings")
        .agg(F.sort_array(F.collect_list("skill_name")).alias("skills"))
    )


def skill_combinations(
    spark: SparkSession, warehouse: WarehouseLike, size: int = 2, k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent combinations of ``size`` skills (pairs by default).

    Skills are returned in columns skill_a, skill_b, ... sorted by name. An itemset cannot be more
    frequent than its rarest skill, so the search starts with the most frequent skills and lowers
    the support threshold only until it finds k itemsets. The result is exact, without counting
    every pair in every posting.
    """
    if not 2 <= size <= len(ascii_lowercase):
        raise ValueError(f"size must be from 2 to {len(ascii_lowercase)}, not {size}")
    wh = open_warehouse(spark, warehouse)
    skills = _linked_skills(wh)
    top_skills = skills.orderBy(F.desc("links")).limit(INITIAL_SKILLS_PER_RANK * k)
    min_count = top_skills.agg(F.min("links")).first()[0] or 1
    while True:
        baskets = _build_baskets(wh, skills, min_count)
        itemsets_by_size = frequent_itemsets(
            baskets if size == 2 else materialize(baskets), min_count
        )
        itemsets = next(
            islice(itemsets_by_size, size - 2, None),
            empty_frame(spark, ITEMSET_COLUMNS),
        )
        if min_count == 1 or len(itemsets.take(k)) == k:
            break
        min_count = max(min_count // SUPPORT_THRESHOLD_STEP, 1)
    names = [f"skill_{letter}" for letter in ascii_lowercase[:size]]
    columns = [f"skills[{index}] AS {name}" for index, name in enumerate(names)]
    return rank_by(
        _resolve_skill_names(itemsets, skills).selectExpr(*columns, "postings"),
        "postings",
        names,
        k,
    )


def frequent_skill_sets(
    spark: SparkSession,
    warehouse: WarehouseLike,
    min_support: float = 0.002,
    min_postings: int = 10,
) -> DataFrame:
    """Return all frequent itemsets of two or more skills.

    An itemset must occur in at least ``min_postings`` postings and meet ``min_support``. Its
    ``support`` is its posting count divided by the number of postings with a labelled skill.
    """
    wh = open_warehouse(spark, warehouse)
    skills, baskets, n_baskets, min_count = _prepare_frequent_baskets(
        wh, min_support, min_postings
    )
    itemsets = _resolve_skill_names(
        union_all(frequent_itemsets(baskets, min_count)), skills
    )
    support = f"try_divide(postings, {n_baskets}) AS support"
    return itemsets.selectExpr(
        "skills", "size(skills) AS n_skills", "postings", support
    )


def related_skills(
    spark: SparkSession,
    warehouse: WarehouseLike,
    k: int = 5,
    min_support: float = 0.002,
    min_postings: int = 10,
) -> DataFrame:
    """Return the top ``k`` co-occurring skills for each skill, ranked by lift.

    ``confidence`` is the share of the skill's postings that also list the ``related_skill``.
    ``lift`` is confidence divided by the related skill's share of all postings with skills, which
    keeps very common skills from dominating every ranking. Only pairs that meet the support
    thresholds described in ``frequent_skill_sets`` are included.
    """
    wh = open_warehouse(spark, warehouse)
    skills, baskets, n_baskets, min_count = _prepare_frequent_baskets(
        wh, min_support, min_postings
    )
    pairs = next(frequent_itemsets(baskets, min_count))
    items = baskets.selectExpr("explode(items) AS item", "weight")
    item_counts = items.groupBy("item").agg(F.sum("weight").alias("count"))
    skill_counts = materialize(item_counts.join(_item_names(skills), "item"))

    directed_pairs_expr = (
        "stack(2, items[0], items[1], items[1], items[0]) AS (own_item, related_item)"
    )
    rules = pairs.selectExpr(directed_pairs_expr, "count AS postings")
    for side, other_side in (("own", "related"), ("related", "own")):
        side_counts = skill_counts.selectExpr(
            f"item AS {side}_item", f"struct(skill_name, count) AS {side}"
        )
        rules = lookup(
            rules, side_counts, f"{side}_item", spread_by=[f"{other_side}_item"]
        )
    rules = rules.selectExpr(
        "own.skill_name",
        "related.skill_name AS related_skill",
        "postings",
        "postings / own.count AS confidence",
        f"(postings / related.count) * ({n_baskets} / own.count) AS lift",
    )
    return rank_by(rules, "lift", ["related_skill"], k, within=["skill_name"])
