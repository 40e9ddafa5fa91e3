"""Group reposts: postings that are near-duplicates, directly or transitively.

Two postings are **similar** if they have the same non-null role, the lower pay is positive and at
least 9/10 of the higher, and their skill sets have a Jaccard similarity of at least 4/5.

The groups are exact, but similar pairs are never fully enumerated: a vacancy reposted a million
times would produce half a trillion. Each step emits only enough edges to preserve the connected
components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.matching.profiles import CORE, posting_profiles, with_cores
from hiremart.operators.components import connected_components
from hiremart.operators.frames import empty_frame, union_all
from hiremart.operators.joins import (
    lookup,
    split_by_key_bitmap,
    materialize_for_size_estimate,
)
from hiremart.operators.partitions import scaled_shuffle_partitions
from hiremart.session import run_concurrently
from hiremart.sources.scratch import materialize
from hiremart.sources.warehouse import Warehouse, WarehouseLike, open_warehouse

# Pay is compared in integer half-cents, so the 9/10 threshold is exact. A pay band spans a factor
# of 1.1, slightly under 10/9, so any two amounts in the same band meet the threshold.
_AMOUNT = "CAST(rint(pay * 200) AS bigint)"
_BAND = "floor(log(1.1D, {}))"

# Similar postings that share s skills differ in at most s / 4. Below 12 shared skills that is at
# most two, which cores cover; postings with more are matched by ``_edges_among_long_lists``.
_MANY_SKILLS = 12

_PAYS_CLOSE = "10 * x.high >= 9 * y.low AND 10 * y.high >= 9 * x.low"
_SKILLS_CLOSE = "9 * size(array_intersect(x.skills, y.skills)) >= 4 * (size(x.skills) + size(y.skills))"

_VARIANT = ["role", "skills", "band"]


def _edges(pairs: DataFrame, condition: str) -> DataFrame:
    return pairs.filter(f"x.id != y.id AND {condition}").selectExpr(
        "x.id AS a", "y.id AS b"
    )


def _edges_among_short_lists(variants: DataFrame) -> DataFrame:
    """Return edges connecting similar variants that share fewer than ``_MANY_SKILLS`` skills.

    Such a pair has a common core (skill subset), with extra skills totaling at most a quarter of
    its size. Variants with at most half that many extras are mutually similar, and every similar
    pair includes one. They are merged into one hub per core and pay band, and variants are joined
    only to hubs.
    """
    short_variants = variants.filter(f"size(skills) <= {_MANY_SKILLS + 1}")

    def build_cores(df: DataFrame, max_extras: str) -> DataFrame:
        cores = with_cores(df, max_extras).withColumn("extras", F.size("extras"))
        return cores.selectExpr("*", "size(skills) - extras AS shared")

    merged_hubs = (
        build_cores(short_variants.filter("size(skills) > 8"), "1")
        .filter("extras = 1")
        .groupBy(*CORE, "extras", "band")
        .agg(
            F.min("id").alias("id"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    # Each core and band has at most one variant without extras, so those need no merging.
    hubs = (
        build_cores(short_variants, "0")
        .select(*merged_hubs.columns)
        .unionByName(merged_hubs)
    )
    cores = build_cores(short_variants, "size(skills) DIV 5")
    variant_struct = "struct(id, low, high, extras)"
    # This join is last in its stage, so Spark can split the skewed partitions of a frequent core.
    pairs = cores.selectExpr(*CORE, "shared", f"{variant_struct} AS x").join(
        hubs.selectExpr(*CORE, f"{variant_struct} AS y").hint("merge"), CORE
    )
    return _edges(pairs, f"4 * (x.extras + y.extras) <= shared AND {_PAYS_CLOSE}")


def _long_list_blocking_keys(variants: DataFrame) -> DataFrame:
    """Assign blocking keys to each variant ``x`` with many skills so every similar pair shares one.

    With skills sorted by ascending frequency, at most a fifth of a list precedes the two rarest
    skills it shares with a similar list. A blocking key is therefore a role, a pay band and two
    skills from that prefix, so frequent skills alone never form a block (Wang, Li and Feng, "Can We
    Beat the Prefix Filtering?", 2012). A variant is also replicated to the bands of potential
    matches with higher pay.

    ``shape`` holds the variant's skill count and its maximum possible overlap, assuming the block's
    two skills are the first shared ones.
    """
    variants = variants.filter(f"size(skills) >= {_MANY_SKILLS}")
    skill_rows = variants.select("id", F.explode("skills").alias("skill"))
    counts = materialize(skill_rows.groupBy("skill").count())
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "skill"))).skill.alias(
        "ordered"
    )
    ordered = (
        lookup(skill_rows, counts, "skill", spread_by=["id"])
        .groupBy("id")
        .agg(rarest_first)
    )
    return (
        variants.join(ordered, "id")
        .selectExpr("*", "explode(sequence(1, size(skills) DIV 5 + 1)) AS j")
        .selectExpr("*", "explode(sequence(0, j - 1)) AS i")
        .selectExpr(
            "*", f"explode(sequence(band, {_BAND.format('high * 10 DIV 9')})) AS near"
        )
        .selectExpr(
            "xxhash64(role, near, ordered[int(i)], ordered[int(j)]) AS block",
            "id AS node",
            "struct(size(skills) AS size, size(skills) - j + 1 AS room) AS shape",
            """struct(id, role, skills, low, high, near = band AS at_home,
                slice(ordered, 1, int(j)) AS rarer) AS x""",
        )
    )


def _pairs_across(members: DataFrame) -> DataFrame:
    """Return candidate pairs ``x``, ``y`` from different components, each in only one block.

    Joining on ``shape`` first prunes pairs whose maximum overlap is too small before members join.
    """
    component_sizes = members.groupBy("block", "family").count()
    largest = component_sizes.groupBy("block").agg(
        F.expr("max(struct(count, family)).family AS largest")
    )
    members = materialize(lookup(members, largest, "block", spread_by=["node"]))
    right = members.filter("family != largest")
    right = right.selectExpr(
        "block", "shape AS other", "x AS y", "family AS other_family"
    )
    left_shapes = members.select("block", "shape")
    right_shapes = right.select("block", "other")
    shape_pairs = left_shapes.distinct().join(right_shapes.distinct(), "block")
    shape_pairs = shape_pairs.filter(
        "9 * least(shape.room, other.room) >= 4 * (shape.size + other.size)"
    )
    left = lookup(
        members, materialize(shape_pairs), ["block", "shape"], spread_by=["node"]
    )
    pairs = lookup(materialize(left), right, ["block", "other"], spread_by=["node"])
    return pairs.filter(
        """(family = largest OR family < other_family) AND (x.at_home OR y.at_home)
        AND size(array_intersect(x.rarer, y.rarer)) = 1"""
    )


def _edges_among_long_lists(variants: DataFrame) -> DataFrame:
    """Return edges connecting similar variants that have at least ``_MANY_SKILLS`` skills.

    Sharing a block doesn't imply similarity, so candidate pairs must be verified. Each variant is
    first compared with one representative per block, which connects a group of reposts in linear
    time. Only the pairs in a block that are still in different components are verified afterwards.
    """
    is_similar = f"x.role = y.role AND {_PAYS_CLOSE} AND {_SKILLS_CLOSE}"
    members = materialize(_long_list_blocking_keys(variants))
    representatives = members.groupBy("block").agg(
        F.expr("min_by(x, node) AS y"), F.count("*").alias("n")
    )
    representatives = materialize(representatives.filter("n > 1"))
    if representatives.isEmpty():
        return empty_frame(variants.sparkSession, {"a": "bigint", "b": "bigint"})
    members = materialize(lookup(members, representatives, "block", spread_by=["node"]))
    initial_edges = _edges(members, is_similar)
    remaining = members.filter("n > 2 AND node != y.id").select(
        "block", "node", "shape", "x"
    )
    if remaining.isEmpty():
        return initial_edges

    labeled = remaining.join(connected_components(initial_edges), "node", "left")
    labeled = materialize(
        labeled.selectExpr(*remaining.columns, "nvl(component, node) AS family")
    )
    # One edge per pair of components is enough, so edges use component ids instead of variant ids.
    similar_pairs = _pairs_across(labeled).filter(is_similar)
    return initial_edges.unionByName(
        similar_pairs.selectExpr("family AS a", "other_family AS b")
    )


def _find_similar_groups(wh: Warehouse) -> DataFrame:
    """Return the ``connected_components`` of postings that are similar to at least one other."""
    comparable = posting_profiles(wh).filter("role IS NOT NULL AND pay > 0")
    postings = materialize(
        comparable.selectExpr("source_job_id", "role", "skills", f"{_AMOUNT} AS amount")
    ).selectExpr("*", f"{_BAND.format('amount')} AS band")
    # Postings with the same role, skill set and pay band are all similar, so they form one variant.
    variants = materialize(
        postings.groupBy(*_VARIANT).agg(
            F.min("source_job_id").alias("id"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
            F.count("*").alias("copies"),
        )
    )

    def build_edges_within_variants() -> DataFrame:
        duplicated = materialize_for_size_estimate(
            variants.filter("copies > 1").select(*_VARIANT, "id")
        )
        candidates = split_by_key_bitmap(postings, duplicated.select(*_VARIANT))[0]
        pairs = lookup(candidates, duplicated, _VARIANT, spread_by=["source_job_id"])
        return pairs.selectExpr("source_job_id AS a", "id AS b")

    edges = run_concurrently(
        wh.spark,
        [
            build_edges_within_variants,
            lambda: materialize(_edges_among_short_lists(variants)),
            lambda: _edges_among_long_lists(variants),
        ],
    )
    return connected_components(union_all(edges))


def similar_posting_groups(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Assign each posting to a group of near-duplicates, such as the reposts of a vacancy.

    ``group_id`` is the group's smallest source_job_id and ``group_size`` its number of postings.
    A posting with no near-duplicates forms a singleton group.
    """
    wh = open_warehouse(spark, warehouse)
    with scaled_shuffle_partitions(wh.bridge("skill")):
        groups = _find_similar_groups(wh).withColumnRenamed("node", "source_job_id")
    return wh.fact.join(groups, "source_job_id", "left").selectExpr(
        "source_job_id",
        "nvl(component, source_job_id) AS group_id",
        "nvl(size, 1) AS group_size",
    )
