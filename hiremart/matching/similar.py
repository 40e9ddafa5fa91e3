"""Exact top-k similarity search for example postings.

Any posting that shares a skill with an example is a candidate, which for a frequent skill is half
of all postings. An example's skills are therefore searched in ascending frequency order, each as a
**probe** that finds the postings with that skill and none of the rarer ones. Later probes have a
lower maximum skill overlap, and a probe is pruned if its score upper bound can't reach the results
of earlier probes (Bayardo, Ma and Srikant, WWW 2007).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremart.matching.profiles import Weights, posting_profiles, with_score
from hiremart.operators.frames import union_all
from hiremart.operators.joins import lookup, prefilter_by_keys
from hiremart.operators.ranking import round_for_ranking, rank_by
from hiremart.schema import RECRUIT_REQUESTS
from hiremart.sources.scratch import materialize
from hiremart.sources.warehouse import (
    Warehouse,
    WarehouseLike,
    open_warehouse,
    read_requests,
)

# Scores are rounded to this many decimal places for ranking, so mathematically equal scores tie.
SCORE_DECIMALS = 9

# Number of same-role probes run first to set the score threshold for pruning the rest.
INITIAL_PROBES = 2


def _build_probes(wh: Warehouse, examples: DataFrame) -> DataFrame:
    """Return one row per example ``a`` and skill_id, with the example's ``rarer`` skills."""
    rarest_first = Window.partitionBy("example_job_id").orderBy("count", "skill_id")
    preceding_rows = rarest_first.rowsBetween(Window.unboundedPreceding, -1)
    return (
        examples.selectExpr(
            "source_job_id AS example_job_id", "role_group", "struct(*) AS a"
        )
        .withColumn("skill_id", F.explode("a.skills"))
        .join(wh.bridge("skill").groupBy("skill_id").count(), "skill_id")
        .withColumn("rarer", F.collect_list("skill_id").over(preceding_rows))
    )


def _find_candidates(
    probes: DataFrame, profiles: DataFrame, same_role: bool, weights: Weights
) -> DataFrame:
    """Return scored candidates for ``probes``, from either the example's role or all others."""
    if same_role:
        profiles = prefilter_by_keys(profiles, probes.select("role_group"))
    postings = profiles.selectExpr(
        "struct(*) AS b", "role_group", "explode(skills) AS skill_id"
    )
    join_keys = ["skill_id", "role_group"] if same_role else ["skill_id"]
    probes = probes.select(*join_keys, "example_job_id", "a", "rarer")
    exclusion_key = "source_job_id" if same_role else "role_group"
    pairs = lookup(postings, probes, join_keys, spread_by=["b.source_job_id"]).filter(
        f"a.{exclusion_key} != b.{exclusion_key} AND NOT arrays_overlap(rarer, b.skills)"
    )
    return with_score(pairs, weights).select(
        "example_job_id", "b.source_job_id", "score"
    )


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    sort_key = round_for_ranking("score", SCORE_DECIMALS)
    return rank_by(
        candidates, sort_key, ["source_job_id"], k, within=["example_job_id"]
    )


def _prune_probes(
    probes: DataFrame, thresholds: DataFrame, same_role: bool, weights: Weights
) -> DataFrame:
    """Drop probes whose score upper bound is below their example's threshold (``bar``), if any."""
    max_non_skill_score = (
        weights.pay + (weights.role if same_role else 0) + 10**-SCORE_DECIMALS
    )
    upper_bound = (
        weights.skills * (1 - F.size("rarer") / F.size("a.skills"))
        + max_non_skill_score
    )
    below_threshold = (F.col("example_job_id") == F.col("barred_id")) & (
        upper_bound < F.col("bar")
    )
    return probes.join(thresholds, below_threshold, "left_anti")


def similar_postings(
    spark: SparkSession,
    warehouse: WarehouseLike,
    requests: DataFrame | str | None = None,
    k: int = 5,
    weights: Sequence[float] = Weights(),
) -> DataFrame:
    """Return the exact top ``k`` most similar postings for each requested example_job_id.

    ``weights`` are the skill, pay and role weights in the ``score``. Ties are broken by lower id.
    """
    wh, weights = open_warehouse(spark, warehouse), Weights(*weights)
    profiles = materialize(
        posting_profiles(wh).withColumn("role_group", F.xxhash64("role"))
    )
    examples = read_requests(wh, RECRUIT_REQUESTS, requests)
    examples = examples.selectExpr("example_job_id AS source_job_id").distinct()
    probes = materialize(
        _build_probes(wh, profiles.join(examples, "source_job_id", "left_semi"))
    )

    is_initial = F.size("rarer") < INITIAL_PROBES
    initial_top_k = materialize(
        _top_k_candidates(
            _find_candidates(probes.filter(is_initial), profiles, True, weights), k
        )
    )
    thresholds = initial_top_k.filter(F.col("rank") == k).selectExpr(
        "example_job_id barred_id", "score bar"
    )
    remaining_candidates = [
        _find_candidates(
            _prune_probes(remaining_probes, thresholds, same_role, weights),
            profiles,
            same_role,
            weights,
        )
        for remaining_probes, same_role in (
            (probes.filter(~is_initial), True),
            (probes, False),
        )
    ]
    return _top_k_candidates(
        union_all([initial_top_k.drop("rank"), *remaining_candidates]), k
    )
