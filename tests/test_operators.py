"""Test the generic operators' large-table code paths against Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hiremart.operators import first_come, joins, regression
from hiremart.operators.components import connected_components
from hiremart.operators.first_come import find_rejected_claimants
from hiremart.operators.frames import union_all
from hiremart.operators.itemsets import frequent_itemsets, to_baskets
from hiremart.operators.joins import (
    is_broadcastable,
    lookup,
    prefilter_by_keys,
    salt_counts,
    materialize_for_size_estimate,
)
from hiremart.operators.numbering import number_few_rows, number_rows
from hiremart.operators.ranking import rank_by, with_lag, with_group_totals
from hiremart.operators.series import fill_periods
from tests.comparison import assert_rows, components_of, explain_plan, rows_of


@pytest.fixture
def skewed(cluster_like):
    """A skewed DataFrame (50% key 0, 25% null keys) and a lookup table covering some keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id % 1000 END AS key"
    df = cluster_like.range(40_000).selectExpr("id", key_expr)
    return df, cluster_like.range(500).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, how):
    df, dim_df = skewed
    salted = lookup(df, dim_df, "key", how, spread_by=["id"])
    unsalted = df.join(dim_df, "key", how)
    assert "_shard" in explain_plan(salted) and "Broadcast" not in explain_plan(salted)
    assert explain_plan(salted).count(") Exchange") == 2
    assert rows_of(salted, *unsalted.columns) == rows_of(unsalted)


def test_salting_distributes_hot_key_evenly_across_partitions(skewed):
    joined_df = lookup(*skewed, "key", "left", spread_by=["id"])
    counts = Counter(
        pid for pid, _ in joined_df.select(F.spark_partition_id(), "value").collect()
    )
    assert len(counts) == 3 and max(counts.values()) < 1.2 * min(counts.values())


def test_lookup_rejects_mismatched_join_key_types(skewed):
    df, dim_df = skewed
    with pytest.raises(TypeError, match="same plain types"):
        lookup(df, dim_df.selectExpr("int(key) AS key"), "key", spread_by=["id"])


def test_broadcast_requires_small_size_estimate(spark):
    large_df = spark.range(5_000_000)
    small_df = large_df.filter("id % 1000000 = 0")
    assert not is_broadcastable(small_df) and is_broadcastable(
        materialize_for_size_estimate(small_df)
    )
    assert prefilter_by_keys(large_df, small_df) is large_df
    assert (
        prefilter_by_keys(large_df, materialize_for_size_estimate(small_df)).count()
        == 5
    )


@pytest.mark.parametrize("number", [number_rows, number_few_rows])
def test_row_numbers_are_consecutive_in_key_order(cluster_like, number):
    keys = [None, *sorted(random.Random(1).sample(range(-(10**15), 10**15), 500))]
    df = cluster_like.createDataFrame([(key,) for key in keys[::-1]], "key bigint")
    expected = [(key, 2**40 + position) for position, key in enumerate(keys, start=1)]
    assert_rows(number(df, ["key"], "id", after=2**40), expected)


@pytest.mark.parametrize("final_edges", [0, 40, 1000])
def test_connected_components_on_chain_star_and_random_graphs(spark, final_edges):
    rng = random.Random(2)
    chain = rng.sample(range(-60, 0), 60)
    edges = [*zip(chain, chain[1:]), *((100, leaf) for leaf in range(50, 150))]
    edges += [(rng.randrange(200, 320), rng.randrange(200, 320)) for _ in range(70)] * 2
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), final_edges
    )
    expected = [
        (node, min(group), len(group)) for node, group in components_of(edges).items()
    ]
    assert_rows(actual, [row for row in expected if row[2] > 1])


@pytest.mark.parametrize("keys_each", [2, 30])
def test_key_conflicts_are_resolved_in_claimant_order(
    cluster_like, monkeypatch, keys_each
):
    monkeypatch.setattr(first_come, "RANGE_CLAIMS", 100)
    rng = random.Random(keys_each)
    keys_by_claimant = {
        n: set(rng.sample(range(20 * keys_each**2), keys_each)) for n in range(80)
    }
    claimed_keys, rejected = set(), set()
    for claimant, keys in keys_by_claimant.items():
        if keys & claimed_keys:
            rejected.add((claimant,))
        else:
            claimed_keys |= keys
    claims = [
        (claimant, key) for claimant, keys in keys_by_claimant.items() for key in keys
    ]
    claims_df = cluster_like.createDataFrame(claims, "claimant bigint, key bigint")
    assert_rows(find_rejected_claimants(claims_df), list(rejected))


def test_finds_frequent_itemsets_of_all_sizes_with_one_very_large_basket(spark):
    rng = random.Random(4)
    baskets = [sorted(rng.sample(range(9), rng.randint(1, 6))) for _ in range(60)]
    baskets += [list(range(6))] * 3
    counts = Counter(
        s for basket in baskets for n in range(2, 7) for s in combinations(basket, n)
    )
    baskets.append(list(range(200)))
    expected = [(list(items), n + 1) for items, n in counts.items() if n + 1 >= 4]

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    baskets_df = to_baskets(
        spark.createDataFrame(rows, "id bigint, item bigint"), "id", "item"
    )
    assert_rows(union_all(frequent_itemsets(baskets_df, 4)), expected)


@pytest.mark.parametrize(("k", "few"), [(None, True), (None, False), (3, False)])
def test_ranks_put_nulls_last_and_break_ties_by_name(cluster_like, k, few):
    sorted_rows = [("z", 2), ("B", 1), ("a", 1), (None, 1), ("b", None), (None, None)]
    df = cluster_like.createDataFrame(sorted_rows[::-1], "name string, score int")
    expected = [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    assert_rows(rank_by(df, "score", ["name"], k, few=few), expected[:k])


def test_group_totals_distribute_large_group_across_partitions(skewed):
    df, _ = skewed
    joined_df, window_df = (
        with_group_totals(df, "id", is_small, total=["key"])
        for is_small in (False, True)
    )
    assert rows_of(joined_df) == rows_of(window_df) and "Window" not in explain_plan(
        joined_df
    )
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) == 3


@pytest.mark.parametrize("few", [True, False])
def test_with_lag_adds_previous_row_value(cluster_like, few):
    values = [None if n % 7 == 3 else n * n for n in range(50)]
    df = cluster_like.createDataFrame(list(enumerate(values))[::-1], "n int, value int")
    result_df = with_lag(df, "value", [F.asc("n")], few)
    assert_rows(result_df, list(zip(range(50), values, [None, *values])))
    assert ("SinglePartition" in explain_plan(result_df)) == few


def test_itemset_skew_detection_samples_baskets_before_explode(
    cluster_like, monkeypatch
):
    plans = []

    def salt_counts_spy(sample, keys):
        plans.append(explain_plan(sample))
        return salt_counts(sample, keys)

    monkeypatch.setattr(joins, "salt_counts", salt_counts_spy)
    df = cluster_like.range(9, 20).selectExpr(
        "array(0L, 1, 2, 3, id) AS items", "1L weight"
    )
    expected = [
        (list(items), 11) for n in (2, 3, 4) for items in combinations(range(4), n)
    ]
    assert_rows(union_all(frequent_itemsets(df, 2)), expected)
    assert plans and all(
        plan.index(") Sample") < plan.index(") Generate") for plan in plans
    )


@pytest.mark.parametrize("shard_entries", [300, 10**6])
def test_weights_match_closed_form_ridge_for_any_shard_size(
    spark, monkeypatch, shard_entries
):
    monkeypatch.setattr(regression, "SHARD_ENTRIES", shard_entries)
    rng = np.random.default_rng(3)
    design = np.array([rng.permutation(40) < 3 for _ in range(600)], float)
    labels = design @ rng.normal(size=40) + rng.normal(0, 0.1, 600)
    design[:200], labels[:200] = design[0], labels[0]
    rows = [
        (np.flatnonzero(row).tolist(), float(label))
        for row, label in zip(design, labels)
    ]
    training_df = spark.createDataFrame(rows, "terms array<int>, label double")
    weights = dict(regression.fit_weights(training_df, knee=100, penalty=0.1).collect())
    expected = np.linalg.solve(design.T @ design + 0.1 * np.eye(40), design.T @ labels)
    assert weights == pytest.approx(dict(enumerate(expected)), abs=0.02)


def test_fill_periods_fills_leading_interior_and_trailing_gaps(spark):
    quarters = [date(2023, 10, 1), date(2024, 1, 1), date(2024, 4, 1)]
    job_counts = {"a": [1, 0, 2], None: [0, 3, 0]}
    series = [
        (name, *entry)
        for name in job_counts
        for entry in zip(quarters, job_counts[name])
    ]
    summary_df = spark.createDataFrame(series, "name string, period date, jobs bigint")
    assert_rows(
        fill_periods(summary_df.filter("jobs > 0"), ["name"], "quarter"), series
    )


def test_salt_counts_scale_with_key_frequency_for_many_hot_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4096")
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "4")
    df = session.range(45_000).selectExpr("IF(id < 15000, -1, id % 1500) AS key")
    salt_counts_df = df.distinct().groupBy(salt_counts(df, ["key"])).count()
    assert_rows(salt_counts_df, [(4096, 1), (8, 1500)])


def test_chained_key_conflicts_resolve_in_one_pass(cluster_like, monkeypatch):
    calls, original = [], first_come._verdicts
    monkeypatch.setattr(
        first_come, "_verdicts", lambda df: calls.append(df) or original(df)
    )
    key_expr = "explode(sequence(10 * id, 10 * id + 19)) AS key"
    rejected_df = find_rejected_claimants(
        cluster_like.range(400).selectExpr("id AS claimant", key_expr)
    )
    assert_rows(rejected_df, [(claimant,) for claimant in range(1, 400, 2)])
    assert [claims_df.count() for claims_df in calls] == [2 * 399]
