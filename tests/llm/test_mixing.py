"""Tests for source mixing: flows against exhaustive search, and samples against the mix plan."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from hiremart.llm import plan_mix
from hiremart.llm.flow import allocate_capped_shares, min_cost_max_flow
from tests.comparison import assert_rows, explain_plan, rows_of
from tests.llm.corpora import table, add_conflicting_columns

DOCS_SCHEMA = "doc_id bigint, sources array<string>, words bigint"
SOURCES, WORDS = "sources", "words"


def build_mix_plan(docs_df, weights, **options):
    return plan_mix(docs_df, F.col(SOURCES), F.col(WORDS), weights, **options)


def test_redistributes_allocation_above_cap():
    shares = allocate_capped_shares(
        100, {"a": 5, "b": 3, "c": 2}, {"a": 10, "b": 40, "c": 90, None: 9}
    )
    assert shares == {"a": 10, "b": 40, "c": 50, None: 0}


@pytest.mark.parametrize("seed", range(12))
def test_min_cost_max_flow_is_optimal(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    sizes = {pattern: rng.choice([1, 2]) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}

    def score_flow(flows: dict) -> tuple[int, float]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), tokens in flows.items():
            outflow[pattern] += tokens
            inflow[source] += tokens
        if inflow - Counter(quotas) or any(outflow[p] > 2 * sizes[p] for p in sizes):
            return -1, 0
        return outflow.total(), -sum(n * (n + 1) / sizes[p] for p, n in outflow.items())

    arcs = [(pattern, source) for pattern in sizes for source in pattern]
    candidate_flows = (
        dict(zip(arcs, amounts)) for amounts in product(range(5), repeat=len(arcs))
    )
    assert score_flow(min_cost_max_flow(sizes, quotas, max_repeats=2)) == max(
        map(score_flow, candidate_flows)
    )


def test_overlapping_sources_meet_targets_regardless_of_partitioning(
    spark, cluster_like
):
    rng = random.Random(10)
    patterns = [["web"]] * 6 + [
        ["web", "news"],
        ["news", "web", "web"],
        ["news", None],
        ["spam"],
    ]
    rows = [(n, rng.choice(patterns), rng.randint(0, 40)) for n in range(3000)]
    weights = {"web": 4, "news": 4, None: 1}
    samples = []
    for session, n_partitions in ((spark, 1), (cluster_like, 7)):
        docs_df = table(session, rows, DOCS_SCHEMA).repartition(n_partitions)
        plan = build_mix_plan(docs_df, weights, volume=1.2, max_repeats=3)
        samples.append(sorted(plan.draw(docs_df, F.col(SOURCES)).collect()))
    assert samples[0] == samples[1]

    words_by_source = Counter()
    target_words = 1.2 * sum(words for *_, words in rows)
    for row in samples[0]:
        assert set(row.drawn_for) <= set(row.sources) and len(row.drawn_for) <= 3
        for source in row.drawn_for:
            words_by_source[source] += row.words
    assert words_by_source == pytest.approx(
        {s: target_words * w / 9 for s, w in weights.items()}, abs=80
    )
    # Shared documents are assigned to the smaller sources, so the largest one is not oversampled.
    assert max(len(row.drawn_for) for row in samples[0] if row.sources == ["web"]) == 1


def test_sampling_depends_on_seed_and_avoids_shuffle(spark):
    docs_df = table(spark, [(n, ["a"], 1) for n in range(100)], DOCS_SCHEMA)
    plans = (
        build_mix_plan(docs_df, {"a": 1}, volume=0.5, seed=seed) for seed in (0, 1)
    )
    first_df, second_df = (plan.sample(docs_df, F.col(SOURCES)) for plan in plans)
    assert first_df.count() == second_df.count() == 50 and rows_of(first_df) != rows_of(
        second_df
    )
    assert "hashpartitioning" not in explain_plan(first_df)


def test_edge_case_rows(spark):
    rows = [(1, ["a"], 5), (1, ["a"], 5), (None, ["a"], None)]
    rows += [(2, None, 9), (3, [], 0), (4, ["b"], 0)]
    docs_df = add_conflicting_columns(table(spark, rows, DOCS_SCHEMA)).withColumns(
        {"copy": F.lit(9), "turn": F.lit(9)}
    )
    plan = build_mix_plan(
        docs_df, lambda sources: dict.fromkeys(sources, 1), volume=5, max_repeats=2
    )
    assert_rows(plan.sources, [("a", 10, 20.0, 20), ("b", 0, 0.0, 0)])
    sample_df = plan.sample(docs_df, F.col(SOURCES)).select(
        "doc_id", "copy", "drawn_for", "pattern"
    )
    assert_rows(
        sample_df, [(n, copy, "a", "pattern") for n in (1, 1, None) for copy in (0, 1)]
    )
    with pytest.raises(ValueError, match="combinations of sources"):
        build_mix_plan(docs_df, {}, max_patterns=2)


def test_empty_input(spark):
    docs_df = table(spark, [], DOCS_SCHEMA)
    assert (
        build_mix_plan(docs_df, {"a": 1}).sample(docs_df, F.col(SOURCES)).count() == 0
    )
