"""Test matching jobs against brute-force pairwise comparison near the similarity thresholds."""

from __future__ import annotations

import random
from functools import partial
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
import pytest

from hiremart import matching
from hiremart.matching import groups as grouping
from hiremart.operators.components import connected_components
from tests.comparison import assert_rows, components_of
from tests.tables import make_fact_row, write_tables

ROLES = [None, "Backend", "Data"]


class Posting(NamedTuple):
    role: str | None
    pay: int | None
    skills: frozenset[int]


def write_postings(output_dir, postings: list[Posting]) -> str:
    return write_tables(
        output_dir,
        dim_job=[(job_id, "Title", role) for job_id, role in enumerate(ROLES)],
        fact_job_posting=[
            make_fact_row(posting_id, pay, job_id=ROLES.index(role))
            for posting_id, (role, pay, _) in enumerate(postings)
        ],
        bridge_job_skill=[
            (n, skill) for n, row in enumerate(postings) for skill in row.skills
        ],
    )


def generate_edited_reposts(seed: int) -> list[Posting]:
    """Generate groups of near-duplicates with 0 to 60 base skills, varying up to about 20%."""
    rng = random.Random(seed)
    salaries = [None, -90, 0, 0, 810, 899, 900, 900, 950, 1000, 1000, 1001, 1111, 1112]
    postings = []
    for size in [*range(19), 25, 40, 60] * 2:
        base_skills = rng.sample(range(100), size)
        for _ in range(16):
            retained_skills = rng.sample(
                base_skills, max(size - rng.randint(0, size // 7 + 1), 0)
            )
            new_skills = rng.sample(range(100), rng.randint(0, size // 8))
            role = rng.choices(ROLES, [1, 12, 2])[0]
            postings.append(
                Posting(
                    role, rng.choice(salaries), frozenset(retained_skills + new_skills)
                )
            )
    return rng.sample(postings, len(postings))


def are_similar(a: Posting, b: Posting) -> bool:
    low, high = sorted([a.pay or 0, b.pay or 0])
    intersection_size = len(a.skills & b.skills)
    union_size = len(a.skills | b.skills)
    same_role = a.role is not None and a.role == b.role
    return (
        same_role
        and 10 * low >= 9 * high > 0
        and 5 * intersection_size >= 4 * union_size > 0
    )


@pytest.fixture(scope="module")
def reposts(tmp_path_factory):
    return write_postings(
        tmp_path_factory.mktemp("reposts"), generate_edited_reposts(0)
    )


@pytest.fixture(scope="module")
def long_lists(tmp_path_factory):
    postings = [
        posting for posting in generate_edited_reposts(3) if len(posting.skills) > 10
    ]
    return write_postings(tmp_path_factory.mktemp("long_lists"), postings)


@pytest.mark.parametrize(("session", "seed"), [("spark", 1), ("cluster_like", 2)])
def test_groups_match_brute_force_comparison(
    request, tmp_path, monkeypatch, session, seed
):
    if session == "cluster_like":
        components_with_contraction = partial(connected_components, final_edges=20)
        monkeypatch.setattr(
            grouping, "connected_components", components_with_contraction
        )
    postings = generate_edited_reposts(seed)
    pairs = combinations(enumerate(postings), 2)
    groups = components_of([(m, n) for (m, a), (n, b) in pairs if are_similar(a, b)])
    groups = {node: groups.get(node, {node}) for node in range(len(postings))}
    input_dir = write_postings(tmp_path, postings)
    result_df = matching.similar_posting_groups(
        request.getfixturevalue(session), input_dir
    )
    assert_rows(
        result_df, [(node, min(group), len(group)) for node, group in groups.items()]
    )


def generate_dense_role_postings() -> list[Posting]:
    """Generate postings from a small skill pool, so dissimilar ones are adjacent by salary."""
    rng = random.Random(7)
    return [
        Posting(
            rng.choices(ROLES, [1, 20, 2])[0],
            rng.choices([None, 0, -5, 500, rng.randrange(100, 9000)], [2, 1, 1, 2, 14])[
                0
            ],
            frozenset(
                rng.choices(
                    range(30), [1 / n for n in range(1, 31)], k=rng.randint(1, 9)
                )
            ),
        )
        for _ in range(900)
    ]


def test_recommendation_matches_hand_calculated_result(spark, six):
    request_df = spark.sql(
        "SELECT 1 request_id, 80000 budget, 'Backend' role, array('Python', 'Spark') skills"
    )
    markets = [("country", "Vietnam"), ("industry", "Software")]
    expected = [(1, *market, 1.5, 60000.0, 1) for market in markets]
    assert_rows(matching.recommend_markets(spark, six, request_df), expected)


def test_shared_template_skills_generate_no_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    pair_dfs, original = [], grouping._pairs_across
    monkeypatch.setattr(
        grouping,
        "_pairs_across",
        lambda m: pair_dfs.append(original(m)) or pair_dfs[-1],
    )
    unique_skills = [range(100 * n, 100 * n + 2 + n % 3) for n in range(1, 2001)]
    postings = [
        Posting("Data", 1000, frozenset([*range(12), *skills]))
        for skills in unique_skills
    ]
    groups_df = matching.similar_posting_groups(
        spark, write_postings(tmp_path, postings)
    )
    assert groups_df.filter("group_size > 1").isEmpty() and all(
        df.isEmpty() for df in pair_dfs
    )
