"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from hiremart.llm import Resemblance, drop_near_copies, find_near_copies, near_copies
from tests.comparison import assert_rows, components_of, rows_of
from tests.llm.corpora import (
    Row,
    documents,
    apply_random_edits,
    normalize_case,
    make_edge_case_rows,
    generate_words,
    words_of,
)


def shingles(text: str | None) -> set[tuple]:
    words = words_of(normalize_case(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def compute_expected_near_duplicates(rows: list[Row]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    pairs = (
        (i, j, len(shingle_sets[i] & shingle_sets[j]))
        for i, j in combinations(range(len(rows)), 2)
    )
    edges = [
        (i, j)
        for i, j, n in pairs
        if 9 * n >= 4 * (len(shingle_sets[i]) + len(shingle_sets[j])) > 0
    ]
    components, expected = components_of(edges), []
    for index, (doc_id, _) in enumerate(rows):
        ids = [rows[member][0] for member in components.get(index, [index])]
        min_id = min((n for n in ids if n is not None), default=None)
        expected.append(
            (doc_id, len(shingle_sets[index]), min_id, doc_id == min_id, len(ids))
        )
    return expected


def make_near_duplicate_rows() -> list[Row]:
    """Build clusters near the similarity threshold, an edit chain, and texts sharing a footer."""
    rng = random.Random(13)
    texts, footer = [generate_words(rng, 100)], generate_words(rng, 90)
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    for n_words, n_variants in ((20, 10), (100, 150), (300, 60)):
        original = generate_words(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, n_words // 20 + 1))
            for _ in range(n_variants)
        ]
    texts += [generate_words(rng, rng.randint(5, 40)) + footer for _ in range(60)]
    texts += [list("abcdefgh"), list("ABCDEFGHI"), list("abcdefghxyz")]
    rng.shuffle(texts)
    return make_edge_case_rows() + [
        (n, " ".join(words)) for n, words in enumerate(texts)
    ]


def test_signature_collision_rate_approximates_jaccard_similarity():
    words = [f"w{n}" for n in range(3004)]
    resemblance = Resemblance(coordinates=1000)
    shingle_sets = resemblance.sets(pa.array([" ".join(words), " ".join(words[600:])]))
    first, second = resemblance.signatures(shingle_sets)
    assert (first == second).mean() == pytest.approx(0.8, abs=0.04)
    assert Resemblance().min_collisions == 79


@pytest.mark.parametrize(
    ("session", "tile_keys"), [("spark", 10**6), ("cluster_like", 4000)]
)
def test_groups_match_pairwise_comparison(request, session, tile_keys):
    docs_df = documents(request.getfixturevalue(session), make_near_duplicate_rows())
    result_df = find_near_copies(docs_df, tile_keys=tile_keys)
    assert_rows(
        result_df.drop("origin"),
        compute_expected_near_duplicates(make_near_duplicate_rows()),
    )


def test_large_group_is_tiled_without_cross_tile_comparisons(spark, monkeypatch):
    monkeypatch.delattr(near_copies, "_later_seats")
    text = " ".join(generate_words(random.Random(14), 80))
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", f"concat('{text} ', id) AS text"
    )
    group_sizes_df = (
        find_near_copies(docs_df, tile_keys=100_000).groupBy("component_id").count()
    )
    assert_rows(group_sizes_df, [(0, 5000)])


def test_keeps_one_unchanged_row_per_group(spark):
    rows = make_edge_case_rows()
    expected = list(dict.fromkeys(row for row in rows if row != (-4, "One")))
    assert rows_of(drop_near_copies(documents(spark, rows))) == rows_of(
        documents(spark, expected)
    )


def test_empty_input(spark):
    assert rows_of(drop_near_copies(documents(spark, []))) == []
