"""Tests for benchmark decontamination, checked against a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiremart.llm import decontamination, drop_leaks, find_leaks, latent
from hiremart.llm.decontamination import lcs_length
from hiremart.llm.latent import ROWS, randomised_svd
from tests.comparison import rows_of
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    table,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


@settings(database=None, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_lcs_length_matches_dynamic_programming(first, second):
    lengths = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            lengths[i + 1, j + 1] = max(
                lengths[i, j] + (a == b), lengths[i, j + 1], lengths[i + 1, j]
            )
    assert lcs_length(first, second) == lengths[-1, -1]


def test_distributed_svd_matches_dense_svd(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(80, 4)) @ rng.normal(size=(4, 700)) + rng.normal(
        0, 0.1, (80, 700)
    )
    matrix_df = table(
        spark, [(list(range(700)), row.tolist()) for row in matrix], ROWS
    ).repartition(3)
    values, vectors = randomised_svd(matrix_df, 700, rank=4)
    dense_svd = np.linalg.svd(matrix)
    assert values == pytest.approx(dense_svd.S[:4], rel=1e-3)
    assert np.abs(dense_svd.Vh[:4] @ vectors) == pytest.approx(np.eye(4), abs=0.01)


def test_svd_scans_input_once_across_power_iterations(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    matrix_df = table(
        spark, [([n % 7, 7 + n % 5], [1.0, 2.0]) for n in range(50)], ROWS
    )
    randomised_svd(matrix_df.mapInArrow(count_rows, ROWS), 12, rank=2, power_steps=3)
    assert rows_read.value == 50


@pytest.mark.parametrize("dense_cells", [0, 20_000, 10**6])
def test_svd_reconstructs_gram_matrix_for_rare_and_common_terms(
    spark, monkeypatch, dense_cells
):
    monkeypatch.setattr(latent, "_DENSE_CELLS", dense_cells)
    monkeypatch.setattr(latent, "_LISTED_CELLS", 3000)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(400, 300)) * (
        rng.random((400, 300)) < rng.random(300) / 8
    )
    matrix[:5] = 0
    term_ids = [rng.permutation(np.flatnonzero(row)) for row in matrix]
    matrix_df = table(
        spark,
        [(ids.tolist(), row[ids].tolist()) for ids, row in zip(term_ids, matrix)],
        ROWS,
    )
    counts = np.count_nonzero(matrix, axis=0)
    values, vectors = randomised_svd(
        matrix_df.repartition(3), 300, rank=300, counts=counts
    )
    assert np.abs(vectors * values**2 @ vectors.T - matrix.T @ matrix).max() < 1e-3


@pytest.mark.parametrize("options", [{}, {"rank": 64}, {"block_bytes": 12_000}])
def test_recall_against_brute_force(spark, options):
    rng = random.Random(3)
    items = [generate_words(rng, rng.choice([12, 20, 35, 60, 150])) for _ in range(80)]
    texts = [generate_words(rng, rng.randint(0, 300)) for _ in range(160)]
    for words, item in zip(texts, items):
        pos = rng.randint(0, len(words))
        words[pos:pos] = apply_random_edits(rng, item, rng.randint(0, len(item) // 2))

    def compute_overlap(item: list[str], words: list[str]) -> float:
        windows = (
            words[start : start + 2 * len(item)]
            for start in range(0, len(words) + 1, 6)
        )
        return max(lcs_length(item, window) for window in windows) / len(item)

    overlaps = {
        (d, i): compute_overlap(item, w)
        for d, w in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {pair for pair, overlap in overlaps.items() if overlap >= 0.67}
    doc_rows, item_rows = (
        [(n, " ".join(w)) for n, w in enumerate(corpus)] for corpus in (texts, items)
    )
    leaks_df = find_leaks(
        documents(spark, doc_rows), table(spark, item_rows, ITEMS_SCHEMA), **options
    )
    actual = set(rows_of(leaks_df, "doc_id", "item_id"))
    assert len(actual & expected) >= 0.95 * len(expected) > 60
    assert all(doc_id == item_id for doc_id, item_id in actual)


def test_detects_excerpts_of_long_items(spark):
    rng = random.Random(8)
    item = generate_words(rng, 300)
    excerpts = [item[:100], item[110:170], item[-100:], item[40:50], []]
    doc_rows = [
        (n, " ".join(generate_words(rng, 90) + w + generate_words(rng, 90)))
        for n, w in enumerate(excerpts)
    ]
    leaks_df = find_leaks(
        documents(spark, doc_rows), table(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    )
    overlaps = dict(rows_of(leaks_df, "doc_id", "share"))
    assert sorted(overlaps) == [0, 1, 2]
    assert all(
        len(excerpts[doc_id]) / 300 <= overlap < 0.6
        for doc_id, overlap in overlaps.items()
    )


@pytest.mark.parametrize("rank", [256, 64])
def test_detects_short_items_surrounded_by_benchmark_vocabulary(spark, rank):
    rng = random.Random(9)
    short_items = [generate_words(rng, rng.choice([5, 6, 8])) for _ in range(150)]
    other_items = [generate_words(rng, 40) for _ in range(150)]
    benchmark_words = [word for item in other_items for word in item]
    texts = [
        rng.sample(benchmark_words, rng.randint(30, 60))
        + w
        + rng.sample(benchmark_words, 40)
        for w in short_items
    ]
    doc_rows, item_rows = (
        [(n, " ".join(w)) for n, w in enumerate(corpus)]
        for corpus in (texts, short_items + other_items)
    )
    benchmark_df = table(spark, item_rows, ITEMS_SCHEMA)
    leaks_df = find_leaks(
        documents(spark, doc_rows), benchmark_df, rank=rank, fit_passages=200
    )
    assert {(n, n) for n in range(len(short_items))} <= set(
        rows_of(leaks_df, "doc_id", "item_id")
    )


def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch):
    rng, svd_calls = random.Random(10), []

    def record_svd_call(matrix_df, *args, **kwargs):
        values, vectors = randomised_svd(matrix_df, *args, **kwargs)
        svd_calls.append((matrix_df.count(), values))
        return values, vectors

    monkeypatch.setattr(decontamination, "randomised_svd", record_svd_call)
    rows = [(n, " ".join(generate_words(rng, 20))) for n in range(300)]
    for fit_passages in (20, 1000):
        find_leaks(
            documents(spark, rows),
            table(spark, rows[:3], ITEMS_SCHEMA),
            fit_passages=fit_passages,
        )
    assert [count for count, _ in svd_calls] == [303, 303]
    assert svd_calls[0][1] == pytest.approx(svd_calls[1][1], abs=1e-3)


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = "which river flows past seven old mills before it reaches that quiet northern town"
    question += " where barley grows well"
    paraphrase = (
        "Which river runs past seven old mills until reaching that quiet little town?"
    )
    benchmark_df = table(
        spark,
        [("q1", question, "The Vellamo")],
        "item_id string, text string, a string",
    )
    docs_df = documents(
        spark, [(1, f"{paraphrase} It is the Vellamo."), (2, f"{paraphrase} No idea.")]
    )
    leaks_df = find_leaks(docs_df, benchmark_df, answer_column="a")
    assert rows_of(leaks_df, "doc_id", "item_id", "answered") == [(1, "q1", True)]


def test_keeps_edge_case_rows_and_drops_document_with_trailing_leak(cluster_like):
    rng = random.Random(4)
    item = " ".join(generate_words(rng, 25))
    edge_case_items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    contaminated_rows = [
        (-12, item.upper()),
        (None, item),
        (5, " ".join([*generate_words(rng, 60_000), item])),
    ]
    docs_df = documents(cluster_like, make_edge_case_rows() + contaminated_rows)
    clean_df = drop_leaks(
        docs_df,
        add_conflicting_columns(table(cluster_like, edge_case_items, ITEMS_SCHEMA)),
    )
    assert rows_of(clean_df) == rows_of(documents(cluster_like, make_edge_case_rows()))


def test_empty_inputs_have_no_leaks(spark):
    rows = [(1, "one two three four five six")]
    assert (
        find_leaks(documents(spark, []), table(spark, rows, ITEMS_SCHEMA)).count() == 0
    )
    assert (
        drop_leaks(documents(spark, rows), table(spark, [], ITEMS_SCHEMA)).count() == 1
    )
