"""Tests for secret detection and its CRF tagger. All credentials are synthetic."""

from __future__ import annotations

import random
import re
import string
from itertools import product

import numpy as np
import pytest

from hiremart.llm import find_secrets, fit_secret_tagger
from hiremart.llm.crf import OUTSIDE, TAGS, pair_marginals, viterbi
from tests.comparison import explain_plan
from tests.llm.corpora import documents, make_edge_case_rows, generate_words

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def compute_path_scores(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        path: transitions[[OUTSIDE, *path[:-1]], path].sum()
        + scores[range(len(path)), path].sum()
        for path in product(TAGS, repeat=len(scores))
    }


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3))
    lengths = rng.integers(1, 7, rng.integers(1, 5))
    sequences = [rng.normal(size=(length, 3)) for length in lengths]
    all_path_scores = (compute_path_scores(scores, transitions) for scores in sequences)
    expected = [
        tag
        for path_scores in all_path_scores
        for tag in max(path_scores, key=path_scores.get)
    ]
    assert (
        viterbi(
            np.vstack(sequences), transitions, np.cumsum(lengths) - lengths
        ).tolist()
        == expected
    )


def test_pair_marginals_match_brute_force_and_ignore_padding():
    rng = np.random.default_rng(0)
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal(size=(6, 3))
    expected = np.zeros((3, 3))
    for path, score in compute_path_scores(scores[:4], transitions).items():
        expected[path[1:3]] += np.exp(score)
    actual = pair_marginals(scores[:, None], transitions, np.arange(6)[:, None] < 4)
    assert actual[2, 0] == pytest.approx(expected / expected.sum())


@pytest.fixture(scope="module")
def scan(spark):
    rng = random.Random(6)
    corpus = [(n, " ".join(generate_words(rng, 50))) for n in range(500)]
    tagger = fit_secret_tagger(documents(spark, corpus + make_edge_case_rows()))

    def find_secret_spans(texts: list[str | None]) -> list[list[tuple]]:
        secrets_df = find_secrets(documents(spark, list(enumerate(texts))), tagger)
        assert "Exchange" not in explain_plan(secrets_df)
        return [list(map(tuple, row.secrets)) for row in sorted(secrets_df.collect())]

    return find_secret_spans


def test_rule_based_spans_match_reference_regexes(scan):
    rng = random.Random(7)
    parts = [
        "Token",
        "api_KEY",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "AKIA",
        "0a1b2c3d4e5f",
        "Q7" * 4,
        "😀",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(400)]
    for text, spans in zip(texts, scan(texts)):
        assignments = re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        matches = [
            *((m.span(), 0, "assign", 6) for m in assignments if len(m[2]) >= 6),
            *((m.span(), 1, "access", 20) for m in re.finditer("AKIA[A-Z0-9]+", text)),
            *((m.span(), 2, "hex", 24) for m in re.finditer("[0-9a-f]+", text)),
        ]
        matches.sort(key=lambda match: (match[0][0], match[1]))
        expected = [
            (kind, start, end)
            for (start, end), _, kind, min_length in matches
            if end - start >= min_length
        ]
        assert [span for span in spans if span[0] != "tagged"] == expected


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(scan):
    texts = ['😀 API_KEY" : "abc123"', "password=abc12", "token=" + "0f" * 12]
    assert [
        [span for span in spans if span[0] != "tagged"] for spans in scan(texts)
    ] == [
        [("assign", 2, 20)],
        [],
        [("assign", 0, 30), ("hex", 6, 30)],
    ]


def test_crf_detects_secrets_missed_by_regexes(scan):
    rng, texts, expected = random.Random(8), [], []
    secret_formats = [
        ("", "ghp_", 36),
        ("", "unseen_", 32),
        ("Bearer ", "", 30),
        ("db://root:", "", 16),
    ]
    for context, prefix, length in secret_formats * 50:
        secret = "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        leading_text = " ".join([*generate_words(rng, 20), context + prefix])
        texts.append(" ".join([leading_text + secret, *generate_words(rng, 20)]))
        expected.append((len(leading_text), len(leading_text) + length))
    hits = [
        any(
            kind == "tagged" and start - 8 <= span_start <= start and span_end == end
            for kind, span_start, span_end in spans
        )
        for spans, (start, end) in zip(scan(texts), expected)
    ]
    assert np.mean(hits) > 0.95


def test_few_false_positives_on_benign_texts_and_none_on_edge_cases(scan):
    rng = random.Random(9)
    snippets = [
        "10.0.3.77",
        "on 2021-03-04",
        "ann.5@example.org",
        "the secret garden",
        "x = 12",
    ]
    texts = [
        " ".join([*generate_words(rng, 30), snippet, *generate_words(rng, 30)])
        for snippet in snippets * 40
    ]
    assert sum(map(bool, scan(texts))) <= 2
    assert not any(scan([text for _, text in make_edge_case_rows()]))


def test_detects_secret_at_end_of_long_text(scan):
    assert scan(["é " * 200_000 + "token=abc123"]) == [[("assign", 400_000, 400_012)]]


def test_handles_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert (
        find_secrets(empty_df, fit_secret_tagger(empty_df, n_examples=100)).collect()
        == []
    )
