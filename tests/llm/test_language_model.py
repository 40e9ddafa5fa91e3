"""Tests for the Pitman-Yor model: sampling against exact distributions, and held-out scoring."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hiremart.llm import score_language
from hiremart.llm.arrays import chain
from hiremart.llm.franchise import END, START, Franchise, PitmanYorPrior, link_ngrams
from hiremart.llm.seating import sample_table_counts, sample_gamma, stirling_numbers
from tests.comparison import assert_rows, rows_of
from tests.llm.corpora import documents, normalize_case, make_edge_case_rows, words_of

KEYS = np.arange(40_000, dtype=np.uint64)
TRIGRAM_PRIORS = [PitmanYorPrior(0.5, 1.0)] * 3


@pytest.mark.parametrize("customers", [2, 7, 32, 33, 150])
@pytest.mark.parametrize("opening", [0.05, 2.0, 30.0])
def test_sampled_table_counts_match_exact_distribution(customers, opening):
    table_counts = np.arange(customers + 1)
    weights = stirling_numbers(0.7, customers)[customers] / math.factorial(customers)
    weights *= opening**table_counts
    mean = np.average(table_counts, weights=weights)
    std = math.sqrt(np.average((table_counts - mean) ** 2, weights=weights))
    samples = sample_table_counts(
        np.full(len(KEYS), customers), np.full(len(KEYS), opening), 0.7, KEYS
    )
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(std, rel=0.06)


def test_gibbs_sampler_converges_to_posterior_for_one_context():
    (discount, strength), customer_counts, base_probs = (
        PitmanYorPrior(0.6, 2.0),
        (5, 3),
        (0.3, 0.1),
    )
    stirling = stirling_numbers(discount, 5)
    posterior_weights = {}
    for table_counts in product(range(1, 6), range(1, 4)):
        table_factor = math.prod(
            strength + discount * table for table in range(sum(table_counts))
        )
        token_factors = (
            stirling[c, t] * p**t
            for c, t, p in zip(customer_counts, table_counts, base_probs)
        )
        posterior_weights[table_counts] = table_factor * math.prod(token_factors)

    table_counts = np.ones((2, len(KEYS)), int)
    for sweep in range(10):
        new_table_weight = discount * sample_gamma(
            strength / discount + table_counts.sum(axis=0), chain(KEYS, 3 * sweep)
        )
        for token in (0, 1):
            customers = np.full(len(KEYS), customer_counts[token])
            keys = chain(KEYS, 3 * sweep + token + 1)
            table_counts[token] = sample_table_counts(
                customers, new_table_weight * base_probs[token], discount, keys
            )
    state_counts = Counter(zip(*table_counts.tolist()))
    for state, weight in posterior_weights.items():
        assert state_counts[state] / len(KEYS) == pytest.approx(
            weight / sum(posterior_weights.values()), abs=0.01
        )


def test_probabilities_sum_to_one_in_every_context():
    vocab, oov_token = [END, 3, 4, 5], 6
    train_tokens = [START, *random.Random(11).choices([3, 3, 4, 5], k=300), END]
    query_tokens = [
        token
        for ngram in product([*vocab, oov_token], repeat=3)
        for token in (START, *ngram)
    ]
    *links, ngram_ids = link_ngrams(np.array(train_tokens + query_tokens), 7, order=3)
    franchise = Franchise.of(np.arange(7, dtype=np.uint64), *links, TRIGRAM_PRIORS)
    counts = np.zeros(len(franchise.keys), int)
    train_ngrams = ngram_ids[1 : len(train_tokens)]
    for _ in TRIGRAM_PRIORS:
        counts = counts + np.bincount(train_ngrams, minlength=len(counts))
        train_ngrams = franchise.parent[train_ngrams]

    totals = franchise.totals(counts, np.minimum(counts, 1))
    for sweep in range(3):
        prev_totals = totals
        customer_counts = franchise.customers(counts, totals)
        table_counts = franchise.reseat(customer_counts, prev_totals, sweep)
        totals = franchise.totals(counts, table_counts)
    probs = franchise.probabilities(
        customer_counts, table_counts, prev_totals._replace(tables=totals.tables)
    )
    probs_by_context = probs[ngram_ids[len(train_tokens) + 3 :: 4]].reshape(-1, 5)
    assert probs_by_context.sum(axis=1) == pytest.approx(1) and table_counts.max() > 1


def generate_second_order_texts() -> list[tuple[int, str]]:
    """Generate texts from a noisy second-order Markov chain that bigrams can partly predict."""
    rng, texts = random.Random(12), []
    for _ in range(300):
        words = [rng.randrange(20), rng.randrange(20)]
        for _ in range(60):
            next_word = (3 * words[-1] + words[-2] % 4) % 20
            words.append(next_word if rng.random() < 0.9 else rng.randrange(20))
        texts.append(" ".join(map(str, words)))
    return list(enumerate(texts))


def test_longer_contexts_reduce_held_out_perplexity(spark):
    docs_df = documents(spark, generate_second_order_texts())
    perplexity_template = "power(10, -sum({}) / sum(n_tokens))"
    results = []
    for options in ({}, {"priors": TRIGRAM_PRIORS}):
        held_out_df = score_language(docs_df, F.col("doc_id") >= 30, **options).filter(
            "NOT learned"
        )
        perplexity_exprs = map(perplexity_template.format, ["base_score", "score"])
        results.append(held_out_df.selectExpr(*perplexity_exprs).first())
    (unigram, bigram), (_, trigram) = results
    assert trigram < 2.5 and trigram < bigram < unigram / 2


def test_baseline_matches_unigram_counts_and_scores_are_partition_invariant(
    spark, cluster_like
):
    rows = make_edge_case_rows() + generate_second_order_texts()[:40]
    tokenized_docs = [
        (n, bool(n and n % 3), [*words_of(normalize_case(text)), None])
        for n, text in rows
    ]
    counts = Counter(
        token for _, is_train, tokens in tokenized_docs if is_train for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, is_train, tokens in tokenized_docs:
        base_score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        expected.append(
            (doc_id, is_train, len(tokens), n_in_vocab, counts.total(), base_score)
        )

    train_filter = F.col("doc_id") % 3 != 0
    single_partition_df = score_language(
        documents(spark, rows).coalesce(1), train_filter
    )
    assert_rows(single_partition_df.drop("score", "perplexity"), expected)
    multi_partition_df = score_language(
        documents(cluster_like, rows).repartition(5), train_filter, block_tokens=20_000
    )
    assert rows_of(multi_partition_df) == rows_of(single_partition_df)
    assert single_partition_df.filter("score < 0 AND perplexity > 1").count() == len(
        rows
    )


def test_empty_training_set_and_empty_input(spark):
    docs_df = documents(spark, [(1, "a b")])
    fast_options = {"burn_in": 0, "samples": 1}
    assert_rows(
        score_language(docs_df, F.lit(False), **fast_options),
        [(1, False, 3, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert_rows(score_language(docs_df.limit(0), F.lit(True), **fast_options), [])
