"""Tests for the toxicity model on held-out texts. All insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hiremart.llm import Ftrl, drop_toxic, fit_toxicity, score_toxicity, toxicity
from tests.comparison import rows_of
from tests.llm.corpora import documents, make_edge_case_rows, generate_words, table

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Apart from the first, each toxic phrase has the same words as a harmless one.
TOXIC_PHRASES = ("grobnik", "rotten turnip", "shut {} trap")
HARMLESS_PHRASES = ("turnip rotten", "trap {} shut", "")


def generate_labeled_examples(
    seed: int, doc_ids: range
) -> tuple[list[tuple], list[tuple]]:
    rng, rows, labels = random.Random(seed), [], []
    for doc_id in doc_ids:
        is_toxic = rng.random() < 0.4
        words = generate_words(rng, 30)
        words.insert(
            15,
            rng.choice(TOXIC_PHRASES if is_toxic else HARMLESS_PHRASES).format(
                f"w{doc_id}"
            ),
        )
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    return rows, labels


@pytest.fixture(scope="module")
def training(spark):
    rows, labels = generate_labeled_examples(1, range(1500))
    edge_case_labels = [(None, 1), (-1, 0), (-2, None), (-11, 0), (-11, 0), (10**6, 1)]
    return documents(spark, rows + make_edge_case_rows()), table(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def compute_accuracy(spark, model) -> float:
    rows, labels = generate_labeled_examples(2, range(2000, 2400))
    scores = dict(
        rows_of(score_toxicity(documents(spark, rows), model), "doc_id", "score")
    )
    return np.mean([(scores[doc_id] >= 0.5) == is_toxic for doc_id, is_toxic in labels])


def test_single_ftrl_update_matches_hand_computed_weights():
    ftrl = Ftrl(alpha=1, beta=1, l1=0.2, l2=0)
    z = np.zeros(2)
    norm = np.zeros(2)
    ftrl.learn(z, norm, np.array([0]), label=1, prior=0)
    assert ftrl.weights(z, norm) == pytest.approx([(0.5 - 0.2) / (1 + 0.5), 0])


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    assert compute_accuracy(spark, model) > 0.98
    assert len(model.weights) < 100


def test_detects_insults_with_only_six_training_examples(spark):
    rng = random.Random(6)
    insults = ["grobnik", "snarfle", "blorgut"]

    def generate_text(*extra_words: str) -> str:
        return " ".join([*(f"w{rng.getrandbits(40)}" for _ in range(8)), *extra_words])

    texts = [generate_text(insult) for insult in insults * 6] + [
        generate_text() for _ in range(200)
    ]
    labels_df = table(
        spark, [(n, int(n < 18)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, list(enumerate(texts))), labels_df)
    held_out_df = documents(
        spark, list(enumerate([generate_text(), *map(generate_text, insults)]))
    )
    assert rows_of(drop_toxic(held_out_df, model), "doc_id") == [(0,)]


@pytest.mark.parametrize("shard_bytes", [toxicity.SHARD_BYTES, 12_000])
def test_feature_pruning_does_not_change_model(training, monkeypatch, shard_bytes):
    monkeypatch.setattr(toxicity, "SHARD_BYTES", shard_bytes)
    model = fit_toxicity(*training)
    original_first_state = toxicity._first_state
    monkeypatch.setattr(
        toxicity,
        "_first_state",
        lambda *args: original_first_state(*args[:-1], Ftrl(l1=0)),
    )
    unpruned_model = fit_toxicity(*training)
    assert model.features.tolist() == unpruned_model.features.tolist()
    assert model.weights == pytest.approx(unpruned_model.weights, abs=1e-5)


def test_sharded_training_is_accurate_and_independent_of_partitioning(
    spark, training, monkeypatch
):
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 60_000)
    docs_df, labels_df = training
    model = fit_toxicity(docs_df, labels_df)
    repartitioned_model = fit_toxicity(docs_df.repartition(5), labels_df)
    assert compute_accuracy(spark, model) > 0.98
    assert model.weights.tolist() == repartitioned_model.weights.tolist()


def test_collects_only_model_weights_to_driver(training, monkeypatch):
    collected, df_class = [], type(training[0])
    to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class, "toArrow", lambda df: collected.append(to_arrow(df)) or collected[-1]
    )
    model = fit_toxicity(*training)
    assert sum(map(len, collected)) == len(model.weights) > 0


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    toxic_suffix_row = (7, "quiet " * 100_000 + "You GROBNIK!")
    docs_df = documents(spark, [*make_edge_case_rows(), toxic_suffix_row])
    scores = dict(rows_of(score_toxicity(docs_df, model), "doc_id", "score"))
    assert 0 < scores[-1] == scores[-2] < 0.5 < scores[7] <= 1
    assert rows_of(drop_toxic(docs_df, model)) == rows_of(
        documents(spark, make_edge_case_rows())
    )


def test_model_trained_on_empty_corpus_flags_nothing(spark, training):
    empty_df = documents(spark, [])
    model = fit_toxicity(empty_df, training[1])
    assert drop_toxic(documents(spark, [(1, "grobnik")]), model).count() == 1
    assert score_toxicity(empty_df, model).collect() == []
