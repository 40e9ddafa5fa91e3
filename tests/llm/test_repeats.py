"""Tests for repeated passage removal, checked against brute-force n-gram counting."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from hiremart.llm import remove_repeats
from hiremart.llm.documents import select_texts
from hiremart.llm.repeats import remove_spans, spans_are_consistent
from tests.comparison import rows_of
from tests.llm.corpora import (
    Row,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    words_of,
)


def compute_expected_repeats(rows: list[Row], window: int) -> Counter:
    def extract_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in extract_ngrams(words_of(text))
    )
    expected = Counter()
    for doc_id, text in rows:
        words = words_of(text)
        starts = (
            start
            for start, ngram in enumerate(extract_ngrams(words))
            if ngram_counts[ngram] > 1
        )
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), deduped_text] += 1
    return expected


@pytest.mark.parametrize(
    ("session", "window"), [("spark", 1), ("spark", 9), ("cluster_like", 35)]
)
def test_matches_brute_force_ngram_counting(request, session, window):
    rng = random.Random(window)
    passages = [
        generate_words(rng, size)
        for size in (window - 1, window, window + 1, 80, 400)
        if size
    ]
    texts = [
        generate_words(rng, rng.randint(0, 40))
        + apply_random_edits(rng, rng.choice(passages), n % 2)
        + generate_words(rng, n % 7)
        for n in range(80)
    ]
    texts += [
        rng.choices("ab", k=300),
        passages[-2] * 3,
        list("abc" * 20)[: window + 3],
    ]
    rows = make_edge_case_rows() + [
        (n, rng.choice(" \n").join(words)) for n, words in enumerate(texts)
    ]
    result_rows = remove_repeats(
        documents(request.getfixturevalue(session), rows), window
    ).collect()
    actual = (
        (r.doc_id, r.n_words, r.n_removed, " ".join(words_of(r.text)))
        for r in result_rows
    )
    assert Counter(actual) == compute_expected_repeats(rows, window)


def test_compacts_paths_between_junctions_into_unitigs(spark):
    rows = [(1, " x\ta b c d e f g h\ny  z"), (2, "a b c d e f g h"), (3, "e f g h w")]
    results_by_id = {
        row.doc_id: row for row in remove_repeats(documents(spark, rows), 3).collect()
    }
    assert [span[:3] for span in results_by_id[1].spans] == [(1, 6, 2), (5, 4, 3)]
    assert [span.unitig for span in results_by_id[3].spans] == [
        results_by_id[1].spans[1].unitig
    ]
    assert [results_by_id[doc_id].text for doc_id in (1, 2, 3)] == [" x\ty  z", "", "w"]


def test_detects_span_key_collisions(spark):
    texts_df = select_texts(documents(spark, [(1, "a b c"), (2, "a\nb d")]))
    span_template = (
        "array(named_struct('start', 0L, 'n_words', {}L, 'unitig', 7L)) AS spans"
    )
    assert spans_are_consistent(
        remove_spans(texts_df, texts_df.selectExpr("origin", span_template.format(2)))
    )
    assert not spans_are_consistent(
        remove_spans(texts_df, texts_df.selectExpr("origin", span_template.format(3)))
    )


def test_empty_input(spark):
    assert rows_of(remove_repeats(documents(spark, []))) == []
