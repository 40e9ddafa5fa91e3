"""Tests for queries on the sample corpus, checked against reference SQL or expected properties."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from hiremart.llm import queries, sql
from tests.comparison import assert_matches_sql, rows_of, sql_rows

QUERIES_WITH_SQL = [
    "repeated_passages",
    "url_verdicts",
    "exact_copies",
    "near_copy_groups",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_sample, name):
    result_df = getattr(queries, name)(spark, medium_sample)
    assert_matches_sql(result_df, getattr(sql, name.upper()), medium_sample)


def test_toxicity_accuracy_on_held_out_labels(spark, medium_sample):
    labels = dict(sql_rows("SELECT doc_id, toxic FROM labels", medium_sample))
    rows = queries.toxicity_scores(spark, medium_sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(is_correct) > 0.93 * len(is_correct)


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, medium_sample
):
    exact_match_sql = "SELECT d.doc_id FROM documents d SEMI JOIN benchmark b ON contains(d.text, b.text)"
    expected = set(sql_rows(exact_match_sql, medium_sample))
    leaks_df = queries.benchmark_leaks(spark, medium_sample)
    actual = set(rows_of(leaks_df.filter("contaminated"), "doc_id"))
    assert expected <= actual and len(actual) <= 1.15 * len(expected)


def test_secret_counts_and_digests_match_reported_spans(spark, medium_sample):
    rows = queries.secret_spans(spark, medium_sample).collect()
    for row in rows:
        base_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("tagged")
        ]
        assert len(base_spans) == row.n_assign + row.n_access + row.n_hex
        assert (
            hashlib.sha256(",".join(base_spans).encode()).hexdigest() == row.base_sha256
        )
    assert 0 < sum(bool(row.spans) for row in rows) < 0.1 * len(rows)


def test_each_source_is_within_half_a_document_of_target(spark, medium_sample):
    mixed_df = queries.mixed_sources(spark, medium_sample)
    assert mixed_df.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
    source_stats = spark.sql(
        """SELECT source, source_size, target, sum(taken) AS taken, max(size) AS longest
        FROM {mixed} GROUP BY ALL ORDER BY source""",
        mixed=mixed_df,
    ).collect()
    total_size = sum(s.source_size for s in source_stats)
    assert sum(s.target for s in source_stats) == pytest.approx(1.5 * total_size)
    target_per_weight = max(
        s.target / (5, 2, 1)[index % 3] for index, s in enumerate(source_stats)
    )
    for index, s in enumerate(source_stats):
        assert s.target == pytest.approx(
            min(target_per_weight * (5, 2, 1)[index % 3], 2 * s.source_size)
        )
        assert abs(s.taken - s.target) <= s.longest / 2 + 1


def test_language_model_beats_baseline_on_held_out_documents(spark, medium_sample):
    held_out_df = queries.language_scores(spark, medium_sample).filter("held_out")
    score, base_score = held_out_df.selectExpr("sum(score)", "sum(base_score)").first()
    assert base_score < score < 0
