"""End-to-end pipeline tests on a synthetic corpus with a case injected for each stage."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import rows_of
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    table,
    words_of,
)


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items) -> str:
    source_col = F.expr(
        "CASE pmod(doc_id, 3) WHEN 0 THEN 'books' WHEN 1 THEN 'web' END"
    )
    tables = {
        "documents": documents(spark, rows).withColumn("source", source_col),
        "labels": table(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": table(spark, benchmark_items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(15)
    clean_texts = [" ".join(generate_words(rng, 80)) for _ in range(200)]
    item = " ".join(generate_words(rng, 30))
    toxic_texts = {
        n: " ".join([*generate_words(rng, 40), "grobnik"]) for n in range(200, 260)
    }
    injected_rows = [
        (300, clean_texts[0].replace("a", "A")),
        (301, f"{clean_texts[1]} more"),
        (302, f"see {item}"),
    ]
    rows = [
        *enumerate(clean_texts),
        *toxic_texts.items(),
        *injected_rows,
        *make_edge_case_rows(),
    ]
    labels = [(n, int(n in toxic_texts)) for n in range(250)]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels, [(0, item)])

    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_ids_by_stage = [list(toxic_texts), [0, -2, -5, -11, None], [301], [302]]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        input_rows, docs_df = Counter(rows_of(docs_df)), spark.read.parquet(
            f"{corpus_dir}/{name}"
        )
        dropped_rows = input_rows - Counter(rows_of(docs_df))
        assert Counter(row[0] for row in dropped_rows.elements()) == Counter(expected)
        assert docs_df.count() == input_rows.total() - len(expected)

    docs_df = docs_df.filter("doc_id > 0")
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, corpus_dir)
    word_counts = [
        sum(len(words_of(text)) for (text,) in rows_of(df, "text"))
        for df in (docs_df, mixed_df)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=120)
    assert set(rows_of(mixed_df, "copy")) == {(0,), (1,)}


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, [], [], [])
    )
    assert result_df.collect() == [] and result_df.columns[-2:] == ["copy", "drawn_for"]
