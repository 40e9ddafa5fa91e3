"""Tests for word tokenization and hashing on Arrow buffers against a regex reference."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiremart.llm.words import (
    fold_case,
    reduce_windows,
    iter_chunk_slices,
    split_words,
    word_count,
)
from tests.comparison import assert_rows
from tests.llm.corpora import documents, normalize_case, make_edge_case_rows, words_of

TEXTS = st.lists(st.none() | st.text("aAb\0é😀 \n\x0b\x1c", max_size=40), max_size=8)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_hash_keys_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:], fold=True)
    tokens = [
        words.data[start:end].decode() for start, end in zip(words.start, words.end)
    ]
    assert [tokens[start:end] for start, end in pairwise(words.first)] == [
        words_of(normalize_case(t)) for t in texts
    ]
    keys = words.keys().tolist()
    assert len(set(zip(tokens, keys))) == len(set(tokens)) == len(set(keys))


def test_long_word_hashes_depend_on_block_order_and_length():
    word = "a" * 8 + "b" * 8 + "c" * 8
    reordered = "a" * 8 + "c" * 8 + "b" * 8
    assert len(set(split_words(pa.array([word, reordered, word + "\0"])).keys())) == 3


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_window_minimum(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert reduce_windows(np.array(values), width, np.minimum).tolist() == expected


@settings(database=None, deadline=None)
@given(TEXTS)
def test_chunk_slices_cover_each_text_exactly_once(texts):
    assert [
        t
        for chunk in iter_chunk_slices(pa.array(texts, pa.string()), 30)
        for t in texts[chunk]
    ] == texts


def test_column_expressions_match_python_reference(spark):
    actual_df = documents(spark, make_edge_case_rows()).select(
        fold_case(F.col("text")), word_count(F.col("text"))
    )
    assert_rows(
        actual_df,
        [
            (text and normalize_case(text), len(words_of(text)))
            for _, text in make_edge_case_rows()
        ],
    )
