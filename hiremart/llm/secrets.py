"""Detect credentials in text using regex patterns and a conditional random field (CRF).

The CRF assigns a BIO (begin, inside, outside) tag to each alphanumeric token. Its features cover
the token's shape, its neighbours, the punctuation between them, and the inferred document type. It
detects secrets that the patterns miss, such as prefixed tokens without a cue, bearer tokens, and
passwords in connection strings. Scanning does not require a shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, list_parent_indices
from hiremart.llm.crf import BEGIN, INSIDE, OUTSIDE, emission_scores, fit_crf, viterbi
from hiremart.llm.documents import text_or_empty
from hiremart.llm.secret_examples import (
    BASE_PATTERNS,
    Span,
    find_base_spans,
    generate_example,
)
from hiremart.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    iter_chunk_slices,
    hash_spans,
    split_words,
)

TAGGED = "tagged"
KINDS = (*BASE_PATTERNS, TAGGED)

FEATURE_BITS = 18
SNIPPET_CHARS = 160

# One bit flag per byte class: lowercase, uppercase, digit and non-ASCII.
_DIGIT_FLAG = 4
_BYTE_CLASSES = bytes(
    (
        char.islower() + 2 * char.isupper() + _DIGIT_FLAG * char.isdigit()
        if char.isascii()
        else 8
    )
    for char in map(chr, range(256))
)
_LENGTH_CLASS = np.searchsorted(
    [2, 3, 5, 8, 12, 16, 20, 28], np.arange(29), side="right"
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretTagger:
    """CRF parameters: emission weights per hashed feature and tag, and tag transition weights."""

    weights: np.ndarray
    transitions: np.ndarray


def _token_shapes(words: TokenizedTexts) -> np.ndarray:
    """Encode each token's byte classes, length bucket and number of class changes."""
    classes = np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8)
    prev_class, next_class = classes[:-1], classes[1:]
    changes = np.flatnonzero(
        (prev_class != next_class) & (prev_class > 0) & (next_class > 0)
    )
    token_idx = np.searchsorted(words.end, changes)
    class_flags = classes[words.start].astype(np.int64)
    np.bitwise_or.at(class_flags, token_idx, next_class[changes])
    n_changes = np.minimum(np.bincount(token_idx, minlength=len(class_flags)), 7)
    length_bucket = _LENGTH_CLASS[
        np.minimum(words.end - words.start, len(_LENGTH_CLASS) - 1)
    ]
    return (class_flags | n_changes << 4 | length_bucket << 8).view(np.uint64)


def _document_type_features(words: TokenizedTexts, shapes: np.ndarray) -> np.ndarray:
    """Return, per token, its text's bucketed density of tokens with digits and of assignments."""
    equals_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("="))
    n_assignments = np.diff(np.searchsorted(equals_offsets, words.text_start))
    n_digit_tokens = np.diff(lengths_to_offsets(shapes & _DIGIT_FLAG > 0)[words.first])
    buckets = np.digitize(
        [n_digit_tokens, n_assignments] / np.maximum(words.counts, 1), [0.15, 0.4]
    )
    return np.repeat(3 * buckets[0] + buckets[1], words.counts).view(np.uint64)


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    """Return hashed feature indices with one row per template and one column per token."""
    has_tokens = words.counts > 0
    first_tokens = words.first[:-1][has_tokens]
    last_tokens = words.first[1:][has_tokens] - 1

    def shift(values: np.ndarray, step: int) -> np.ndarray:
        """Return the previous (step 1) or next (step -1) token's value, or 0 at text boundaries."""
        values = np.roll(values, step)
        values[first_tokens if step > 0 else last_tokens] = 0
        return values

    word = hash_spans(words.data.lower(), words.start, words.end)
    shape = _token_shapes(words)
    gap_start = np.maximum(np.roll(words.end, 1), words.start - 4)
    gap_start[first_tokens] = words.start[first_tokens] - 1
    gap = hash_spans(words.data, gap_start, words.start)
    prev_word = shift(word, 1)
    right_context = shift(gap + shape, -1)
    templates = (
        shape,
        shape + gap,
        shape + prev_word,
        shape + shift(prev_word, 1),
        shape + (shift(shape, 1) << 16) + gap,
        (shape << 16) + right_context,
        shape + (_document_type_features(words, shape) << 16),
        word,
        word + right_context,
        prev_word + gap,
        shift(word + gap, -1),
    )
    features = np.empty((len(templates), len(word)), np.int64)
    for template_idx, keys in enumerate(templates):
        features[template_idx] = (keys + (template_idx << 32)) * GOLDEN_RATIO_64 >> (
            64 - FEATURE_BITS
        )
    return features


def _build_tags(
    words: TokenizedTexts, examples: list[tuple[str, list[Span]]]
) -> np.ndarray:
    tags = np.full(len(words.start), OUTSIDE)
    for text_offset, (text, spans) in zip(words.text_start, examples):
        for _, start, end in spans:
            first = np.searchsorted(
                words.end, text_offset + len(text[:start].encode()), side="right"
            )
            stop = np.searchsorted(words.start, text_offset + len(text[:end].encode()))
            tags[first:stop] = INSIDE
            tags[first : min(first + 1, stop)] = BEGIN
    return tags


def fit_secret_tagger(
    docs: DataFrame, n_examples: int = 6000, seed: int = 0
) -> SecretTagger:
    """Fit the CRF on ``n_examples`` short examples generated from a seeded sample of ``docs``.

    The snippets represent ordinary text in this corpus and are reused if there are fewer than
    ``n_examples``. If there are none, the model is trained on the injected strings alone.
    """
    text = text_or_empty()
    sample_hash = F.xxhash64(F.lit(seed), text)
    start = (
        F.pmod(sample_hash, F.greatest(F.length(text) - SNIPPET_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    snippets = docs.select(sample_hash, F.substring(text, start, SNIPPET_CHARS)).toDF(
        "draw", "text"
    )
    sampled = [
        row.text for row in snippets.distinct().orderBy("draw", "text").take(n_examples)
    ]

    rng = random.Random(seed)
    examples = [
        generate_example(snippet, rng)
        for snippet in islice(cycle(sampled or [""]), n_examples)
    ]
    words = split_words(pa.array([text for text, _ in examples]), LETTERS_AND_DIGITS)
    features = _extract_features(words)
    tags = _build_tags(words, examples)
    return SecretTagger(
        *fit_crf(features, tags, words.counts, 2**FEATURE_BITS, seed=seed)
    )


def _predict_spans(
    texts: pa.Array, tagger: SecretTagger
) -> Iterator[tuple[int, int, int]]:
    """Return (text index, start, end) for each secret on the CRF's Viterbi path."""
    words = split_words(texts, LETTERS_AND_DIGITS)
    first_tokens = words.first[:-1][words.counts > 0]
    tags = viterbi(
        emission_scores(tagger.weights, _extract_features(words)),
        tagger.transitions,
        first_tokens,
    )
    is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
    is_continuation[first_tokens] = False
    start_tokens = np.flatnonzero((tags != OUTSIDE) & ~is_continuation)
    end_tokens = np.flatnonzero((tags != OUTSIDE) & ~np.roll(is_continuation, -1))

    # Convert byte offsets to code point offsets by excluding UTF-8 continuation bytes (10xxxxxx).
    continuation_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 2)
    text_idx = list_parent_indices(words.counts)[start_tokens]
    byte_offsets = np.stack(
        [words.text_start[text_idx], words.start[start_tokens], words.end[end_tokens]]
    )
    text_start, start, end = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    return zip(
        text_idx.tolist(), (start - text_start).tolist(), (end - text_start).tolist()
    )


def _scan_texts(texts: pa.Array, tagger: SecretTagger) -> list[list[Span]]:
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, _) in BASE_PATTERNS.items():
        # Prefilter with Arrow, which finds matching texts quickly but not every match position.
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            spans[row] += find_base_spans(texts[row].as_py(), [kind])
    covered = {
        row: {offset for _, *span in row_spans for offset in range(*span)}
        for row, row_spans in enumerate(spans)
    }
    for row, start, end in _predict_spans(texts, tagger):
        if not covered[row].issuperset(range(start, end)):
            spans[row].append((TAGGED, start, end))
    return [
        sorted(row_spans, key=lambda span: (span[1], KINDS.index(span[0])))
        for row_spans in spans
    ]


def find_secrets(
    docs: DataFrame, tagger: SecretTagger, column: str = "secrets"
) -> DataFrame:
    """Scan each full ``text`` in ``docs`` and add a column of secret spans (kind, start, end).

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then by ``KINDS`` order. Every base pattern match is reported in full, with assignments starting
    at the keyword. A ``tagged`` span is added for each CRF prediction those matches do not fully
    cover. Null or empty text has no spans. All rows are preserved, including duplicates, and an
    existing ``column`` is replaced.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (tagger.weights, tagger.transitions)
    )

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        results = (
            _scan_texts(texts[chunk], SecretTagger(*broadcast_params.value))
            for chunk in iter_chunk_slices(texts)
        )
        return pa.array(
            [spans for chunk_spans in results for spans in chunk_spans], _SPANS_TYPE
        )

    # Mark the UDF nondeterministic, or Catalyst runs it once for a filter and again for the result.
    return docs.withColumn(column, scan.asNondeterministic()(text_or_empty()))
