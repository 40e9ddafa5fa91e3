"""Remove repeated passages by compacting the corpus's De Bruijn graph.

Each window of k words is an **edge** from its first k - 1 words to its last k - 1, and each
document is a walk. A repeated passage is a path of edges that are traversed more than once.

1. Split walks into **runs** of edges that share a minimizer, as in BCALM 2 (Chikhi, Limasset and
   Medvedev, 2016). Equal edges have equal minimizers, so a run with a unique minimizer contains no
   repeats. This filters out most of a corpus at a cost of one row per dozen words.
2. If all runs of a minimizer are identical, they already form a nonbranching path. Explode the
   other runs into edges, and join each edge to its occurrence count and a flag for whether the
   graph branches after it.
3. Merge a walk's repeated segments between two junctions into a **unitig**, as in TwoPaCo (Minkin,
   Pham and Medvedev, 2017). This takes one step regardless of path length.
4. Reread the words at every source position of a unitig and verify that they match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremart.llm.arrays import (
    chain,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
)
from hiremart.llm.documents import ORIGIN_TYPE, prefiltered_join, select_texts
from hiremart.llm.words import (
    TokenizedTexts,
    chunk_batches,
    reduce_windows,
    split_words,
)
from hiremart.operators.joins import lookup, split_by_key_bitmap
from hiremart.sources.scratch import Materialize, brief_scratch, materialize

Batches = Iterator[pa.RecordBatch]

# The final verification detects 64-bit hash collisions, and the job then retries with a new seed.
MAX_ATTEMPTS = 3


def _compute_edge_keys(
    words: TokenizedTexts, keys: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's key and the next word's key (0 at end of text), by start position."""
    next_keys = np.append(keys, np.uint64(0))
    next_keys[words.first] = 0
    return reduce_windows(keys, window), next_keys[window:]


def _build_minimizer_runs(texts: DataFrame, window: int, seed: int) -> DataFrame:
    """Return one row per run with its position, ``minimizer`` and a hash of its whole ``path``."""
    ngram_size = window // 3 + 1

    def split_into_runs(batches: Batches) -> Batches:
        for batch in chunk_batches(batches):
            words = split_words(batch["text"])
            keys, (window_starts, window_counts) = words.keys(seed), words.windows(
                window
            )
            ngram_keys = reduce_windows(keys, ngram_size)
            minimizer = reduce_windows(ngram_keys, window - ngram_size + 1, np.minimum)[
                window_starts
            ]
            # Also end a run when its minimizer leaves the window, so it has no duplicate edges.
            text_idx = list_parent_indices(window_counts)
            is_run_start = np.ones(len(window_starts), bool)
            is_run_start[1:] = (minimizer[1:] != minimizer[:-1]) | (
                ngram_keys[window_starts] == minimizer
            )[:-1]
            is_run_start[1:] |= text_idx[1:] != text_idx[:-1]
            run_starts = np.flatnonzero(is_run_start)
            path_keys = np.add.reduceat(
                chain(*_compute_edge_keys(words, keys, window))[window_starts],
                run_starts,
            )
            yield pa.record_batch(
                {
                    "origin": batch["origin"].take(text_idx[run_starts]),
                    "start": window_starts[run_starts]
                    - words.first[text_idx[run_starts]],
                    "edges": np.diff(run_starts, append=len(window_starts)),
                    "minimizer": minimizer[run_starts].view(np.int64),
                    "path": path_keys.view(np.int64),
                }
            )

    columns = "start bigint, edges bigint, minimizer bigint, path bigint"
    return texts.mapInArrow(split_into_runs, f"origin {ORIGIN_TYPE}, {columns}")


def _opened(texts: DataFrame, runs: DataFrame, window: int, seed: int) -> DataFrame:
    """Explode ``runs``, given as arrays of ``starts`` and ``lengths``, into one row per edge."""

    def explode_runs(batches: Batches) -> Batches:
        for batch in chunk_batches(batches):
            words = split_words(batch["text"])
            (run_starts, n_runs), (lengths, _) = flatten_lists(
                batch["starts"]
            ), flatten_lists(batch["lengths"])
            text_idx = np.repeat(list_parent_indices(n_runs), lengths)
            edge_starts = ranges(run_starts, lengths)
            edge_keys, next_keys = _compute_edge_keys(words, words.keys(seed), window)
            yield pa.record_batch(
                {
                    "origin": batch["origin"].take(text_idx),
                    "start": edge_starts,
                    "path": edge_keys[words.first[text_idx] + edge_starts].view(
                        np.int64
                    ),
                    "following": next_keys[words.first[text_idx] + edge_starts].view(
                        np.int64
                    ),
                }
            )

    columns = "start bigint, path bigint, following bigint"
    return prefiltered_join(texts, runs).mapInArrow(
        explode_runs, f"origin {ORIGIN_TYPE}, {columns}"
    )


def _filter_repeated_keys(
    df: DataFrame, key: str, value_col: str, materialize_temp: Materialize
) -> DataFrame:
    """Keep rows with duplicate keys, adding ``copies`` and whether ``value_col`` ``varies``."""
    aggregations = F.count("*").alias("copies"), (
        F.min(value_col) != F.max(value_col)
    ).alias("varies")
    repeated_keys = materialize_temp(
        df.groupBy(key).agg(*aggregations).filter("copies > 1")
    )
    candidates, _ = split_by_key_bitmap(df, repeated_keys.select(key))
    return lookup(
        candidates, repeated_keys, key, spread_by=["origin", "start"], sample_from=df
    )


def _find_repeated_pieces(
    texts: DataFrame, window: int, seed: int, materialize_temp: Materialize
) -> DataFrame:
    """Return nonbranching walk segments that together cover every repeated edge."""
    runs = materialize_temp(
        _filter_repeated_keys(
            materialize_temp(_build_minimizer_runs(texts, window, seed)),
            "minimizer",
            "path",
            materialize_temp,
        )
    )
    ambiguous_runs = runs.filter("varies").groupBy("origin")
    ambiguous_runs = ambiguous_runs.agg(
        F.collect_set(F.struct("start", "edges")).alias("runs")
    )
    run_ranges = materialize_temp(
        ambiguous_runs.selectExpr(
            "origin", "runs.start AS starts", "runs.edges AS lengths"
        )
    )
    edges = _filter_repeated_keys(
        materialize_temp(_opened(texts, run_ranges, window, seed)),
        "path",
        "following",
        materialize_temp,
    )
    columns = "origin", "start", "edges", "path", "copies", "varies AS forks"
    edge_segments = edges.withColumn("edges", F.lit(1)).selectExpr(*columns)
    return runs.filter("NOT varies").selectExpr(*columns).unionByName(edge_segments)


def _compact_unitigs(segments: DataFrame, window: int) -> DataFrame:
    """Merge segments into unitig ``spans`` per origin, keying each unitig by its first segment."""
    # Adjacent segments have the same copy count if no walk branches off or merges in between them.
    walk_window = Window.partitionBy("origin").orderBy("start")
    previous = F.lag(F.expr("struct(start + edges AS start, copies, forks)")).over(
        walk_window
    )
    is_continuation = previous.eqNullSafe(
        F.expr("struct(start, copies, false AS forks)")
    )
    heads = segments.distinct().withColumn(
        "head", F.when(~is_continuation, F.col("start"))
    )
    spans = (
        heads.withColumn("head", F.max("head").over(walk_window))
        .groupBy("origin", "head", "copies")
        .agg(
            (F.sum("edges") + window - 1).alias("n_words"),
            F.min_by("path", "start").alias("unitig"),
        )
    )
    span = F.struct(F.col("head").alias("start"), "n_words", "copies", "unitig")
    return spans.groupBy("origin").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def _remove_words(words: TokenizedTexts, remove_mask: np.ndarray) -> list[bytes]:
    """Return each text without the words in ``remove_mask`` and their trailing whitespace."""
    text_end = words.text_start[1:] - 1
    stop = np.minimum(
        np.append(words.start[1:], len(words.data)),
        text_end[list_parent_indices(words.counts)],
    )
    deltas = np.zeros(len(words.data), np.int8)
    deltas[words.start[remove_mask]] += 1
    deltas[stop[remove_mask]] -= 1
    keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
    data = np.frombuffer(words.data, np.uint8)
    return [
        data[start:end][keep_mask[start:end]].tobytes()
        for start, end in zip(words.text_start, text_end)
    ]


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from ``texts`` and add ``digests``, the SHA-256 of each span's words."""

    def remove_from_batches(batches: Batches) -> Batches:
        for batch in chunk_batches(batches):
            words, flat_spans = split_words(batch["text"]), batch["spans"].flatten()
            n_spans = np.asarray(batch["spans"].value_lengths())
            span_starts = (
                words.first[list_parent_indices(n_spans)]
                + flat_spans.field("start").to_numpy()
            )
            span_ends = span_starts + flat_spans.field("n_words").to_numpy()
            size = len(words.start) + 1
            coverage = np.cumsum(
                np.bincount(span_starts, None, size)
                - np.bincount(span_ends, None, size)
            )
            digests = [
                hashlib.sha256(b" ".join(words.data[start:end].split())).digest()
                for start, end in zip(
                    words.start[span_starts].tolist(), words.end[span_ends - 1].tolist()
                )
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["origin"].field("doc_id"),
                    "text": pa.array(
                        _remove_words(words, coverage[:-1] > 0), pa.binary()
                    ),
                    "n_words": words.counts,
                    "n_removed": np.diff(lengths_to_offsets(coverage > 0)[words.first]),
                    "spans": batch["spans"],
                    "digests": build_list_array(
                        pa.array(digests, pa.binary()), n_spans
                    ),
                }
            )

    joined = texts.join(spans, "origin", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    schema = "doc_id bigint, text binary, n_words bigint, n_removed bigint"
    schema += f", spans {dict(joined.dtypes)['spans']}, digests array<binary>"
    return joined.mapInArrow(remove_from_batches, schema).withColumn(
        "text", F.col("text").cast("string")
    )


def spans_are_consistent(result: DataFrame) -> bool:
    """Return whether all spans of each unitig had the same words in a ``remove_spans`` result."""
    digests = result.selectExpr(
        "inline(arrays_zip(spans.unitig, digests)) AS (unitig, digest)"
    )
    return digests.distinct().groupBy("unitig").count().filter("count > 1").count() == 0


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    repeats within a document. Returns one row per input row with ``doc_id``, the remaining ``text``
    (spacing preserved), ``n_words``, ``n_removed`` and ``spans`` (start, n_words, copies, unitig).

    Null text is treated as empty, and texts shorter than the window are unchanged. Duplicate rows
    count as repeats, and IDs may be null or non-unique. Other columns are ignored.
    """
    texts = select_texts(docs)
    for seed in range(MAX_ATTEMPTS):
        with brief_scratch(docs.sparkSession) as materialize_spans:
            with brief_scratch(docs.sparkSession) as materialize_temp:
                segments = _find_repeated_pieces(texts, window, seed, materialize_temp)
                spans = materialize_spans(_compact_unitigs(segments, window))
            result = materialize(remove_spans(texts, spans))
        if spans_are_consistent(result):
            return result.drop("digests")
    raise RuntimeError(
        "Repeated spans differ in their words. Did the input change meanwhile?"
    )
