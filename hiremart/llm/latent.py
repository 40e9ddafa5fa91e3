"""Sparse TF-IDF representation of passages, and a distributed randomised SVD of sparse rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hiremart.llm.arrays import (
    distinct,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
)
from hiremart.llm.tasks import Batches, map_batches, map_groups, use_small_batches
from hiremart.sources.scratch import brief_scratch

ROWS = "terms array<bigint>, values array<float>"

# Extra dimensions beyond the target rank, which improve the accuracy of the leading ones.
OVERSAMPLING = 8
# Partial products are summed in bands of this many terms.
_BAND = 512
# Approximate entries per multiplication chunk, sized so that their dense rows fit in the CPU cache.
_ENTRIES = 768

# Cells in the lower triangle of A^T A are indexed in row-major order and shuffled in strips of
# this size. A strip stores only its non-zero cells.
_STRIP = 2**14
_STRIPS = "strip bigint, cells binary"
_CELL = np.dtype([("place", "<u2"), ("value", "<f4")])
# Each task accumulates this many cells, covering the most frequent terms, in a dense 64 MB array.
_DENSE_CELLS = 2**23
# Products for all other cells are buffered, and flushed whenever the buffer reaches this size.
_LISTED_CELLS = 2**19


def _triangular_offset(terms: np.ndarray | int) -> np.ndarray | int:
    return terms * (terms + 1) // 2


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like sparse matrix. Row i has ``lengths[i]`` entries, and rows are stored contiguously.

    If ``values`` is None, every entry is 1.
    """

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray | None = None

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by the matrix ``dense``, batching rows of equal length."""
        order = np.argsort(self.lengths, kind="stable")
        offsets = lengths_to_offsets(self.lengths)
        entries = ranges(offsets[order], self.lengths[order])
        columns = self.columns[entries]
        values = (
            np.ones(len(entries), dense.dtype)
            if self.values is None
            else self.values[entries]
        )
        product = np.zeros((len(order), dense.shape[1]), dense.dtype)
        lengths, group_starts = np.unique(self.lengths[order], return_index=True)
        cursor = 0
        for length, rows in zip(lengths.tolist(), np.split(order, group_starts[1:])):
            chunk_size = _ENTRIES // max(length, 1) + 1
            for start in range(0, len(rows) if length else 0, chunk_size):
                chunk = rows[start : start + chunk_size]
                span = slice(cursor, cursor + len(chunk) * length)
                dense_rows = dense.take(columns[span].reshape(-1, length), axis=0)
                product[chunk] = np.matmul(
                    values[span].reshape(-1, 1, length), dense_rows
                )[:, 0]
                cursor = span.stop
        return product

    def transposed(self, n_columns: int) -> SparseRows:
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(n_columns)), kind="stable"
        )
        lengths = np.bincount(self.columns, minlength=n_columns)
        return SparseRows(
            lengths, list_parent_indices(self.lengths)[order], self.values[order]
        )

    def pair_products(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield A^T A cell indices and these rows' contributions. No row may repeat a column."""
        offsets = lengths_to_offsets(self.lengths)[:-1]
        for length in distinct(self.lengths).tolist():
            starts = offsets[self.lengths == length, None]
            entries = (
                starts + np.argsort(self.columns[starts + np.arange(length)])
            ).T.copy()
            columns = self.columns[entries]
            values = self.values[entries].astype(np.float64)
            for i, row_offset in enumerate(_triangular_offset(columns)):
                yield (row_offset + columns[: i + 1]).ravel(), (
                    values[i] * values[: i + 1]
                ).ravel()

    def to_arrow(self, scale: float = 1.0) -> pa.RecordBatch:
        arrays = {"terms": self.columns, "values": self.values * np.float32(scale)}
        return pa.record_batch(
            {name: build_list_array(arrays[name], self.lengths) for name in arrays}
        )


@dataclass(frozen=True)
class Passages:
    """The source ``text`` index, starting word offset and distinct terms of each passage."""

    text: np.ndarray
    start: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray

    def norms(self, idf: np.ndarray) -> np.ndarray:
        squared_norms = np.bincount(
            list_parent_indices(self.lengths), idf[self.terms] ** 2, len(self.lengths)
        )
        return np.sqrt(np.maximum(squared_norms, 1e-9)).astype(np.float32)

    def weighted(self, idf: np.ndarray) -> SparseRows:
        """Return L2-normalised TF-IDF rows, using binary TF so repeated words don't dominate."""
        values = idf[self.terms] / np.repeat(self.norms(idf), self.lengths)
        return SparseRows(self.lengths, self.terms, values.astype(np.float32))


def split_passages(terms: np.ndarray, counts: np.ndarray, width: int) -> Passages:
    """Split texts of ``counts`` words into passages of ``width`` words with 50% overlap.

    ``terms`` holds the term id of each word, or -1 for an out-of-vocabulary word.
    """
    stride = width // 2
    passage_counts = np.maximum(-(-counts // stride) - 1, counts > 0)
    text_ids = list_parent_indices(passage_counts)
    word_offsets = ranges(0, passage_counts) * stride
    starts = lengths_to_offsets(counts)[text_ids] + word_offsets
    known_offsets = lengths_to_offsets(terms >= 0)
    known_starts = known_offsets[starts]
    n_known = (
        known_offsets[starts + np.minimum(counts[text_ids] - word_offsets, 2 * stride)]
        - known_starts
    )
    entries = distinct(
        list_parent_indices(n_known) << 32
        | terms[terms >= 0][ranges(known_starts, n_known)]
    )
    lengths = np.bincount(entries >> 32, minlength=len(text_ids))
    return Passages(text_ids, starts, lengths, entries & (2**32 - 1))


def _serialize_bands(matrix: np.ndarray, first: int = 0) -> pa.RecordBatch:
    starts = range(0, len(matrix), _BAND)
    cells = [
        matrix[start : start + _BAND].astype(np.float32).tobytes() for start in starts
    ]
    return pa.record_batch(
        {"band": [first + start for start in starts], "cells": cells}
    )


def _deserialize_bands(bands: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(cells, np.float32) for cells in bands["cells"].to_pylist()]


def _serialize_strips(cells: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Serialize ascending indices ``cells`` and their ``values`` using the ``_STRIPS`` schema."""
    packed = np.empty(len(cells), _CELL)
    strip_ids = cells // _STRIP
    packed["place"], packed["value"] = cells - strip_ids * _STRIP, values
    starts = np.flatnonzero(np.diff(strip_ids, prepend=-1))
    payloads = pa.array(
        [part.tobytes() for part in np.split(packed, starts)[1:]], pa.binary()
    )
    return pa.record_batch({"strip": strip_ids[starts], "cells": payloads})


def _deserialize_strips(batch: pa.RecordBatch) -> list[tuple[int, np.ndarray]]:
    return [
        (row["strip"], np.frombuffer(row["cells"], _CELL)) for row in batch.to_pylist()
    ]


def _sum_products(products: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    cells, values = map(np.concatenate, zip(*products))
    cells, inverse = np.unique(cells, return_inverse=True)
    return _serialize_strips(cells, np.bincount(inverse, values))


def _compute_gram_matrix(
    rows: DataFrame, term_to_column: np.ndarray, at_once: int
) -> DataFrame:
    """Compute A^T A as ``_STRIPS``; A is ``rows`` with term i in column ``term_to_column[i]``."""
    n_cells = _triangular_offset(len(term_to_column))
    max_buffered = _LISTED_CELLS
    n_dense = min(n_cells, _DENSE_CELLS)

    def iter_products(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in (
            b[i : i + at_once] for b in batches for i in range(0, len(b), at_once)
        ):
            (terms, lengths), (values, _) = flatten_lists(
                batch["terms"]
            ), flatten_lists(batch["values"])
            yield from SparseRows(
                lengths, term_to_column[terms], values
            ).pair_products()

    def compute_partial_sums(batches: Batches) -> Batches:
        dense = np.zeros(n_dense)
        buffer = []
        n_buffered = 0
        for cells, values in iter_products(batches):
            if n_dense < n_cells and (is_sparse := cells >= n_dense).any():
                buffer.append((cells[is_sparse], values[is_sparse]))
                n_buffered += np.count_nonzero(is_sparse)
                cells = cells[~is_sparse]
                values = values[~is_sparse]
            np.add.at(dense, cells, values)
            if n_buffered >= max_buffered:
                yield _sum_products(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield _sum_products(buffer)
        for start in range(0, n_dense, max_buffered):
            cells = start + np.flatnonzero(dense[start : start + max_buffered] != 0)
            if len(cells):
                yield _serialize_strips(cells, dense[cells])

    def merge_partial_sums(batches: Batches) -> Batches:
        sorted_partials = (
            partial for batch in batches for partial in _deserialize_strips(batch)
        )
        for strip_id, partials in groupby(sorted_partials, itemgetter(0)):
            total = np.zeros(_STRIP)
            for _, partial in partials:
                total += np.bincount(partial["place"], partial["value"], _STRIP)
            yield _serialize_strips(
                strip_id * _STRIP + np.flatnonzero(total), total[total != 0]
            )

    # Every task contributes to a strip, so stream the partial sums instead of loading a whole group.
    partials = map_batches(rows, compute_partial_sums, _STRIPS).repartition("strip")
    return map_batches(
        partials.sortWithinPartitions("strip"), merge_partial_sums, _STRIPS
    )


def _build_half_matrix(strips: pa.RecordBatch, n_terms: int) -> SparseRows:
    """Build the lower triangle L with its diagonal halved, so that L + L^T is the full matrix."""
    parts = _deserialize_strips(strips.sort_by("strip"))
    cells = np.concatenate(
        [part["place"].astype(np.int64) + strip_id * _STRIP for strip_id, part in parts]
    )
    values = np.concatenate([part["value"] for _, part in parts])
    lengths = np.diff(
        np.searchsorted(cells, _triangular_offset(np.arange(n_terms + 1)))
    )
    row_indices = list_parent_indices(lengths)
    columns = cells - _triangular_offset(row_indices)
    values[columns == row_indices] /= 2
    return SparseRows(lengths, columns, values)


def _multiply_gram(gram: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Multiply A^T A, stored as strips in ``gram``, by ``basis``, summing per-task products."""
    broadcast_basis = gram.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(basis, np.float32)
    )

    def compute_partial_product(batches: Batches) -> Batches:
        total = np.zeros(broadcast_basis.value.shape)
        for batch in filter(len, batches):
            lower = _build_half_matrix(batch, len(total))
            total += lower.times(broadcast_basis.value)
            total += lower.transposed(len(total)).times(broadcast_basis.value)
        if total.any():
            yield _serialize_bands(total)

    def sum_band(partials: pa.Table) -> pa.Table:
        band = np.sum(_deserialize_bands(partials), axis=0, dtype=np.float64)
        return pa.table(_serialize_bands(band[None], partials["band"][0].as_py()))

    schema = "band bigint, cells binary"
    bands = map_groups(
        map_batches(gram, compute_partial_product, schema), "band", sum_band, schema
    )
    return np.concatenate(_deserialize_bands(bands.toArrow().sort_by("band"))).reshape(
        basis.shape
    )


def randomised_svd(
    rows: DataFrame,
    n_terms: int,
    rank: int,
    power_steps: int = 2,
    seed: int = 0,
    at_once: int = 50_000,
    counts: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of a matrix stored as ``ROWS``.

    Uses subspace iteration from a random start (Halko, Martinsson and Tropp, "Finding Structure
    with Randomness", 2011). Only matrices of ``n_terms`` by about ``rank`` reach the driver.

    The rows are scanned once, in batches of at most ``at_once``, to compute the Gram matrix A^T A.
    Each iteration multiplies by that matrix, whose size is bounded by the vocabulary regardless of
    the row count. The cost per row is quadratic in its length, which suits short passages. The
    optional ``counts`` (rows containing each term) let tasks pre-aggregate the most frequent pairs
    before the shuffle; they don't affect the result.
    """
    width = min(rank + OVERSAMPLING, n_terms)
    sketch = np.random.default_rng(seed).standard_normal((n_terms, width))
    order = np.arange(n_terms) if counts is None else np.argsort(-counts, kind="stable")
    term_to_column = np.argsort(order)
    with use_small_batches(rows.sparkSession), brief_scratch(
        rows.sparkSession
    ) as materialize_temp:
        gram = materialize_temp(_compute_gram_matrix(rows, term_to_column, at_once))
        for _ in range(power_steps + 1):
            basis = np.linalg.qr(sketch.astype(np.float64)).Q
            sketch = _multiply_gram(gram, basis[order])[term_to_column]
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    top_indices = np.argsort(-eigenvalues)[:rank]
    singular_values = np.sqrt(np.maximum(eigenvalues[top_indices], 0))
    return singular_values, np.ascontiguousarray(
        basis @ eigenvectors[:, top_indices], np.float32
    )
