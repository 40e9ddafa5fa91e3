"""Shingle sets, MinHash signatures and the inverted-index similarity join within one cell."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from hiremart.llm.arrays import (
    chain,
    distinct,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
    find_duplicates,
)
from hiremart.llm.words import reduce_windows, split_words

# Maximum number of shingles permuted at a time, regardless of text length.
_SHINGLE_BATCH_SIZE = 1024

EDGE_SCHEMA = "a bigint, b bigint"


@dataclass(frozen=True)
class Resemblance:
    """MinHash settings. Texts match if their shingle Jaccard similarity is at least ``threshold``.

    ``coordinates`` is the signature length. A pair exactly at the threshold has too few collisions
    with probability at most ``miss_rate``; false negatives are far rarer for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6

    @property
    def min_collisions(self) -> int:
        n, p = self.coordinates, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(probability <= self.miss_rate for probability in cdf), 1)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted shingle hashes. A text with too few words is one shingle."""
        words = split_words(texts, fold=True)
        width = self.shingle_words
        word_hashes = words.keys()
        shingles = reduce_windows(word_hashes, width)
        shingle_sets = []
        for start, stop in pairwise(words.first.tolist()):
            if stop - start >= width:
                shingle_sets.append(distinct(shingles[start : stop - width + 1]))
            else:
                shingle_sets.append(
                    chain(
                        reduce_windows(word_hashes[start:stop], stop - start),
                        stop - start,
                    )
                )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature, hashing each (coordinate, value) pair to a key."""
        multipliers = mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1
        min_hashes = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    multipliers[:, None] * shingles[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(row, permuted.min(axis=1), out=row)
        return chain(min_hashes, multipliers).view(np.int64)


class _ShingleSets:
    """The shingle sets of a cell, excluding shingles that occur in only one row."""

    def __init__(self, column: pa.ChunkedArray, threshold: float) -> None:
        shingles, self.sizes = flatten_lists(column)
        shared_shingles = find_duplicates(shingles)
        shingle_ids = pd.Index(shared_shingles).get_indexer(shingles)
        is_shared = shingle_ids >= 0
        self.offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(self.sizes)]
        self.shared, self.n_shared = shingle_ids[is_shared], np.diff(self.offsets)
        self.marks = np.zeros(len(shared_shingles), bool)
        self.least = Fraction(threshold).limit_denominator(10**6)

    def _enough(
        self, row: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        union = self.sizes[row] + self.sizes[candidates] - overlap
        return candidates[
            overlap * self.least.denominator >= union * self.least.numerator
        ]

    def possibly_alike(self, row: int, candidates: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(self.n_shared[candidates], self.n_shared[row])
        return self._enough(row, candidates, max_overlap)

    def alike(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_shingles = self.shared[self.offsets[row] : self.offsets[row + 1]]
        lengths = self.n_shared
        self.marks[row_shingles] = True
        matches = self.marks[
            self.shared[ranges(self.offsets[candidates], lengths[candidates])]
        ]
        self.marks[row_shingles] = False
        return self._enough(
            row,
            candidates,
            np.diff(
                lengths_to_offsets(matches)[lengths_to_offsets(lengths[candidates])]
            ),
        )


def find_spanning_edges(cell: pa.Table, config: Resemblance) -> pa.Table:
    """Return verified edges (a, b) that span the near-duplicate clusters in ``cell``.

    Each row merges only the posting lists of its ``prefix``. Lists for its more frequent keys are
    skipped, and their collisions are counted by looking up the candidates' signatures (Li, Lu
    and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008).
    Rows that share a ``side`` or ``component``, or are already connected, aren't compared.
    """
    cell = cell.sort_by([("degree", "descending"), ("node", "ascending")])
    node, side, component = (
        cell[name].to_numpy().copy() for name in ("node", "side", "component")
    )
    # One byte per key is enough: spurious collisions only add candidates.
    signatures = (
        flatten_lists(cell["signature"])[0].astype(np.uint8).reshape(len(cell), -1)
    )
    shingle_sets = _ShingleSets(cell["shingles"], config.threshold)
    min_collisions = config.min_collisions

    keys, n_keys = flatten_lists(cell["prefix"])
    order = np.argsort(keys, kind="stable")
    postings = list_parent_indices(n_keys)[order]
    list_start = np.searchsorted(keys[order], keys)
    n_preceding = np.argsort(order) - list_start

    edges = []
    for row, (start, stop) in enumerate(pairwise(lengths_to_offsets(n_keys))):
        merged = postings[ranges(list_start[start:stop], n_preceding[start:stop])]
        candidates = np.flatnonzero(np.bincount(merged))
        candidates = candidates[
            (side[candidates] != side[row]) & (component[candidates] != component[row])
        ]
        candidates = shingle_sets.possibly_alike(row, candidates)
        collisions = np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
        candidates = candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= min_collisions)]
        ]
        # Verify the likeliest candidates first: one edge to a component prunes its other rows.
        batch_size = 4
        while len(candidates):
            for neighbor in shingle_sets.alike(row, candidates[:batch_size]):
                if component[neighbor] != component[row]:
                    component[component == component[row]] = component[neighbor]
                    edges.append((node[row], node[neighbor]))
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            candidates = candidates[component[candidates] != component[row]]
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T.copy())))
