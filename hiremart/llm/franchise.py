"""A Chinese restaurant franchise restricted to the n-grams in one block of texts.

Each n-gram is a **dish** (its last word) in a **restaurant** (its context, the preceding words).
Each of its tables adds one customer to its **parent**, the backoff n-gram without the first word.
The empty n-gram is the unigram restaurant, whose base distribution is uniform over the vocabulary
plus one unknown word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hiremart.llm.arrays import chain, lengths_to_offsets
from hiremart.llm.seating import sample_table_counts, sample_gamma

# Reserved IDs for the empty n-gram and the start and end tokens. They also serve as their keys.
ROOT, START, END = RESERVED = range(3)


class PitmanYorPrior(NamedTuple):
    """The Pitman-Yor parameters shared by all restaurants of one order."""

    discount: float
    strength: float


class SeatingCounts(NamedTuple):
    """Corpus-wide sampler state for each n-gram below the highest order.

    ``guests`` and ``tables`` are its customer and table counts as a restaurant, and ``customers``
    is its customer count as a dish. The empty n-gram is not a dish, so its ``customers`` entry
    stores the vocabulary size instead.
    """

    guests: np.ndarray
    tables: np.ndarray
    customers: np.ndarray


def link_ngrams(
    tokens: np.ndarray, n_unigrams: int, order: int
) -> tuple[list, list, np.ndarray]:
    """Return restaurant and parent IDs per order from 2, and the longest n-gram at each token.

    IDs are assigned order by order, starting at ``n_unigrams``. START is its own predecessor.
    """
    prev_idx = np.arange(len(tokens)) - (tokens != START)
    restaurants = []
    parents = []
    ngram_ids = tokens
    count = n_unigrams
    for _ in range(order - 1):
        pairs, inverse = np.unique(
            ngram_ids[prev_idx] * count + ngram_ids, return_inverse=True
        )
        restaurants.append(pairs // count)
        parents.append(pairs % count)
        ngram_ids = inverse + count
        count = count + len(pairs)
    return restaurants, parents, ngram_ids


@dataclass(frozen=True)
class Franchise:
    """The key, restaurant and parent of each n-gram, with one index slice per order."""

    keys: np.ndarray
    restaurant: np.ndarray
    parent: np.ndarray
    orders: list[slice]
    priors: Sequence[PitmanYorPrior]

    @classmethod
    def of(
        cls,
        unigrams: np.ndarray,
        restaurants: list,
        parents: list,
        priors: Sequence[PitmanYorPrior],
    ) -> Franchise:
        """Build a franchise from the unigram keys and the output of ``link_ngrams``."""
        keys = unigrams
        root_ids = np.full(len(unigrams), ROOT)
        for restaurant, parent in zip(restaurants, parents):
            keys = np.append(keys, chain(keys[restaurant], keys[parent]))
        ends = lengths_to_offsets([len(unigrams), *map(len, parents)])[1:]
        orders = [slice(start, stop) for start, stop in pairwise([ROOT + 1, *ends])]
        links = (
            np.concatenate([root_ids, *ids], dtype=np.int32)
            for ids in (restaurants, parents)
        )
        return cls(keys, *links, orders, priors)

    @property
    def n_inner(self) -> int:
        """The number of n-grams below the highest order, which are stored first."""
        return self.orders[-1].start

    def customers(self, counts: np.ndarray, totals: SeatingCounts) -> np.ndarray:
        """Return customers per dish: occurrences at the highest order, child tables below it."""
        return np.append(totals.customers, counts[self.n_inner :])

    def _predicted(
        self,
        order: int,
        discounted: np.ndarray,
        probs: np.ndarray,
        totals: SeatingCounts,
    ) -> np.ndarray:
        """Append this order's predictive probabilities to the lower-order ``probs``."""
        dishes, (discount, strength) = self.orders[order], self.priors[order]
        restaurant = self.restaurant[dishes]
        backoff = (strength + discount * totals.tables)[restaurant] * probs[
            self.parent[dishes]
        ]
        return np.append(
            probs, (discounted + backoff) / (strength + totals.guests)[restaurant]
        )

    def probabilities(
        self, customers: np.ndarray, tables: np.ndarray, totals: SeatingCounts
    ) -> np.ndarray:
        """Return the predictive probability of each dish in its restaurant, given one seating."""
        probs = 1 / (totals.customers[:1] + 1)
        for order, (dishes, prior) in enumerate(zip(self.orders, self.priors)):
            discounted = customers[dishes] - prior.discount * tables[dishes]
            probs = self._predicted(order, discounted, probs, totals)
        return probs

    def reseat(
        self, customers: np.ndarray, totals: SeatingCounts, sweep_seed: int
    ) -> np.ndarray:
        """Resample each dish's table count: parents first, then children conditioned on them."""
        tables = np.zeros_like(customers)
        probs = 1 / (totals.customers[:1] + 1)
        context_slices = [slice(ROOT, ROOT + 1), *self.orders]
        for order, (dishes, (discount, strength)) in enumerate(
            zip(self.orders, self.priors)
        ):
            contexts = context_slices[order]
            shape = strength / discount + np.maximum(totals.tables[contexts], 1)
            auxiliary = discount * sample_gamma(
                shape, chain(self.keys[contexts], 2 * sweep_seed)
            )
            # A dish with one customer has exactly one table, so it needs no sampling.
            tables[dishes] = np.minimum(customers[dishes], 1)
            ids = dishes.start + np.flatnonzero(customers[dishes] > 1)
            new_table_weights = (
                auxiliary[self.restaurant[ids] - contexts.start]
                * probs[self.parent[ids]]
            )
            keys = chain(self.keys[ids], 2 * sweep_seed + 1)
            tables[ids] = sample_table_counts(
                customers[ids], new_table_weights, discount, keys
            )
            if dishes.start < self.n_inner:
                discounted = customers[dishes] - discount * tables[dishes]
                probs = self._predicted(order, discounted, probs, totals)
        return tables

    def totals(self, counts: np.ndarray, tables: np.ndarray) -> SeatingCounts:
        """Return partial totals for a subset of dishes; pass 0 counts and tables for the rest."""

        def sum_by(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(group_ids, values, self.n_inner).astype(np.int64)

        top_order = self.orders[-1]
        higher_orders = slice(self.orders[0].stop, None)
        customers = sum_by(self.parent[higher_orders], tables[higher_orders])
        context_totals = sum_by(self.restaurant[top_order], counts[top_order])
        context_totals += sum_by(self.restaurant[: self.n_inner], customers)
        customers[ROOT] = np.count_nonzero(counts[self.orders[0]])
        return SeatingCounts(
            context_totals,
            sum_by(self.restaurant[ROOT + 1 :], tables[ROOT + 1 :]),
            customers,
        )
