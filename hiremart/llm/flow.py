"""Allocate a budget across sources and route tokens to them with minimal repetition.

Both use totals per membership **pattern**, the set of sources to which a document belongs.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of cost tiers per pass over a pattern. The cost per token rises with each tier.
STEPS_PER_PASS = 8


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap in the same way."""
    shares = dict.fromkeys(caps, Fraction(0))
    active_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    budget = Fraction(total)
    weight_sum = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        shares[source] = min(
            Fraction(caps[source]), budget * active_weights[source] / weight_sum
        )
        budget = budget - shares[source]
        weight_sum = weight_sum - active_weights[source]
    return shares


class _FlowNetwork:
    """Tracks the token flow from each pattern to each source, and each source's remaining quota."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.lacking = dict(quotas)
        self.flows: defaultdict[Source, Counter[Pattern]] = defaultdict(Counter)
        self._dead_ends: set[Source] = set()

    def _path(self, pattern: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the shortest augmenting path to a source with unmet quota, or an empty list.

        Each step after the first reroutes a pattern's tokens away from the previous source.
        """
        queue = deque([(pattern, source)] for source in pattern)
        visited = set(pattern)
        while queue:
            path = queue.popleft()
            source = path[-1][1]
            if self.lacking[source]:
                return path
            for supplier in () if source in self._dead_ends else +self.flows[source]:
                queue.extend(
                    [*path, (supplier, other)]
                    for other in supplier
                    if other not in visited
                )
                visited.update(supplier)
        self._dead_ends |= visited
        return []

    def send(self, pattern: Pattern, max_tokens: int) -> int:
        """Route up to ``max_tokens`` more tokens from ``pattern`` and return the number routed."""
        sent = 0
        while sent < max_tokens and (path := self._path(pattern)):
            reverse_arcs = [
                (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
            ]
            capacities = (
                self.flows[source][supplier] for supplier, source in reverse_arcs
            )
            amount = min(max_tokens - sent, self.lacking[path[-1][1]], *capacities)
            for supplier, source in reverse_arcs:
                self.flows[source][supplier] -= amount
            for supplier, source in path:
                self.flows[source][supplier] += amount
            self.lacking[path[-1][1]] -= amount
            sent += amount
        return sent


def min_cost_max_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[tuple[Pattern, Source], int]:
    """Compute the tokens each pattern supplies to each of its sources as a min-cost max flow.

    Each pattern is fed by parallel arcs of increasing cost, making the repetition cost convex, and
    all other arcs have zero cost. The shortest augmenting path therefore starts with the cheapest
    arc that has residual capacity and can reach an unmet quota, so successive shortest paths
    reduces to a sweep over those arcs.
    """
    network, routed = _FlowNetwork(quotas), Counter()
    for step in range(1, max_repeats * STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            routed[pattern] += network.send(
                pattern, size * step // STEPS_PER_PASS - routed[pattern]
            )
    flows = {(p, source): network.flows[source][p] for p in sizes for source in p}
    return {arc: tokens for arc, tokens in flows.items() if tokens}
