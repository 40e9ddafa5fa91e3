"""SQL expressions for evaluating multiple named rules in a single pass over a table."""

from __future__ import annotations

from collections.abc import Mapping


def matching_rule_names(conditions: Mapping[str, str]) -> str:
    """Return SQL for a sorted array of matching rule names. A null condition doesn't match."""
    name_exprs = (
        f"IF({condition}, '{name}', NULL)"
        for name, condition in sorted(conditions.items())
    )
    return f"array_except(CAST(array({', '.join(name_exprs)}) AS array<string>), array(NULL))"


def any_rule_matches(conditions: Mapping[str, str]) -> str:
    """Return SQL for whether ``matching_rule_names`` is non-empty, without building the array."""
    return f"coalesce({' OR '.join(f'({condition})' for condition in conditions.values())}, false)"
