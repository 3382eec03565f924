"""Brute-force reference implementation of connected components."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import combinations


def reference_component_ids[T](
    values: Mapping[int, T], has_edge: Callable[[T, T], bool]
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component."""
    components = {key: {key} for key in values}
    for left, right in combinations(values, 2):
        if components[left] is not components[right] and has_edge(
            values[left], values[right]
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}
