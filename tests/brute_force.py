"""Single-process reference implementations of the library's distributed algorithms."""

from __future__ import annotations


def edit_distance(left: str, right: str, max_distance: int) -> int | None:
    """Return the Levenshtein distance between two strings, or None if it exceeds `max_distance`."""
    if abs(len(left) - len(right)) > max_distance:
        return None
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current = [row]
        for column, right_char in enumerate(right):
            current.append(
                min(
                    previous[column] + (left_char != right_char),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        if min(current) > max_distance:
            return None
        previous = current
    return previous[-1] if previous[-1] <= max_distance else None
