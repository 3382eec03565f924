"""Locality-sensitive hashing (LSH) for the edit distance between word sequences.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence. Each step emits the
current word, and a random bit derived from the step and the word decides whether to advance. Two walks misaligned
by an edit soon resynchronize, so a small edit distance maps to a small Hamming distance. Sampling a few steps of a
walk gives an LSH key that similar sequences are likely to share and identical sequences always share.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

MAX_WALKS = 256

_SAMPLED_STEPS = 4
_STEPS_PER_WORD = 2


@lru_cache(maxsize=64)
def _random_walk_params(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return, by step and walk, the hash multiplier for the advance bit and the key weight (0 unless sampled)."""
    rng = np.random.default_rng(length)
    shape = (_STEPS_PER_WORD * length, MAX_WALKS)
    multipliers, weights = rng.integers(0, 1 << 64, (2, *shape), np.uint64) | np.uint64(
        1
    )
    return multipliers, weights * (rng.random(shape).argsort(axis=0) < _SAMPLED_STEPS)


def compute_walk_keys(windows: np.ndarray, n_walks: int) -> np.ndarray:
    """Compute one LSH key per walk for each row of `windows`, a matrix of equal-length word hash sequences."""
    n_windows, length = windows.shape
    # Pad each window with a zero sentinel; a walk that reaches it stops advancing.
    padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
    positions = np.repeat(np.arange(n_windows)[:, None] * (length + 1), n_walks, axis=1)
    multipliers, weights = (table[:, :n_walks] for table in _random_walk_params(length))
    keys = np.tile(multipliers[0], (n_windows, 1))
    for multiplier, weight in zip(multipliers, weights):
        emitted = padded[positions]
        keys += emitted * weight
        positions += (emitted * multiplier).view(np.int64) < 0
    return keys


def _apply_random_edits(
    passage: np.ndarray, n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply `n_edits` random substitutions, insertions and deletions, then pad or truncate to the original length."""
    words = passage.tolist()
    random_words = rng.integers(1, 1 << 63, 2 * n_edits).tolist()
    for edit_type, relative_position in zip(
        rng.integers(3, size=n_edits).tolist(), rng.random(n_edits)
    ):
        position = int(relative_position * len(words))
        words[position : position + (edit_type != 1)] = [random_words.pop()] * (
            edit_type != 2
        )
    return (words + random_words)[: len(passage)]


def walks_for_recall(
    passages: Sequence[np.ndarray],
    edit_ratio: float,
    recall: float,
    n_trials: int = 2000,
) -> int:
    """Estimate the number of walks needed to reach `recall` on passages with the most edits `edit_ratio` allows."""
    rng = np.random.default_rng(0)
    samples_by_length = defaultdict(list)
    for passage_idx in rng.integers(len(passages), size=n_trials):
        samples_by_length[len(passages[passage_idx])].append(passages[passage_idx])
    hit_counts = np.zeros(MAX_WALKS)
    for length, originals in samples_by_length.items():
        edited = [
            _apply_random_edits(passage, int(edit_ratio * length), rng)
            for passage in originals
        ]
        collisions = compute_walk_keys(
            np.array(originals), MAX_WALKS
        ) == compute_walk_keys(np.array(edited, np.uint64), MAX_WALKS)
        hit_counts += np.logical_or.accumulate(collisions, axis=1).sum(axis=0)
    if hit_counts[-1] < recall * n_trials:
        raise ValueError(
            f"{MAX_WALKS} walks reach a recall of only {hit_counts[-1] / n_trials}; allow fewer edits"
        )
    return int(np.searchsorted(hit_counts, recall * n_trials)) + 1


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the exact edit distance from `pattern` to the closest substring of `text` (bit-parallel; Myers, 1999)."""
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance
