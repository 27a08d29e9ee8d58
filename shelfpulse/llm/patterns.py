"""Select packing patterns for a histogram of chunk lengths (Krell et al., 2021).

A pattern is a combination of lengths packed into one sequence. Everything here operates on the
histogram, so the cost depends on the sequence capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# A layout lists (length, chunk count) pairs; a plan lists (layout, sequence count) pairs.
SequenceLayout = tuple[tuple[int, int], ...]
PackingPlan = list[tuple[SequenceLayout, int]]

_ROUNDS, _DESCENT_STEPS = 12, 150


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Return a plan that packs exactly ``histogram[n]`` chunks of each length ``n >= 1``.

    The histogram's last index is the sequence capacity. Repeat counts for patterns of up to three
    chunks that fill a sequence are fitted by non-negative least squares and rounded. The remaining
    chunks are packed with best-fit decreasing.
    """
    remaining = histogram.astype(np.int64)
    plan = _round_pattern_counts(*fit_patterns(remaining), remaining)
    return plan + pack_best_fit_decreasing(remaining)


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and repeat counts that best approximate the histogram.

    Each pattern is a row of three lengths, padded with zeros. There are about
    ``capacity ** 2 / 12`` patterns, and few have a nonzero count. Each round therefore scans all of
    them, adds the one that reduces the squared error fastest for each length to the active set, and
    solves for the active set only.
    """
    capacity = len(histogram) - 1
    repeats: dict[tuple[int, ...], float] = {}
    # Weight by length: a long leftover chunk wastes more space than a short one, which fits anywhere.
    weights = np.arange(capacity + 1) / capacity
    missing_penalty = np.where(histogram > 0, 0, -np.inf)
    missing_penalty[0] = 0
    patterns = np.zeros((0, 3), np.int64)
    counts = np.zeros(0)
    for _ in range(_ROUNDS):
        gain = (
            weights * (histogram - _count_used_chunks(patterns, counts, capacity))
            + missing_penalty
        )
        for length in np.flatnonzero(histogram)[::-1].tolist():
            free_space = capacity - length
            pair_gains = (
                gain[: free_space // 2 + 1]
                + gain[free_space - free_space // 2 : free_space + 1][::-1]
            )
            second_length = int(pair_gains.argmax())
            if (slope := gain[length] + pair_gains[second_length]) > 1e-3:
                pattern = tuple(
                    sorted(
                        (length, second_length, free_space - second_length),
                        reverse=True,
                    )
                )
                step = slope / sum(weights[n] * pattern.count(n) for n in pattern)
                repeats[pattern] = repeats.get(pattern, 0) + step
                for chunk_length in pattern:
                    gain[chunk_length] -= step * weights[chunk_length]
        patterns = np.array(list(repeats), np.int64).reshape(-1, 3)
        counts = _solve_nnls(
            patterns, np.array(list(repeats.values())), histogram, weights
        )
        patterns = patterns[counts > 0]
        counts = counts[counts > 0]
        repeats = dict(zip(map(tuple, patterns.tolist()), counts.tolist()))
    return patterns, counts


def pack_best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Pack chunks with best-fit decreasing, filling all sequences with the same layout at once."""
    capacity = len(histogram) - 1
    # Entries are (free space, layout, sequence count). The last one holds the empty sequences.
    groups = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, layout, n_sequences = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*layout, (length, per_sequence)),
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(groups, (free_space, layout, n_sequences - n_filled))
            remaining -= n_filled * per_sequence
    return [(layout, n_sequences) for _, layout, n_sequences in groups if layout]


def _count_used_chunks(
    patterns: np.ndarray, counts: np.ndarray, capacity: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(counts, 3), capacity + 1)


def _solve_nnls(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve non-negative least squares by accelerated projected gradient, starting at ``counts``."""
    capacity = len(histogram) - 1
    curvature = (
        weights * _count_used_chunks(patterns, np.ones(len(counts)), capacity)
    )[patterns].sum(1)
    lookahead = counts
    for step in range(_DESCENT_STEPS):
        gain = weights * (histogram - _count_used_chunks(patterns, lookahead, capacity))
        prev_counts = counts
        counts = np.maximum(lookahead + gain[patterns.T].sum(0) / curvature, 0)
        lookahead = counts + step / (step + 3) * (counts - prev_counts)
    return counts


def _round_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, remaining: np.ndarray
) -> PackingPlan:
    """Round counts down, then round up fractions of at least 0.5, largest first.

    Counts are limited by the chunks available in ``remaining``, which is updated in place.
    """
    rounded_counts = np.zeros(len(counts), np.int64)
    layouts = [
        tuple(Counter(filter(None, pattern)).items()) for pattern in patterns.tolist()
    ]
    fractions = counts % 1
    for requested, priority in (
        (counts - fractions, patterns[:, 0]),
        (fractions >= 0.5, fractions),
    ):
        for index in np.argsort(-priority, kind="stable").tolist():
            layout = layouts[index]
            repeats = min(
                int(requested[index]),
                *(remaining[length] // per_sequence for length, per_sequence in layout),
            )
            rounded_counts[index] += repeats
            for length, per_sequence in layout:
                remaining[length] -= repeats * per_sequence
    return [
        (layout, int(repeats))
        for layout, repeats in zip(layouts, rounded_counts)
        if repeats
    ]
