"""Minimizers (Roberts et al., 2004): keys shared by identical byte windows and their neighbours.

A window's minimizer, or anchor, is the minimum hash of its half-length substrings. Identical
windows have the same anchor regardless of position. Consecutive windows also tend to share an
anchor, forming long runs called segments.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from shelfpulse.llm.arrays import concat_ranges, find_run_offsets, splitmix64

_WINDOWS_PER_SEGMENT = 64
# Hash windows in batches small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15


def rolling_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` bytes."""

    def combine(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
        return left * np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64)) + right

    return _rolling_reduce(data.astype(np.uint64), window_size, combine) * np.uint64(
        0xBF58476D1CE4E5B9
    )


def stretches(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start, window count and anchor for texts delimited by ``offsets``."""
    minimizers = np.zeros(len(data), np.uint64)
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = rolling_hashes(
            data[start : start + _WINDOWS_PER_BATCH + window_size - 1], window_size // 2
        )
        batch_minimizers = _rolling_reduce(
            hashes, window_size - window_size // 2 + 1, lambda a, b, _: np.minimum(a, b)
        )
        minimizers[start : start + len(batch_minimizers)] = batch_minimizers
    ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    split_points = np.sort(
        np.concatenate([find_run_offsets(minimizers), offsets, ends])
    )
    is_valid = (
        split_points[:-1]
        < ends[np.searchsorted(offsets[1:-1], split_points[:-1], "right")]
    )
    starts = split_points[:-1][is_valid]
    window_counts = np.diff(split_points)[is_valid]

    # Split long runs, since periodic text can keep the same anchor indefinitely.
    segment_counts = -(-window_counts // _WINDOWS_PER_SEGMENT)
    shifts = (
        concat_ranges(np.zeros_like(segment_counts), segment_counts)
        * _WINDOWS_PER_SEGMENT
    )
    starts = np.repeat(starts, segment_counts) + shifts
    window_counts = np.repeat(window_counts, segment_counts) - shifts
    return (
        starts,
        np.minimum(window_counts, _WINDOWS_PER_SEGMENT),
        splitmix64(minimizers[starts]),
    )


def _rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values in O(log window_size) passes."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = combine(values[:-step], values[step:], width)
        width = width + step
    return values
