"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and permuted LCP arrays.

Induced sorting scans are sequential, but all entries before the first empty slot are final.
Each step processes those entries as one batch, which keeps the work vectorized in NumPy.
"""

from __future__ import annotations

import numpy as np

from shelfpulse.llm.arrays import sizes_to_offsets, concat_ranges, sum_segments

_EMPTY = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.uint16)
    np.add(data, 1, out=text[:-1], dtype=np.uint16)
    return _sort_suffixes(text)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, in text order.

    The predecessor is the previous suffix in sorted order. If both are preceded by the same byte,
    the value is one less than at the previous position, so only the remaining (irreducible)
    positions are compared (Kärkkäinen et al., 2009).
    """
    size = len(data)
    predecessors = np.empty(size, np.int32)
    predecessors[suffix_array] = np.concatenate([[size], suffix_array])[:-1]
    is_reducible = (
        (predecessors > 0)
        & (predecessors < size)
        & (np.roll(data, 1) == data[predecessors - 1])
    )
    is_reducible[:1] = False
    positions = np.flatnonzero(~is_reducible)

    uint64_view = np.ndarray(
        size + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    match_ends = np.zeros(size, np.int32)
    cursors = positions
    pred_cursors = predecessors[positions]
    while len(positions):
        diff_bits = uint64_view[cursors] ^ uint64_view[pred_cursors]
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        matched_bytes = np.minimum(
            matched_bytes, size - np.maximum(cursors, pred_cursors)
        )
        match_ends[positions] = cursors + matched_bytes
        is_active = matched_bytes == 8
        positions = positions[is_active]
        cursors = cursors[is_active] + 8
        pred_cursors = pred_cursors[is_active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text that ends with a unique zero sentinel."""
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text).astype(np.int32)
    is_s_type = _is_s_type(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_starts = np.flatnonzero(is_lms).astype(np.int32)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    order = _induced_sort(
        text, counts, is_s_type, lms_starts[np.argsort(text[lms_starts], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[order[is_lms[order]]]
    reduced_text = np.empty(len(lms_starts), np.int32)
    lengths = np.diff(lms_starts, append=lms_starts[-1]) + 1
    reduced_text[lms_order] = _names(text, lms_starts[lms_order], lengths[lms_order])
    reduced_text = reduced_text.astype(np.min_scalar_type(reduced_text.max()))
    return _induced_sort(
        text, counts, is_s_type, lms_starts[_sort_suffixes(reduced_text)]
    )


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which sort before the suffix at the next position.

    All positions in a run of equal symbols take the type of the run's last position.
    """
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat((text[:-1] < text[1:])[run_ends], np.diff(run_ends, prepend=-1)), True
    )


def _names(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Assign zero-based dense ranks (SA-IS names) to sorted substrings."""
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    for chunk in np.array_split(same_length, 1 + len(text) // (1 << 17)):
        sizes = lengths[chunk]
        mismatches = (
            text[concat_ranges(starts[chunk], sizes)]
            != text[concat_ranges(starts[chunk + 1], sizes)]
        )
        differs[chunk] = sum_segments(mismatches, sizes_to_offsets(sizes))
    return sizes_to_offsets(differs)


def _induced_sort(
    text: np.ndarray, counts: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type suffixes, then the S-type ones, from sorted LMS suffixes."""
    l_type_counts = np.bincount(text[~is_s_type], minlength=len(counts))
    lms_counts = np.bincount(text[sorted_lms], minlength=len(counts))
    # The forward scan only visits L-type and LMS suffixes, so the others need no slots.
    bucket_heads = sizes_to_offsets(l_type_counts + lms_counts)
    forward = np.full(bucket_heads[-1], _EMPTY, np.int32)
    forward[~_bucket_head_mask(l_type_counts, lms_counts)] = sorted_lms
    _scan(forward, bucket_heads, text, ~is_s_type)

    backward = np.full(len(text), _EMPTY, np.int32)
    sorted_l_type = forward[_bucket_head_mask(l_type_counts, lms_counts)]
    backward[::-1][
        _bucket_head_mask(l_type_counts, counts - l_type_counts)
    ] = sorted_l_type
    backward[-1] = len(text) - 1
    _scan(
        backward, len(text) - np.cumsum(counts), text, np.append(is_s_type[:-1], False)
    )
    return backward[::-1].copy()


def _bucket_head_mask(head_sizes: np.ndarray, tail_sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the head slots, given the head and tail size of each bucket."""
    return np.repeat(
        np.tile([True, False], len(head_sizes)),
        np.column_stack([head_sizes, tail_sizes]).ravel(),
    )


def _scan(
    slots: np.ndarray, bucket_heads: np.ndarray, text: np.ndarray, type_mask: np.ndarray
) -> None:
    """For each suffix i in ``slots``, insert i - 1 at its bucket head if ``type_mask`` selects it."""
    cursor, batch_size = 0, 64
    while cursor < len(slots):
        batch = slots[cursor : cursor + batch_size]
        if batch[first_empty := batch.argmin()] == _EMPTY:
            batch = batch[:first_empty]
        cursor = cursor + len(batch)
        batch_size = min(4 * len(batch) + 64, 1 << 16)
        prev_positions = batch.astype(np.intp) - 1
        prev_positions = prev_positions[type_mask[prev_positions]]
        symbols = text[prev_positions]
        bucket_order = symbols.argsort(kind="stable")
        symbols = symbols[bucket_order].astype(np.intp)
        # The last write wins for repeated indices: the reversed assignment keeps the value for each
        # bucket's first entry, and the final one advances the head past its last entry.
        ranks = np.arange(len(symbols))
        bucket_heads[symbols[::-1].copy()] = (bucket_heads[symbols] - ranks)[
            ::-1
        ].copy()
        targets = bucket_heads[symbols] + ranks
        slots[targets] = prev_positions[bucket_order]
        bucket_heads[symbols] = targets + 1
