"""Shingling, circulant MinHash signatures (Li and Li, 2022) and exact Jaccard clustering."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfpulse.llm.arrays import (
    sizes_to_offsets,
    group_by,
    hash_strings,
    lower_words,
    offsets_to_segment_ids,
    iter_segments,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)

# Size of the hash space that shingles are mapped into and that both permutations act on.
UNIVERSE_SIZE = 1 << 20
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class Likeness:
    """Settings for matching texts whose shingle sets have at least ``percent`` Jaccard similarity.

    Signatures use enough LSH bands of ``band_rows`` values that two sets exactly at the threshold
    share no band with probability at most ``miss_rate``. More similar sets are missed less often.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles and bands cannot be empty, and percent runs from 1 to 100"
            )

    @property
    def bands(self) -> int:
        match_prob = (self.percent / 100) ** self.band_rows
        return (
            1
            if match_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-match_prob))
        )


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingles of each ASCII-lowercased text as sorted 64-bit hashes.

    A text with fewer than ``shingle_words`` words has one shingle; a text with no words has none.
    """
    words = lower_words(texts)
    hashes = hash_strings(words.vocabulary)[words.codes]
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    text_lengths = np.repeat(word_counts, shingle_counts)
    shingles = hashes[starts]
    for offset in range(1, shingle_words):
        extended = splitmix64(shingles) + hashes.take(starts + offset, mode="clip")
        shingles = np.where(offset < text_lengths, extended, shingles)
    for text_shingles in iter_segments(shingles, sizes_to_offsets(shingle_counts)):
        text_shingles = np.sort(text_shingles)
        yield text_shingles[find_run_offsets(text_shingles)[:-1]]


class CirculantMinHash:
    """Compute MinHash signatures of any length from just two permutations.

    The first permutation scatters a set over the universe. Signature value ``k`` is the minimum of
    the second permutation, circularly shifted by ``k``, over the permuted set. All hash values for
    one element are therefore contiguous in a single lookup table.
    """

    def __init__(self, config: Likeness) -> None:
        rng = np.random.RandomState(config.seed)
        self.bands = config.bands
        self.size = config.bands * config.band_rows
        self.first = rng.permutation(UNIVERSE_SIZE).astype(np.int32)
        self.second = rng.permutation(UNIVERSE_SIZE).astype(np.uint32)
        self.shifts = sliding_window_view(
            np.resize(self.second, UNIVERSE_SIZE + self.size), self.size
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self.first[shingles % UNIVERSE_SIZE]
        min_hashes = np.full(self.size, UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(positions), _ROWS_PER_BATCH):
            rows = self.shifts[positions[start : start + _ROWS_PER_BATCH]]
            np.minimum(min_hashes, rows.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket key per set and band, hashed from the band's number and values."""
        signatures = np.array([self.signature(shingles) for shingles in shingle_sets])
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) << 32
        for row in signatures.reshape(len(shingle_sets), self.bands, -1).transpose(
            2, 0, 1
        ):
            keys = splitmix64(keys + row)
        return keys.view(np.int64)


def cluster_by_jaccard(
    shingle_sets: Sequence[np.ndarray], threshold_percent: int
) -> np.ndarray:
    """Label each non-empty set with the lowest index in its exact-Jaccard connected component."""
    num_sets = len(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    labels = np.arange(num_sets)
    _, order, offsets = group_by(np.concatenate(shingle_sets))
    set_ids = offsets_to_segment_ids(sizes_to_offsets(sizes))[order]
    shingles = offsets_to_segment_ids(offsets)
    doc_freq = np.diff(offsets)
    shared_counts = np.bincount(set_ids, doc_freq[shingles] > 1, num_sets)
    candidates = np.flatnonzero(100 * shared_counts >= threshold_percent * sizes)
    if len(candidates) < 2:
        return labels

    # Index shingles found in most sets by absence: distances are unchanged and postings stay short.
    is_common = 2 * doc_freq > num_sets
    is_missing = np.ones((is_common.sum(), num_sets), bool)
    is_missing[
        (np.cumsum(is_common) - 1)[shingles[is_common[shingles]]],
        set_ids[is_common[shingles]],
    ] = False
    missing_shingles, missing_set_ids = np.nonzero(is_missing)
    features = np.concatenate(
        [shingles[~is_common[shingles]], len(doc_freq) + missing_shingles]
    )
    postings = np.concatenate([set_ids[~is_common[shingles]], missing_set_ids])
    posting_sizes = np.bincount(features)
    posting_offsets = sizes_to_offsets(posting_sizes)
    feature_counts = np.bincount(postings, minlength=num_sets)
    features_by_set = list(
        iter_segments(features[np.argsort(postings)], sizes_to_offsets(feature_counts))
    )

    for candidate in candidates[:-1].tolist():
        set_features = features_by_set[candidate]
        overlap = np.bincount(
            postings[
                concat_ranges(
                    posting_offsets[set_features], posting_sizes[set_features]
                )
            ],
            minlength=num_sets,
        )
        distance = feature_counts + len(set_features) - 2 * overlap
        total_size = sizes + sizes[candidate]
        matched_labels = labels[
            100 * (total_size - distance) >= threshold_percent * (total_size + distance)
        ]
        if matched_labels.min() < matched_labels.max():
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
            if not labels.any():
                break
    return labels
