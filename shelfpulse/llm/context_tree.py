"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modeled as eight binary decisions, each with a context tree over the preceding bytes.
A node stores the counts of zeros and ones seen in its context in the training texts. Its weighted
probability is the mean of its own Krichevsky-Trofimov (KT) estimate and the product of its
children's weighted probabilities. A prediction mixes the estimates at all depths, weighting each
by how well it fits the training texts.

These probabilities do not depend on data order, so the trees can be built from n-gram counts. An
n-gram is a byte and its context packed into one integer, with the most recent byte in the lowest
position. A node's key is an n-gram truncated to the node's depth, with the most recent byte
replaced by a leading 1 followed by the bits already decided.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfpulse.llm.arrays import EncodedTexts, get_bytes_and_offsets

# This byte never occurs in UTF-8. It terminates each text and pads the initial context.
END_SYMBOL = 0xFF

# Contexts that share their last two bytes form a subtree, which is processed by a single task.
_SUBTREE_DEPTH = 2
_MAX_DEPTH = 6
# Subtrees with more n-grams than this are processed one bit position at a time.
_GRAMS_AT_ONCE = 1 << 16


class _TreeLevel(NamedTuple):
    """The nodes at one depth, with their weighted log probabilities."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray | None = None
    own_share: np.ndarray | None = None


class _BitDecisions(NamedTuple):
    """Observed bits and the keys of their leaf nodes."""

    keys: np.ndarray
    bits: np.ndarray


def byte_grams(texts: pa.Array, depth: int) -> EncodedTexts:
    """Return one n-gram per UTF-8 byte of each ASCII-lowercased text, plus one for its end symbol."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    padded = np.concatenate(
        [np.full(7, END_SYMBOL, np.uint8), np.insert(data, offsets[1:], END_SYMBOL)]
    )
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.ndarray(offsets[-1], ">i8", padded, strides=(1,)).astype(np.int64)
    for position in range(depth):
        starts = offsets[:-1][np.diff(offsets) > position]
        ngrams[starts + position] |= ~_ngram_mask(position)
    ngrams &= _ngram_mask(depth)
    encoded = pc.dictionary_encode(pa.array(ngrams))
    return EncodedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def compute_code_lengths(ngrams_df: DataFrame, depth: int) -> DataFrame:
    """Compute the code length, in ``bits``, of each n-gram's last byte.

    ``ngrams_df`` is a materialized table of n-grams with their ``uses`` and training ``count``.
    A subtree has at most ``256 ** (depth - 1)`` distinct n-grams, regardless of the corpus. Only
    the two levels above the subtrees, at most 65,535 nodes, pass through the driver.
    """
    if not _SUBTREE_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(
            f"the depth must be from {_SUBTREE_DEPTH} to {_MAX_DEPTH} bytes"
        )
    subtree_key = col("item").bitwiseAND(_ngram_mask(_SUBTREE_DEPTH) - 0xFF)
    subtrees = ngrams_df.withColumn("subtree", subtree_key).groupBy("subtree")

    def compute_subtree_roots(table: pa.Table) -> pa.Table:
        levels = [level[:4] for level, _, _ in _compute_subtree_weights(table, depth)]
        keys, *sums = map(np.concatenate, zip(*levels))
        return pa.table(
            [keys & _ngram_mask(1), *sums], names=["key", "zeros", "ones", "weighted"]
        )

    root_stats = subtrees.applyInArrow(
        compute_subtree_roots, "key long, zeros double, ones double, weighted double"
    )
    root_stats = root_stats.groupBy("key").sum("zeros", "ones", "weighted").toArrow()
    depth_one, _ = _build_parent_level(
        _TreeLevel(*map(np.asarray, root_stats.sort_by("key").columns)), 1
    )
    depth_zero, _ = _build_parent_level(depth_one, 0)
    top_levels = ngrams_df.sparkSession.sparkContext.broadcast(
        [tuple(depth_one), tuple(depth_zero)]
    )

    def score_subtree(table: pa.Table) -> pa.Table:
        code_lengths = np.zeros(len(table))
        for _, decisions, probs in _compute_subtree_weights(table, depth):
            for level_depth, level in zip(
                (1, 0), map(_TreeLevel._make, top_levels.value)
            ):
                nodes = np.searchsorted(
                    level.keys, decisions.keys & _ngram_mask(level_depth)
                )
                probs = _mix_probabilities(level, nodes, decisions.bits, probs)
            code_lengths -= np.log2(probs).reshape(len(table), -1).sum(axis=1)
        return table.select(["item", "uses"]).append_column(
            "bits", pa.array(code_lengths)
        )

    return subtrees.applyInArrow(score_subtree, "item long, uses long, bits double")


def _ngram_mask(depth: int) -> int:
    return (1 << 8 * (depth + 1)) - 1


def _compute_subtree_weights(
    table: pa.Table, depth: int
) -> Iterator[tuple[_TreeLevel, _BitDecisions, np.ndarray]]:
    """Yield batches of subtree roots, bit decisions and their probabilities within the subtree."""
    ngrams = np.asarray(table["item"])[:, None]
    counts = np.asarray(table["count"])[:, None]
    for remaining_bits in np.split(
        np.arange(8, 0, -1), 8 if len(ngrams) > _GRAMS_AT_ONCE else 1
    ):
        keys = (ngrams & ~0xFF) | ((ngrams & 0xFF | 0x100) >> remaining_bits)
        bits = (ngrams >> (remaining_bits - 1) & 1).astype(bool)
        decisions = _BitDecisions(keys.ravel(), bits.ravel())
        level = _TreeLevel(
            decisions.keys, (counts * ~bits).ravel(), (counts * bits).ravel()
        )
        nodes = np.arange(keys.size)
        probs = np.zeros(keys.size)
        for level_depth in range(depth, _SUBTREE_DEPTH - 1, -1):
            level, parent_indices = _build_parent_level(level, level_depth)
            nodes = parent_indices[nodes]
            probs = _mix_probabilities(level, nodes, decisions.bits, probs)
        yield level, decisions, probs


def _build_parent_level(
    children: _TreeLevel, depth: int
) -> tuple[_TreeLevel, np.ndarray]:
    """Return the nodes at ``depth`` and each child's parent index. Raw counts produce leaf nodes."""
    keys, parent_indices = np.unique(
        children.keys & _ngram_mask(depth), return_inverse=True
    )
    zeros = np.bincount(parent_indices, children.zeros)
    ones = np.bincount(parent_indices, children.ones)
    log_kt = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    log_kt -= math.log(math.pi)
    if children.weighted is None:
        return _TreeLevel(keys, zeros, ones, log_kt, np.ones(len(keys))), parent_indices
    log_children = np.bincount(parent_indices, children.weighted)
    log_total = np.logaddexp(log_kt, log_children)
    kt_weight = np.exp(-np.logaddexp(0, log_children - log_kt))
    return (
        _TreeLevel(keys, zeros, ones, log_total - math.log(2), kt_weight),
        parent_indices,
    )


def _mix_probabilities(
    level: _TreeLevel, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
) -> np.ndarray:
    """Return each bit's probability by mixing its node's KT estimate with the deeper prediction."""
    zeros = level.zeros[nodes]
    ones = level.ones[nodes]
    kt_weight = level.own_share[nodes]
    return (
        kt_weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        + (1 - kt_weight) * child_probs
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]
