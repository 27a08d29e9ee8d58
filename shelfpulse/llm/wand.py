"""Build an inverted index shard and search it with block-max WAND (Ding and Suel, 2011).

Documents are scanned in order, one block at a time. Each query tracks a rising threshold: its
k-th best score so far. Every posting list has a maximum impact per block.

1. A query skips a block if the sum of its lists' block maxima is below its threshold.
2. Otherwise, a document is a pivot if the maxima of the lists containing it reach the threshold.
3. Only pivots are scored, and only for queries with at least one pivot.

Queries may have thousands of terms, so these checks are vectorized over a whole block and many
queries instead of advancing one cursor at a time. Short lists average at most about one posting
per block, so their exact impacts are used in place of block maxima.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpulse.llm.arrays import (
    EncodedTexts,
    sizes_to_offsets,
    iter_chunk_ranges,
    flatten_to_numpy,
    to_list_array,
    lower_words,
    offsets_to_segment_ids,
    iter_segments,
    concat_ranges,
    find_run_offsets,
    sum_segments,
)

BLOCK_SIZE = 64
_LONG_POSTINGS_THRESHOLD = 1024
_CELLS_PER_BATCH = 1 << 21
# Pad short lists to rows of this many postings; gathering rows is faster than single postings.
_ROW = 8
_SORTING_TERMS = 32
# Upper bounds are summed in float32, so inflate them by more than the possible rounding error.
_SAFETY_FACTOR = 1 + 2.0**-12

# Term impacts are quantized to multiples of this, making sums exact in any order. As a result, upper
# bounds are safe, identical texts tie, and scores do not depend on how the corpus is sharded.
SCORE_UNIT = 2.0**-30


class Bm25(NamedTuple):
    """BM25 parameters and corpus statistics (document count and mean document length)."""

    k1: float
    b: float
    documents: int
    mean_length: float

    def impacts(
        self, doc_freqs: np.ndarray, term_freqs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute each posting's quantized contribution to its document's BM25 score."""
        idf = np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        impacts = idf * term_freqs * (self.k1 + 1) / (term_freqs + length_norm)
        return np.ceil(impacts / SCORE_UNIT) * SCORE_UNIT


def build_shard(doc_ids: pa.Array, texts: pa.Array) -> dict[str, pa.Array]:
    """Build a single-row index shard of document ids, lengths, terms and posting lists.

    Documents are ordered by their most frequent common word (a cheap proxy for language), then by
    length. This clusters similar documents into blocks, which keeps the block maxima tight.
    """
    words = lower_words(texts)
    lengths = np.diff(words.bounds)
    doc_indices = offsets_to_segment_ids(words.bounds)
    term_columns = np.zeros(len(words.vocabulary), np.int8)
    top_terms = np.argsort(-np.bincount(words.codes), kind="stable")[
        : _SORTING_TERMS - 1
    ]
    term_columns[top_terms] = np.arange(1, len(top_terms) + 1)
    flat_indices = doc_indices * _SORTING_TERMS + term_columns[words.codes]
    term_counts = np.bincount(flat_indices, minlength=len(texts) * _SORTING_TERMS)
    order = np.lexsort(
        (-lengths, term_counts.reshape(len(texts), -1)[:, 1:].argmax(axis=1))
    )

    pairs = words.codes.astype(np.int64) << 32
    pairs |= np.argsort(order)[doc_indices]
    pairs.sort()
    run_offsets = find_run_offsets(pairs)
    pairs = pairs[run_offsets[:-1]]
    return {
        "doc_ids": to_list_array(doc_ids.take(order)),
        "lengths": to_list_array(lengths[order]),
        "terms": to_list_array(words.vocabulary),
        "list_sizes": to_list_array(np.bincount(pairs >> 32).astype(np.int32)),
        "postings": pa.array([pairs.astype("<i4").tobytes()]),
        "frequencies": pa.array([np.diff(run_offsets).astype("<i4").tobytes()]),
    }


class Searcher:
    """Top-k search over a shard's posting lists for the given terms, using corpus-wide statistics.

    ``scored`` counts the query-document pairs that were scored rather than pruned.
    """

    def __init__(
        self, shard: pa.RecordBatch, terms: pa.Array, doc_freqs: np.ndarray, bm25: Bm25
    ):
        self.doc_ids = flatten_to_numpy(shard["doc_ids"])
        lengths = flatten_to_numpy(shard["lengths"])
        self.blocks = -(-len(self.doc_ids) // BLOCK_SIZE)
        self.scored = 0
        postings, term_freqs = (
            np.frombuffer(shard[name][0].as_buffer(), "<i4")
            for name in ("postings", "frequencies")
        )
        stored_sizes = np.append(flatten_to_numpy(shard["list_sizes"]), 0)
        list_indices = np.asarray(
            pc.index_in(terms, value_set=shard["terms"].flatten()).fill_null(-1)
        )
        sizes = stored_sizes[list_indices]
        starts = sizes_to_offsets(stored_sizes)[list_indices]

        def iter_impacts(
            term_ids: np.ndarray,
        ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for start, end in iter_chunk_ranges(sizes[term_ids], 1 << 16):
                chunk = term_ids[start:end]
                entries = concat_ranges(starts[chunk], sizes[chunk])
                docs = postings[entries]
                posting_doc_freqs = np.repeat(doc_freqs[chunk], sizes[chunk])
                yield chunk, docs, bm25.impacts(
                    posting_doc_freqs, term_freqs[entries], lengths[docs]
                )

        long_terms = np.flatnonzero(sizes > self.blocks)
        long_terms = long_terms[
            np.argsort(-sizes[long_terms])[:_LONG_POSTINGS_THRESHOLD]
        ]
        self.long_list = np.full(len(terms), -1, np.int32)
        self.long_list[long_terms] = np.arange(len(long_terms))
        dense = np.zeros((self.blocks * BLOCK_SIZE, len(long_terms)))
        for chunk, docs, impacts in iter_impacts(long_terms):
            dense[docs, np.repeat(self.long_list[chunk], sizes[chunk])] = impacts
        self.long_impacts = dense.reshape(self.blocks, BLOCK_SIZE, len(long_terms))
        self.block_maxima = (self.long_impacts.max(axis=1) * _SAFETY_FACTOR).astype(
            np.float32
        )
        self.held_maxima = (self.long_impacts > 0) * self.block_maxima[:, None]

        self.rows = np.where(self.long_list < 0, -(-sizes // _ROW), 0)
        self.first_rows = sizes_to_offsets(self.rows)
        self.short_docs = np.zeros((self.first_rows[-1], _ROW), np.int32)
        self.short_impacts = np.zeros(self.short_docs.shape)
        for chunk, docs, impacts in iter_impacts(np.flatnonzero(self.rows)):
            positions = concat_ranges(self.first_rows[chunk] * _ROW, sizes[chunk])
            self.short_docs.put(positions, docs)
            self.short_impacts.put(positions, impacts)

    def search(
        self, queries: EncodedTexts, min_scores: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, doc ids and scores of the top ``k`` hits that reach ``min_scores``."""
        costs = (
            sum_segments(self.rows[queries.codes], queries.bounds)
            + self.blocks * BLOCK_SIZE
            + _LONG_POSTINGS_THRESHOLD
        )
        for start, end in iter_chunk_ranges(costs, _CELLS_PER_BATCH):
            offsets = queries.bounds[start : end + 1]
            terms = queries.codes[offsets[0] : offsets[-1]]
            query_ids, docs, scores = self._traverse(
                terms, offsets - offsets[0], min_scores[start:end], k
            )
            order = np.lexsort((self.doc_ids[docs], -scores, query_ids))
            top_k = order[
                np.arange(len(order))
                - np.searchsorted(query_ids[order], query_ids[order])
                < k
            ]
            yield start + query_ids[top_k], self.doc_ids[docs[top_k]], scores[top_k]

    def _short_scores(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum each document's impacts from short posting lists, indexed by query and block."""
        scores = np.empty((len(offsets) - 1, self.blocks * BLOCK_SIZE))
        counts = self.rows[terms]
        rows = concat_ranges(self.first_rows[terms], counts)
        for query, query_rows in enumerate(
            iter_segments(rows, sizes_to_offsets(counts)[offsets])
        ):
            docs = self.short_docs.take(query_rows, 0)
            impacts = self.short_impacts.take(query_rows, 0)
            scores[query] = np.bincount(docs.ravel(), impacts.ravel(), scores.shape[1])
        return scores.reshape(len(scores), self.blocks, BLOCK_SIZE)

    def _traverse(
        self, terms: np.ndarray, offsets: np.ndarray, min_scores: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return the candidate hits that met their query's threshold when their block was scanned."""
        query_ids = offsets_to_segment_ids(offsets)
        short_scores = self._short_scores(terms, offsets)
        is_long = self.long_list[terms] >= 0
        term_mask = np.zeros((len(min_scores), self.block_maxima.shape[1]), np.float32)
        term_mask[query_ids[is_long], self.long_list[terms[is_long]]] = 1
        block_bounds = short_scores.max(axis=2) + term_mask @ self.block_maxima.T

        # Top k scores per query; column 0 is the threshold. Keep ties, since they may win on doc id.
        top_scores = np.repeat(np.maximum(min_scores, SCORE_UNIT)[:, None], k, axis=1)
        hits = [(query_ids[:0], query_ids[:0], min_scores[:0])]
        for block in range(self.blocks):
            active = np.flatnonzero(block_bounds[:, block] >= top_scores[:, 0])
            maxima = self.held_maxima[block]
            is_pivot = (
                short_scores[active, block] + term_mask[active] @ maxima.T
                >= top_scores[active, :1]
            )
            active = active[is_pivot.any(axis=1)]
            pivots = np.flatnonzero(is_pivot.any(axis=0))
            if len(pivots):
                scores = term_mask[active] @ self.long_impacts[block, pivots].T
                scores += short_scores[active, block][:, pivots]
                top_scores[active] = np.sort(np.hstack([top_scores[active], scores]))[
                    :, -k:
                ]
                rows, columns = np.nonzero(scores >= top_scores[active, :1])
                hits.append(
                    (
                        active[rows],
                        block * BLOCK_SIZE + pivots[columns],
                        scores[rows, columns],
                    )
                )
                self.scored += scores.size
        return [np.concatenate(column) for column in zip(*hits)]
