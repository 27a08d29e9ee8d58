"""Exact substring deduplication across documents (based on Lee et al., 2022).

A window is a substring of ``min_length`` bytes. The corpus is sharded by window anchor, so
identical windows always land in the same shard, where a suffix array groups them. Sharding loses
no matches, and hashes are only used for routing: every match is verified by comparing bytes.

1. Store the texts in compressed blocks and count the anchors in each block.
2. Shuffle segments (runs of windows) whose anchor occurs more than once to that anchor's shard. For
   skewed anchors, distribute the windows individually by a hash of their full contents.
   Segments are deduplicated across the documents of a block before the shuffle.
3. Build a suffix array per shard to find the windows that also occur in an earlier document.
4. Remove the matching byte spans from each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, monotonically_increasing_id

from shelfpulse.llm.anchors import rolling_hashes, stretches
from shelfpulse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    flatten_to_numpy,
    group_by,
    to_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    splitmix64,
    sum_segments,
    slice_text_batches,
)
from shelfpulse.llm.corpus import select_texts
from shelfpulse.llm.records import PACKED_TYPE, pack, unpack
from shelfpulse.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from shelfpulse.sources.workspace import materialize, collect_scalar

SHARD_BYTES = 4 << 20

_SENTINEL_DOC_ID = np.iinfo(np.int64).max
_SHARD_PAYLOAD_SCHEMA = f"shard long, block long, stretches {PACKED_TYPE}, data {PACKED_TYPE}, settled {PACKED_TYPE}"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
)

# Record layouts shuffled between tasks. Positions are byte offsets within a block.
_ANCHOR_COUNT_DTYPE = np.dtype([("tag", "<u4"), ("count", "<u4")])
_SEGMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("size", "<i4")])
_SPAN_DTYPE = np.dtype([("start", "<i4"), ("end", "<i4")])


class _Block(NamedTuple):
    """The concatenated bytes of a batch of documents."""

    number: int
    doc_ids: pa.Array
    bounds: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> _Block:
        data = np.frombuffer(zstandard.decompress(row["data"][0].as_buffer()), np.uint8)
        offsets = sizes_to_offsets(flatten_to_numpy(row["sizes"]))
        return cls(row["block"][0].as_py(), row["doc_ids"][0].values, offsets, data)

    def ids_at(self, positions: np.ndarray) -> pa.Array:
        return self.doc_ids.take(np.searchsorted(self.bounds, positions, "right") - 1)

    def strings(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        text = self.data.tobytes()
        spans = zip(starts.tolist(), (starts + sizes).tolist())
        return pa.array(
            (text[start:end] for start, end in spans), pa.binary(), size=len(starts)
        )

    def stretches(
        self, length: int, buckets: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return segment starts, window counts and anchors for documents with a non-null id.

        Each anchor is encoded as a bucket in the high bits and a tag in the low 32 bits.
        """
        starts, window_counts, anchors = stretches(self.data, self.bounds, length)
        has_id = np.asarray(self.ids_at(starts).is_valid())
        return (
            starts[has_id],
            window_counts[has_id],
            (anchors[has_id] % (buckets << 32)).astype(np.int64),
        )


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that occur in a document with a lower id.

    Returns one row per input row with its ``doc_id``, its UTF-8 size ``n_bytes``, the maximal
    ``removed`` spans (end-exclusive) and the ``kept`` bytes. A span may split a multibyte character;
    pass ``kept`` through ``make_valid_utf8`` to get text. Matches are computed on the original input
    and may overlap, but never cross document boundaries.

    Repeats within the same id are retained, so duplicate rows get identical results and are not
    deduplicated against each other. Rows with a null id are left intact and excluded from matching.
    Null text is treated as empty. ``shard_bytes`` controls how much data a task holds in memory and
    does not affect the result.
    """
    if min_length < 2:
        raise ValueError("a passage has at least two bytes")
    blocks_df = materialize(_build_blocks(docs, shard_bytes), compression="none")
    # Expect about four anchors per window length, and size each bucket for shard_bytes / 4 anchors.
    estimated_anchors = (
        4
        * collect_scalar(blocks_df.select(explode("sizes").alias("n")), F.sum("n"))
        // min_length
    )
    buckets = 1 + 4 * estimated_anchors // shard_bytes
    skew_threshold = max(2, shard_bytes // (8 * min_length))
    repeated_df = materialize(
        _find_repeated_anchors(blocks_df, min_length, buckets, skew_threshold)
    )
    num_shards = 1 + collect_scalar(repeated_df, F.sum("load")) // shard_bytes

    def build_payloads(row: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        return _build_shard_payloads(
            _Block.of(row), repeated_anchors, min_length, buckets, num_shards
        )

    def find_matches(payloads: pa.Table) -> pa.Table:
        return _match_shard(payloads, min_length)

    by_block = blocks_df.groupBy("block")
    payloads_df = by_block.cogroup(repeated_df.groupBy("block")).applyInArrow(
        build_payloads, _SHARD_PAYLOAD_SCHEMA
    )
    spans_df = payloads_df.groupBy("shard").applyInArrow(
        find_matches, f"block long, spans {PACKED_TYPE}"
    )
    return by_block.cogroup(spans_df.groupBy("block")).applyInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _build_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, block_bytes):
            data, offsets = get_bytes_and_offsets(batch["text"])
            columns = [
                to_list_array(batch["doc_id"]),
                to_list_array(np.diff(offsets)),
                [zstandard.compress(data)],
            ]
            yield pa.record_batch(columns, names=["doc_ids", "sizes", "data"])

    blocks_df = select_texts(docs).mapInArrow(
        compress_batches, "doc_ids array<long>, sizes array<long>, data binary"
    )
    return blocks_df.withColumn("block", monotonically_increasing_id())


def _find_repeated_anchors(
    blocks_df: DataFrame, length: int, buckets: int, skew_threshold: int
) -> DataFrame:
    """Find each block's repeated and skewed anchors.

    An anchor is repeated if it occurs at least twice in the corpus, and skewed (the ``crowded``
    column) if it occurs at least ``skew_threshold`` times.
    """

    def count_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            _Block.of(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
        ):
            *_, anchors = block.stretches(length, buckets)
            anchors, counts = np.unique(anchors, return_counts=True)
            partial_counts = np.rec.fromarrays(
                [anchors.astype("<u4"), counts], _ANCHOR_COUNT_DTYPE
            )
            offsets = find_run_offsets(anchors >> 32)
            yield pa.record_batch(
                {
                    "bucket": anchors[offsets[:-1]] >> 32,
                    "block": np.full(len(offsets) - 1, block.number),
                    "tallies": pack(partial_counts, offsets),
                }
            )

    def aggregate_counts(rows: pa.Table) -> pa.Table:
        partial_counts, offsets = unpack(rows["tallies"], _ANCHOR_COUNT_DTYPE)
        _, inverse = np.unique(partial_counts["tag"], return_inverse=True)
        counts = np.bincount(inverse, partial_counts["count"])[inverse]
        anchors = rows["bucket"][0].as_py() << 32 | partial_counts["tag"].astype(
            np.int64
        )
        columns = {"block": rows["block"]}
        estimated_bytes = 0
        # A segment spans up to 1.5 * length bytes; a skewed one is sent as up to length / 2 windows.
        for name, min_count, size in (
            ("repeated", 2, 3 * length),
            ("crowded", skew_threshold, length**2),
        ):
            selected = np.flatnonzero(counts >= min_count)
            selected_offsets = np.searchsorted(selected, offsets)
            columns[name] = pack(anchors[selected], selected_offsets)
            estimated_bytes += (
                sum_segments(
                    partial_counts["count"][selected].astype(np.int64), selected_offsets
                )
                * size
                // 2
            )
        return pa.table({**columns, "load": estimated_bytes}).filter(
            estimated_bytes > 0
        )

    counts_df = blocks_df.mapInArrow(
        count_anchors, f"bucket long, block long, tallies {PACKED_TYPE}"
    )
    schema = f"block long, repeated {PACKED_TYPE}, crowded {PACKED_TYPE}, load long"
    return counts_df.groupBy("bucket").applyInArrow(aggregate_counts, schema)


def _build_shard_payloads(
    block: _Block,
    repeated_anchors: pa.Table,
    length: int,
    buckets: int,
    num_shards: int,
) -> pa.Table:
    """Pack the block's candidate segments into one row per target shard."""
    starts, window_counts, anchors = block.stretches(length, buckets)
    is_repeated, is_skewed = (
        np.asarray(
            pc.is_in(anchors, pa.array(unpack(repeated_anchors[name], np.int64)[0]))
        )
        for name in ("repeated", "crowded")
    )
    sizes = window_counts + length - 1
    candidates = np.flatnonzero(is_repeated)
    is_first, duplicate_segments = _deduplicate_within_block(
        block, starts[candidates], sizes[candidates]
    )
    unskewed = candidates[is_first & ~is_skewed[candidates]]
    skewed = candidates[is_first & is_skewed[candidates]]
    window_starts = concat_ranges(starts[skewed], window_counts[skewed])
    is_first, duplicate_windows = _deduplicate_within_block(
        block, window_starts, np.full(len(window_starts), length)
    )
    shard_keys = window_starts = window_starts[is_first]
    if len(window_starts):
        shard_keys = (
            splitmix64(rolling_hashes(block.data, length)[window_starts]) >> 1
        ).astype(np.int64)

    shard_ids, order, shard_offsets = group_by(
        np.append(anchors[unskewed], shard_keys) % num_shards
    )
    starts = np.append(starts[unskewed], window_starts)[order]
    sizes = np.append(sizes[unskewed], np.full(len(window_starts), length))[order]
    records = np.rec.fromarrays(
        [np.asarray(block.ids_at(starts)), starts, sizes], _SEGMENT_DTYPE
    )
    data, byte_offsets = get_bytes_and_offsets(block.strings(starts, sizes))
    # Duplicates found within the block go in an extra payload that passes through to the results.
    local_spans = np.rec.fromarrays(
        _merge_spans(*np.hstack([duplicate_segments, duplicate_windows])), _SPAN_DTYPE
    )
    shard_offsets = np.append(shard_offsets, shard_offsets[-1])
    return pa.table(
        {
            "shard": np.append(shard_ids, -1 - block.number),
            "block": np.full(len(shard_ids) + 1, block.number),
            "stretches": pack(records, shard_offsets),
            "data": pack(data, byte_offsets[shard_offsets]),
            "settled": pack(
                local_spans,
                np.append(np.zeros(len(shard_ids) + 1, int), len(local_spans)),
            ),
        }
    )


def _deduplicate_within_block(
    block: _Block, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate byte ranges by content, keeping those from the block's earliest document.

    Returns a mask of the ranges to keep, and the starts and ends of the duplicates.
    """
    doc_ids = np.asarray(block.ids_at(starts))
    ends = starts + sizes
    _, codes, min_doc_ids = _factorize_strings(block.strings(starts, sizes), doc_ids)
    is_first = doc_ids == min_doc_ids[codes]
    return is_first, np.array([starts[~is_first], ends[~is_first]])


def _factorize_strings(
    strings: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode strings into distinct values, codes and the lowest doc id per value."""
    encoded = pc.dictionary_encode(strings)
    min_doc_ids = np.full(len(encoded.dictionary), _SENTINEL_DOC_ID)
    np.minimum.at(min_doc_ids, encoded.indices.to_numpy(), doc_ids)
    return encoded.dictionary, encoded.indices.to_numpy(), min_doc_ids


def _match_shard(payloads: pa.Table, length: int) -> pa.Table:
    """Return, per payload, the block spans covered by windows that occur in an earlier document."""
    segments, payload_offsets = unpack(payloads["stretches"], _SEGMENT_DTYPE)
    if not len(segments):
        return pa.table({"block": payloads["block"], "spans": payloads["settled"]})
    strings = to_binary_array(
        unpack(payloads["data"], np.uint8)[0], sizes_to_offsets(segments["size"])
    )
    distinct, codes, doc_ids = _factorize_strings(strings, segments["doc_id"])
    data, byte_offsets = get_bytes_and_offsets(distinct)
    min_doc_ids = _earliest_holders(data, byte_offsets, doc_ids, length)

    window_counts = segments["size"] - length + 1
    is_duplicate = (
        np.repeat(segments["doc_id"], window_counts)
        > min_doc_ids[concat_ranges(byte_offsets[codes], window_counts)]
    )
    # Put the payload index in the high bits so the spans of all payloads merge in a single pass.
    positions = concat_ranges(
        offsets_to_segment_ids(payload_offsets) << 32 | segments["start"], window_counts
    )[is_duplicate]
    starts, ends = _merge_spans(positions, positions + length)
    span_offsets = find_run_offsets(starts >> 32)
    spans = pack(
        np.rec.fromarrays([starts.astype("<i4"), ends.astype("<i4")], _SPAN_DTYPE),
        span_offsets,
    )
    return pa.table(
        {
            "block": payloads["block"].take(starts[span_offsets[:-1]] >> 32),
            "spans": spans,
        }
    )


def _earliest_holders(
    data: np.ndarray, limits: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """Return the lowest doc id containing each window of the concatenated strings in ``data``.

    ``limits`` holds the string offsets and ``owners`` their doc ids. Identical windows are adjacent
    in the suffix array, in runs that share a prefix of at least ``length`` bytes. A window that
    extends past the end of its string contributes no doc id.
    """
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        compute_permuted_lcp(data, suffix_array)[suffix_array] < length
    )
    window_counts = np.diff(limits) - length + 1
    doc_ids = np.full(len(data), _SENTINEL_DOC_ID)
    doc_ids[concat_ranges(limits[:-1], window_counts)] = np.repeat(
        owners, window_counts
    )
    min_doc_ids = np.minimum.reduceat(doc_ids[suffix_array], group_starts)
    doc_ids[suffix_array] = np.repeat(
        min_doc_ids, np.diff(group_starts, append=len(data))
    )
    return doc_ids


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return the resulting starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _remove_spans(row: pa.Table, replies: pa.Table) -> pa.Table:
    block, (spans, _) = _Block.of(row), unpack(replies["spans"], _SPAN_DTYPE)
    starts, ends = _merge_spans(spans["start"], spans["end"])
    # Split spans that cross a document boundary.
    num_started = np.searchsorted(starts, block.bounds)
    split_points = np.unique(
        block.bounds[num_started > np.searchsorted(ends, block.bounds, "right")]
    )
    starts, ends = (
        np.sort(np.append(endpoints, split_points)) for endpoints in (starts, ends)
    )
    span_offsets = np.searchsorted(starts, block.bounds)

    doc_starts = block.bounds[offsets_to_segment_ids(span_offsets)]
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    kept_bytes = np.delete(block.data, concat_ranges(starts, ends - starts))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.bounds),
            "removed": to_list_array(removed_spans, span_offsets),
            "kept": to_binary_array(
                kept_bytes, block.bounds - sizes_to_offsets(ends - starts)[span_offsets]
            ),
        }
    )
