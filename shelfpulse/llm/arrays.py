"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum bytes of text per slice, to bound task memory. A longer text gets its own slice.
SLICE_BYTES = 4 << 20


class EncodedTexts(NamedTuple):
    """Dictionary-encoded texts: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        for start, end in iter_chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy() + 1, max_bytes
        ):
            yield batch.slice(start, end - start)


def iter_chunk_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges with a total size of at most ``max_size``, or one oversized item."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def split_words(texts: pa.Array) -> EncodedTexts:
    """Split the texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = pc.dictionary_encode(word_lists.flatten())
    vocabulary = words.dictionary
    codes = words.indices.to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    # Drop the empty tokens produced by leading or trailing whitespace.
    if (empty_code := vocabulary.index("").as_py()) >= 0:
        empty_indices = np.flatnonzero(codes == empty_code)
        codes = np.delete(codes, empty_indices)
        offsets = offsets - np.searchsorted(empty_indices, offsets)
        codes -= codes > empty_code
        vocabulary = pa.concat_arrays(
            [vocabulary[:empty_code], vocabulary[empty_code + 1 :]]
        )
    return EncodedTexts(vocabulary, codes, offsets)


def lower_words(texts: pa.Array) -> EncodedTexts:
    """Lowercase ASCII letters and split the texts into words."""
    return split_words(pc.ascii_lower(texts))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, given in elements, not bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``; defaults to a single list."""
    list_offsets = pa.array([0, len(values)] if offsets is None else offsets).cast(
        pa.int32()
    )
    return pa.ListArray.from_arrays(list_offsets, values)


def flatten_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a numeric list column into a NumPy array."""
    return np.asarray(pc.list_flatten(column))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to zero."""
    totals = np.zeros(len(offsets) - 1, values.dtype)
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    totals[nonempty_indices] = np.add.reduceat(values, offsets[nonempty_indices])
    return totals


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def group_by(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the stable sort indices and the group offsets."""
    order = np.argsort(keys, kind="stable")
    offsets = find_run_offsets(keys[order])
    return keys[order[offsets[:-1]]], order, offsets


def iter_segments(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over the slices of ``values`` between consecutive offsets."""
    return (values[start:end] for start, end in pairwise(offsets.tolist()))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value by summing the hashes of its (position, byte) pairs."""
    data, offsets = get_bytes_and_offsets(values)
    positions = concat_ranges(np.ones(len(values), np.int64), np.diff(offsets)).view(
        np.uint64
    )
    return sum_segments(
        splitmix64((positions << 8 | data) * np.uint64(0x9E3779B97F4A7C15)), offsets
    )
