"""Pack fixed-width records into one column to shuffle large numbers of small values.

A task emits one row per target partition. With few partitions, a row holds thousands of records and
is compressed. With very many, it holds only a few and stays uncompressed to avoid per-row overhead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike

from shelfpulse.llm.arrays import to_binary_array, get_bytes_and_offsets

PACKED_TYPE = "struct<compressed:boolean,bytes:binary>"

_COMPRESSION_THRESHOLD = 512


def pack(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the records between each pair of consecutive offsets into a ``PACKED_TYPE`` value."""
    compress = zstandard.ZstdCompressor(level=1).compress
    width = records.itemsize
    rows = to_binary_array(
        np.ascontiguousarray(records).view(np.uint8), offsets * width
    )
    should_compress = pa.array(np.diff(offsets) * width >= _COMPRESSION_THRESHOLD)
    # Group bytes by their position in the record to improve compression.
    compressed = [
        compress(_transpose_bytes(row, -1, width))
        for row in rows.filter(should_compress).to_pylist()
    ]
    rows = pc.replace_with_mask(rows, should_compress, pa.array(compressed, rows.type))
    return pa.StructArray.from_arrays([should_compress, rows], ["compressed", "bytes"])


def unpack(column: pa.ChunkedArray, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Return all records in a ``PACKED_TYPE`` column and the offsets that delimit each row."""
    decompress = zstandard.ZstdDecompressor().decompress
    width = np.dtype(dtype).itemsize
    is_compressed, rows = column.combine_chunks().flatten()
    decompressed = [
        _transpose_bytes(decompress(row), width, -1)
        for row in rows.filter(is_compressed).to_pylist()
    ]
    data, offsets = get_bytes_and_offsets(
        pc.replace_with_mask(rows, is_compressed, pa.array(decompressed, rows.type))
    )
    return data.view(dtype), offsets // width


class RankCodec:
    """Compresses integers as their ranks in ``palette``, which is sorted by descending frequency.

    Most ranks are small, so their high bytes compress to almost nothing.
    """

    def __init__(self, palette: np.ndarray) -> None:
        self.palette = palette
        self.ranks = np.zeros(int(palette.max(initial=0)) + 1, palette.dtype)
        self.ranks[palette] = np.arange(len(palette))
        self.compress = zstandard.ZstdCompressor(level=1).compress
        self.decompress = zstandard.ZstdDecompressor().decompress

    def encode(self, values: np.ndarray) -> bytes:
        return self.compress(
            _transpose_bytes(self.ranks.take(values), -1, self.palette.itemsize)
        )

    def decode(self, data: bytes) -> np.ndarray:
        byte_planes = np.frombuffer(self.decompress(data), np.uint8).reshape(
            self.palette.itemsize, -1
        )
        return self.palette.take(
            np.stack(byte_planes, axis=1).view(self.palette.dtype).ravel()
        )


def _transpose_bytes(data: bytes, n_rows: int, n_columns: int) -> bytes:
    return np.frombuffer(data, np.uint8).reshape(n_rows, n_columns).T.tobytes()
