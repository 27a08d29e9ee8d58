"""Write token ids to binary shards in shuffled training order.

Document tokens are concatenated into one stream and split into fixed-length sequences. A keyed
Feistel permutation maps each sequence to a slot in the training order, so tasks compute slots
independently without a global sort. Each slot range is written as one shard by a single task. All
sequences have the same byte size, so a reader can resume from any slot with a single seek.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    call_function,
    col,
    inline,
    lit,
    spark_partition_id,
)
from tokenizers import Tokenizer

from shelfpulse.llm.arrays import (
    to_list_array,
    iter_segments,
    splitmix64,
    slice_text_batches,
)
from shelfpulse.llm.corpus import select_texts
from shelfpulse.llm.records import RankCodec
from shelfpulse.llm.tokenizing import broadcast_encoder
from shelfpulse.operators.prefix_sums import with_exclusive_prefix_sum
from shelfpulse.sources.folders import Location
from shelfpulse.sources.workspace import materialize, collect_scalar

MANIFEST = "manifest.json"
INDEX = "index.parquet"
DOCUMENTS = "documents.parquet"

_FEISTEL_ROUNDS = 6
_BLOCK_SCHEMA = (
    "start long, size long, ids binary, palette array<long>, uses array<long>,"
    " documents array<struct<doc_id:long,start:long,n_tokens:long>>"
)
# Broadcast the offsets for up to this many partitions. Above that, use a shuffle join.
_BROADCAST_PARTS = 1 << 21


@dataclass(frozen=True)
class ShardLayout:
    """Metadata for a shard directory, stored as its manifest."""

    tokens: int
    dtype: str
    sequence_length: int
    sequences_per_shard: int
    end_id: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def feistel_permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` through the permutation of ``0 .. size - 1`` determined by ``key``.

    The network's domain is rounded up to a power of four. Out-of-range results are permuted again
    until they are in range (cycle-walking; Black and Rogaway, 2002).
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right + round_key) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_token: str = "<|endoftext|>",
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: str = "epoch-0",
) -> DataFrame:
    """Tokenize all texts, write them to shards in a new folder, and return the sequence index.

    The index contains ``slot``, ``sequence`` (position in the stream), ``shard``, ``byte_offset``
    within the shard, ``n_tokens`` excluding padding, and the ``crc32`` of the stored bytes. It is
    saved alongside the shards, as is each ``doc_id``'s ``start`` offset in the stream. The manifest
    is written last. Token ids are little-endian: 16-bit if the vocabulary fits, otherwise 32-bit.

    The stream follows row order; sort ``docs`` first to make it independent of partitioning. Every
    row ends with ``end_token``, so a null or empty text yields only that token. Duplicate rows and
    rows with null ids are included. The last sequence is padded with ``end_token``. Empty input
    produces a manifest and no shards.
    """
    if sequence_length < 1 or sequences_per_shard < 1:
        raise ValueError("sequences and shards cannot be empty")
    spark = docs.sparkSession
    target = Location(docs.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab()
    end_id = vocabulary[end_token]
    dtype = "<u2" if max(vocabulary.values()) < 1 << 16 else "<u4"

    blocks = materialize(
        _build_token_blocks(docs, tokenizer_file, end_id, dtype), compression="zstd"
    )
    token_count = collect_scalar(blocks, F.sum("size"))
    palette = _build_palette(blocks, dtype)
    blocks = _with_stream_offsets(blocks)
    layout = ShardLayout(
        token_count, dtype, sequence_length, sequences_per_shard, end_id, key
    )
    shard = call_function("div", "slot", lit(sequences_per_shard)).cast("int")
    fragments = _split_into_fragments(blocks, layout, palette).repartitionById(
        max(1, layout.shards), shard
    )
    fragments = fragments.sortWithinPartitions("slot", "start")
    _write_shards(fragments, target.uri, layout, palette).write.parquet(
        (target / INDEX).path
    )
    doc_offsets = blocks.select("lead", inline("documents"))
    doc_offsets = doc_offsets.select(
        "doc_id", (col("lead") + col("start")).alias("start"), "n_tokens"
    )
    doc_offsets.write.parquet((target / DOCUMENTS).path)
    (target / MANIFEST).create_text(json.dumps(asdict(layout), indent=2))
    return spark.read.parquet((target / INDEX).path)


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences from a completed folder (URI or absolute path), starting at ``first_slot``."""
    fs, root = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    if first_slot >= layout.sequences:
        return
    first_shard, slot_offset = divmod(first_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.shards):
        with fs.open_input_file(f"{root}/{_shard_name(shard)}") as file:
            file.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while sequence_bytes := file.read(layout.stride):
                yield np.frombuffer(sequence_bytes, layout.dtype)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path. Arrow needs ``s3://`` instead of Hadoop's ``s3a://``."""
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _build_token_blocks(
    docs: DataFrame, tokenizer_file: str, end_id: int, dtype: str
) -> DataFrame:
    """Tokenize documents into blocks, each with a ``start`` offset within its partition ``part``.

    Each block's ``ids`` are compressed with a block-local ``palette``; ``uses`` holds token counts.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in slice_text_batches(batches):
            ids, offsets = encoder().encode(batch["text"], end_id)
            token_counts = np.bincount(ids)
            palette = np.argsort(-token_counts, kind="stable")[
                : np.count_nonzero(token_counts)
            ]
            documents = pa.StructArray.from_arrays(
                [batch["doc_id"], start + offsets[:-1], np.diff(offsets)],
                ["doc_id", "start", "n_tokens"],
            )
            yield pa.record_batch(
                {
                    "start": [start],
                    "size": [len(ids)],
                    "ids": [RankCodec(palette.astype(dtype)).encode(ids)],
                    "palette": to_list_array(palette),
                    "uses": to_list_array(token_counts[palette]),
                    "documents": to_list_array(documents),
                }
            )
            start += len(ids)

    return (
        select_texts(docs)
        .mapInArrow(tokenize, _BLOCK_SCHEMA)
        .withColumn("part", spark_partition_id())
    )


def _build_palette(blocks: DataFrame, dtype: str) -> np.ndarray:
    """Collect distinct token ids, most frequent first. The result is bounded by vocabulary size."""
    token_counts = (
        blocks.select(inline(arrays_zip("palette", "uses")))
        .groupBy("palette")
        .sum("uses")
    )
    ids, totals = map(np.asarray, token_counts.toArrow().columns)
    return ids[np.lexsort((ids, -totals))].astype(dtype)


def _with_stream_offsets(blocks: DataFrame) -> DataFrame:
    """Add ``lead``, the token count of all preceding partitions (one per tokenization task)."""
    part_sizes = materialize(blocks.groupBy("part").agg(F.sum("size").alias("size")))
    offsets = materialize(
        with_exclusive_prefix_sum(part_sizes, "lead", col("size"), [], ["part"]).drop(
            "size"
        )
    )
    return blocks.join(
        broadcast(offsets) if offsets.count() <= _BROADCAST_PARTS else offsets, "part"
    )


def _split_into_fragments(
    blocks: DataFrame, layout: ShardLayout, palette: np.ndarray
) -> DataFrame:
    """Split blocks at sequence boundaries into fragments with a ``slot`` and stream ``start``."""
    length = layout.sequence_length

    def split_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RankCodec(palette)
        for block in (row for batch in batches for row in batch.to_struct_array()):
            block_codec = RankCodec(
                np.asarray(block["palette"].values).astype(layout.dtype)
            )
            start, ids = block["start"].as_py(), block_codec.decode(
                block["ids"].as_buffer()
            )
            offsets = np.append(
                np.arange(-(start % length), len(ids), length).clip(0), len(ids)
            )
            starts = start + offsets[:-1]
            slots = feistel_permute(starts // length, layout.sequences, layout.key)
            fragments = [
                codec.encode(fragment) for fragment in iter_segments(ids, offsets)
            ]
            yield pa.record_batch({"slot": slots, "start": starts, "ids": fragments})

    stream_blocks = blocks.select(
        (col("lead") + col("start")).alias("start"), "palette", "ids"
    )
    return stream_blocks.mapInArrow(split_blocks, "slot long, start long, ids binary")


def _write_shards(
    fragments: DataFrame, folder: str, layout: ShardLayout, palette: np.ndarray
) -> DataFrame:
    """Write sorted fragments to shards as a side effect of evaluating the returned index.

    Writes are idempotent: each shard is renamed into place only when complete, and every attempt
    writes the same bytes. Task failures, retries and speculative execution are therefore safe.
    """
    columns = ("slot", "sequence", "shard", "byte_offset", "n_tokens", "crc32")

    def assemble_sequences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, bytes]]:
        codec = RankCodec(palette)
        rows = (row for batch in batches for row in batch.to_pylist())
        for (slot, sequence_id), group in groupby(
            rows, lambda row: (row["slot"], row["start"] // layout.sequence_length)
        ):
            yield slot, sequence_id, b"".join(
                codec.decode(fragment["ids"]) for fragment in group
            )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(folder)
        padding = np.full(layout.sequence_length, layout.end_id, layout.dtype)
        per_shard = layout.sequences_per_shard
        for shard, sequences in groupby(
            assemble_sequences(batches), lambda seq: seq[0] // per_shard
        ):
            temp_path = f"{root}/_draft-{uuid4().hex}"
            index = []
            fs.create_dir(root)
            with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
                for slot, sequence_id, ids in sequences:
                    padded = ids + padding.tobytes()[len(ids) :]
                    file.write(padded)
                    offset, n_tokens = (
                        slot % per_shard * layout.stride,
                        len(ids) // padding.itemsize,
                    )
                    index.append(
                        (slot, sequence_id, shard, offset, n_tokens, zlib.crc32(padded))
                    )
            fs.move(temp_path, f"{root}/{_shard_name(shard)}")
            yield pa.record_batch(list(np.array(index, np.int64).T), names=columns)

    return fragments.mapInArrow(
        write_partition, ", ".join(f"{name} long" for name in columns)
    )
