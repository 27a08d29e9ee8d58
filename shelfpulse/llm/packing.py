"""Pack documents into training sequences without splitting those that fit in one.

Executors tokenize the documents and count the chunks of each length. Packing patterns are fitted to
that histogram, which has one entry per length, and each chunk's position is then derived from its
rank among the chunks of the same length. The corpus is therefore packed globally, while each task
only processes a range of chunks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from shelfpulse.functions.columns import get_temp_column_name, verbatim
from shelfpulse.llm.arrays import to_binary_array, concat_ranges, slice_text_batches
from shelfpulse.llm.corpus import select_texts
from shelfpulse.llm.patterns import PackingPlan, plan_sequences
from shelfpulse.llm.tokenizing import broadcast_encoder
from shelfpulse.operators.prefix_sums import with_exclusive_prefix_sum
from shelfpulse.sources.workspace import materialize

_SLOT_FIELDS = ("first_rank", "end_rank", "sequences", "first_sequence", "offset")


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id`` and split into chunks of up to ``capacity`` tokens.

    Each chunk has a ``doc_id``, a zero-based index ``piece``, its ``start`` offset in the document,
    its ``length`` and its token ``ids`` as little-endian uint32 values. A null or empty text yields
    only the EOS token. Duplicate rows and rows with null ids are chunked like any other row.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_ids, doc_offsets = get_encoder().encode(batch["text"], eos_token_id)
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_offsets = np.append(
                doc_offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), chunk_offsets
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(docs).mapInArrow(chunk_batches, schema)


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in it, both zero-based without gaps.

    Chunks need a ``doc_id``, a ``piece`` and a ``length`` from 1 to ``capacity``. All other columns
    are shuffled with them, so drop ``ids`` first if only the positions are needed. Chunks of the
    same length are assigned round-robin, ordered by a hash of ``doc_id`` and ``piece``. Duplicate
    chunks each get a position, in different sequences as long as their pattern has enough.
    """
    columns = chunks.drop("sequence_id", "offset").columns
    row_id_col, rank_col, slot_col = (
        get_temp_column_name(chunks, name) for name in ("row", "rank", "slot")
    )
    chunks = materialize(chunks.withColumn(row_id_col, monotonically_increasing_id()))
    length = col("length").cast("long")
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(length.between(1, capacity), length)
    for size, count in chunks.groupBy(valid_length).count().collect():
        if size is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[size] = count

    order_by = [xxhash64("doc_id", "piece"), "doc_id", "piece", row_id_col]
    ranked = with_exclusive_prefix_sum(chunks, rank_col, lit(1), ["length"], order_by)
    # Small enough to broadcast: a plan has a few layouts per length, regardless of the chunk count.
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram))
    )
    slots = broadcast(slots.select("length", struct(*_SLOT_FIELDS).alias(slot_col)))
    first_rank, end_rank, n_sequences, first_sequence, offset = (
        col(slot_col)[f] for f in _SLOT_FIELDS
    )
    rank_in_slot = col(rank_col) - first_rank
    return (
        ranked.join(slots, "length")
        .filter((rank_in_slot >= 0) & (col(rank_col) < end_rank))
        .select(
            *map(verbatim, columns),
            (first_sequence + rank_in_slot % n_sequences).alias("sequence_id"),
            (offset + call_function("div", rank_in_slot, n_sequences) * length).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its token ``ids`` and chunk ``doc_ids`` and ``lengths``."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _build_slot_table(plan: PackingPlan) -> pa.Table:
    """Build a lookup table of the chunk rank range assigned to each length in each layout."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for layout, n_sequences in plan:
        offset = 0
        for length, per_sequence in layout:
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + per_sequence * n_sequences,
            )
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    n_sequences,
                    first_sequence,
                    offset,
                )
            )
            offset += length * per_sequence
        first_sequence += n_sequences
    columns = np.array(rows, np.int64).reshape(-1, 1 + len(_SLOT_FIELDS)).T
    return pa.table(list(columns), names=["length", *_SLOT_FIELDS])
