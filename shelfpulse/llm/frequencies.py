"""Corpus-wide item counts and per-text sums of item values.

The item table grows with the corpus, so it cannot be broadcast, and its most frequent items would
skew a join. A bounded set of frequent items is therefore broadcast and looked up map-side. Only
occurrences of the remaining, rarer items are shuffled and joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from shelfpulse.llm.arrays import (
    EncodedTexts,
    to_list_array,
    sum_segments,
    slice_text_batches,
)
from shelfpulse.sources.workspace import materialize, collect_scalar

MAX_FREQUENT_ITEMS = 1 << 20
# Longer items are excluded from the broadcast table so that its size in bytes is also bounded.
MAX_FREQUENT_ITEM_BYTES = 32
_MERGE_ROWS = 1 << 19
_SLICE_BYTES = 2 << 20

Splitter = Callable[[pa.Array], EncodedTexts]


class Lookup(NamedTuple):
    """A text splitter and a materialized table of every ``item``, its ``uses`` and its values.

    The output has the item count in the column named by ``length``, and the sum of each column
    in ``values``.
    """

    split: Splitter
    table: DataFrame
    length: str
    values: Sequence[str]


def count_items(texts_df: DataFrame, splitter: Splitter, item_type: str) -> DataFrame:
    """Count each ``item`` in all texts (``uses``) and in texts flagged ``train`` (``count``)."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("item", use_threads=False)
        totals = groups.aggregate([("uses", "sum"), ("count", "sum")])
        return totals.rename_columns(["item", "uses", "count"])

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            vocabulary, codes, offsets = splitter(batch["text"])
            is_train = np.repeat(np.asarray(batch["train"]), np.diff(offsets))
            total_counts, train_counts = (
                np.bincount(c, minlength=len(vocabulary))
                for c in (codes, codes[is_train])
            )
            buffer.append(
                pa.table(
                    {"item": vocabulary, "uses": total_counts, "count": train_counts}
                )
            )
            if sum(map(len, buffer)) > _MERGE_ROWS:
                yield from merge_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    schema = f"item {item_type}, uses long, count long"
    partial_counts_df = texts_df.select("text", "train").mapInArrow(
        count_partition, schema
    )
    return partial_counts_df.groupBy("item").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def sum_lookups(
    texts_df: DataFrame,
    lookups: Sequence[Lookup],
    max_frequent_items: int = MAX_FREQUENT_ITEMS,
) -> DataFrame:
    """Replace each row's ``text`` with the item count and value sums for every lookup."""
    broadcast = texts_df.sparkSession.sparkContext.broadcast
    broadcast_lookups = [
        (lookup.split, broadcast(_get_frequent_items(lookup, max_frequent_items)))
        for lookup in lookups
    ]
    fields = [field for field in texts_df.schema if field.name != "text"]
    for lookup in lookups:
        fields.append(StructField(lookup.length, LongType()))
        fields += [StructField(value_col, DoubleType()) for value_col in lookup.values]
        rare_items_type = ArrayType(lookup.table.schema["item"].dataType)
        fields.append(StructField(f"{lookup.length}_rare", rare_items_type))
    names = [field.name for field in fields]

    def apply_broadcast_lookups(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            columns = batch.drop_columns(["text"]).columns
            for splitter, frequent_items in broadcast_lookups:
                columns += _sum_frequent_items(
                    splitter(batch["text"]), frequent_items.value
                )
            yield pa.record_batch(columns, names=names)

    partial_sums_df = texts_df.mapInArrow(apply_broadcast_lookups, StructType(fields))
    result_df = partial_sums_df = materialize(
        partial_sums_df.withColumn("_row", monotonically_increasing_id())
    )
    for lookup, (_, frequent_items) in zip(lookups, broadcast_lookups):
        frequent_items.destroy()
        rare_col = f"{lookup.length}_rare"
        rare_sums_df = (
            partial_sums_df.select("_row", explode(rare_col).alias("item"))
            .join(lookup.table, "item")
            .groupBy("_row")
            .agg(
                struct(
                    *(F.sum(value_col).alias(value_col) for value_col in lookup.values)
                ).alias("_tail")
            )
        )
        totals = {
            v: col(v) + coalesce(col("_tail")[v], lit(0.0)) for v in lookup.values
        }
        result_df = (
            result_df.join(rare_sums_df, "_row", "left")
            .withColumns(totals)
            .drop(rare_col, "_tail")
        )
    return result_df.drop("_row")


def _get_frequent_items(lookup: Lookup, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent items.

    Frequencies are bucketed on a log2 scale in steps of 1/16, so at most 1,024 buckets are sorted.
    """
    short_items_df = lookup.table.filter(
        octet_length(col("item").cast("string")) <= MAX_FREQUENT_ITEM_BYTES
    )
    short_items_df = short_items_df.withColumn("level", floor(16 * log2("uses")) + 1)
    cumulative_count = F.sum("count").over(Window.orderBy(desc("level")))
    histogram_df = (
        short_items_df.groupBy("level").count().withColumn("so_far", cumulative_count)
    )
    cutoff_level = collect_scalar(
        histogram_df.filter(col("so_far") > limit), F.max("level")
    )
    frequent_df = short_items_df.filter(col("level") > cutoff_level).select(
        "item", *lookup.values
    )
    return frequent_df.toArrow().combine_chunks()


def _sum_frequent_items(encoded: EncodedTexts, frequent_items: pa.Table) -> list:
    """Return each text's item count, value sums over frequent items, and list of remaining items."""
    vocabulary, codes, offsets = encoded
    vocab_indices = np.asarray(
        pc.index_in(frequent_items["item"], value_set=vocabulary).fill_null(-1)
    )
    matched_rows = np.flatnonzero(vocab_indices >= 0)
    columns = [np.diff(offsets)]
    for column in frequent_items.columns[1:]:
        values = np.zeros(len(vocabulary))
        values[vocab_indices[matched_rows]] = np.asarray(column.take(matched_rows))
        columns.append(sum_segments(values[codes], offsets))
    is_rare = np.ones(len(vocabulary), bool)
    is_rare[vocab_indices[matched_rows]] = False
    rare_positions = np.flatnonzero(is_rare[codes])
    return [
        *columns,
        to_list_array(
            vocabulary.take(codes[rare_positions]),
            np.searchsorted(rare_positions, offsets),
        ),
    ]
