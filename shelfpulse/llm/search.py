"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes the documents it reads, so building the index shuffles no text. Only document
frequencies are aggregated, and every shard scores with those global statistics. Merging the
per-shard top k therefore gives the exact global top k.

Queries are broadcast to the shards in blocks of bounded size. The shards are searched in waves of
increasing size, and each wave uses the k-th best scores so far as its pruning thresholds. Later
shards therefore skip more documents and return very few hits.

Each shard is stored as one compressed value and is decompressed only by the task that processes it.
An executor thus holds one decompressed shard per core, regardless of how many a partition has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    octet_length,
    spark_partition_id,
)

from shelfpulse.llm.arrays import (
    EncodedTexts,
    sizes_to_offsets,
    flatten_to_numpy,
    group_by,
    lower_words,
    offsets_to_segment_ids,
    slice_text_batches,
)
from shelfpulse.llm.corpus import select_texts
from shelfpulse.llm.wand import Bm25, Searcher, build_shard
from shelfpulse.operators.prefix_sums import with_exclusive_prefix_sum
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.sources.workspace import materialize, empty_dataframe

SHARD_BYTES, SHARD_DOCUMENTS = 8 << 20, 4096
# Approximate size in bytes of the terms in a query block. A single query may exceed it.
QUERY_BLOCK_BYTES = 24 << 20
_WAVE_GROWTH = 8
_SHARD_SCHEMA = "documents long, words long, shard binary"
_HIT_SCHEMA = "query_id long, doc_id long, score double"


@dataclass(frozen=True)
class SearchIndex:
    """Materialized ``shards``, their partition count (``parts``) and the corpus statistics."""

    shards: DataFrame
    terms: DataFrame
    parts: int
    documents: int
    words: int


def build_index(docs: DataFrame) -> SearchIndex:
    """Build an inverted index of ASCII-lowercased words and store it in the shared workspace.

    Rows with a null id cannot be retrieved and are excluded. Texts without words count as documents
    of length 0, and every duplicate row counts towards the statistics.
    """

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SHARD_BYTES):
            for start in range(0, len(batch), SHARD_DOCUMENTS):
                rows = batch.slice(start, SHARD_DOCUMENTS)
                yield _serialize_shard(
                    pa.record_batch(build_shard(rows["doc_id"], rows["text"]))
                )
                pa.default_memory_pool().release_unused()

    def extract_doc_freqs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _deserialize_shards(batches):
            columns = [shard["terms"].flatten(), shard["list_sizes"].flatten()]
            yield pa.record_batch(columns, ["term", "holders"])

    shards = select_texts(docs).dropna().mapInArrow(index_batches, _SHARD_SCHEMA)
    shards = shards.withColumn("part", spark_partition_id())
    shards = materialize(shards, compression="none", large_rows=True)
    terms = materialize(
        shards.mapInArrow(extract_doc_freqs, "term string, holders int")
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"))
    )
    totals = shards.agg(F.max("part") + 1, F.sum("documents"), F.sum("words")).first()
    return SearchIndex(shards, terms, *(total or 0 for total in totals))


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    query_block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top ``k`` hits for each ``query_id``.

    A query is the set of words in its ``text``, with no size limit, and rows with the same id form
    one query. Only documents that share a word with a query match, so it may return fewer than
    ``k`` rows. Queries without words or with a null id return none. Ties are broken by the smaller
    ``doc_id``. Duplicate corpus rows are returned as separate hits, within the top ``k``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    bm25 = Bm25(k1, b, index.documents, index.words / max(index.documents, 1))
    query_terms = materialize(_extract_query_terms(queries))
    query_sizes = query_terms.groupBy("query_id").agg(
        F.sum(octet_length("term") + 4).alias("load")
    )
    blocks = materialize(
        with_exclusive_prefix_sum(
            query_sizes, "before", col("load"), [], ["query_id"]
        ).select("query_id", floor(col("before") / query_block_bytes).alias("block"))
    )
    by_term = query_terms.join(blocks, "query_id").groupBy("block", "term")
    by_term = by_term.agg(collect_set("query_id").alias("askers"))
    terms = materialize(by_term.join(index.terms, "term").sortWithinPartitions("block"))
    results = [empty_dataframe(queries.sparkSession, f"{_HIT_SCHEMA}, rank int")]
    for (block_id,) in terms.select("block").distinct().collect():
        block_terms = terms.filter(col("block") == block_id).drop("block")
        results.append(_search_block(index, block_terms, bm25, k, results[0]))
    return reduce(DataFrame.union, results).select(
        "query_id", "rank", "doc_id", "score"
    )


def _serialize_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize a shard into a single row matching ``_SHARD_SCHEMA``."""
    sink = pa.BufferOutputStream()
    doc_lengths = flatten_to_numpy(shard["lengths"])
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, shard.schema, options=options) as stream:
        stream.write_batch(shard)
    row = [len(doc_lengths)], [doc_lengths.sum()], [sink.getvalue().to_pybytes()]
    return pa.record_batch(list(row), ["documents", "words", "shard"])


def _deserialize_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the stored shards, decompressing one at a time."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for serialized in batch["shard"]:
            yield from pa.ipc.open_stream(serialized.as_buffer(), options=options)
    pa.default_memory_pool().release_unused()


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = lower_words(batch["text"])
            pairs, _, _ = group_by(
                offsets_to_segment_ids(words.bounds) << 32 | words.codes
            )
            terms = words.vocabulary.take(pairs & 0xFFFFFFFF)
            yield pa.record_batch(
                {"query_id": batch["doc_id"].take(pairs >> 32), "term": terms}
            )

    texts = select_texts(
        queries.select(col("query_id").alias("doc_id"), "text")
    ).dropna()
    return texts.mapInArrow(tokenize_batches, "query_id long, term string")


def _search_block(
    index: SearchIndex, block_terms: DataFrame, bm25: Bm25, k: int, top_hits: DataFrame
) -> DataFrame:
    """Run one query block over all shards in waves, merging the hits into ``top_hits``.

    ``block_terms`` holds each term's query ids (``askers``) and document frequency (``holders``).
    """
    broadcast = block_terms.sparkSession.sparkContext.broadcast
    terms = block_terms.toArrow()
    query_ids, order, offsets = group_by(flatten_to_numpy(terms["askers"]))
    term_ids = offsets_to_segment_ids(
        sizes_to_offsets(pc.list_value_length(terms["askers"]))
    )[order].astype(np.int32)
    doc_freqs = np.asarray(terms["holders"])
    query_block = broadcast(
        (query_ids, doc_freqs, terms["term"].combine_chunks(), term_ids, offsets)
    )

    thresholds = np.zeros(len(query_ids))
    start_partition = 0
    end_partition = block_terms.sparkSession.sparkContext.defaultParallelism
    while start_partition < index.parts:
        if start_partition:
            kth_hits = top_hits.filter(col("rank") == k).toArrow()
            thresholds[np.searchsorted(query_ids, kth_hits["query_id"])] = kth_hits[
                "score"
            ]
        wave_shards = index.shards.filter(
            col("part").between(start_partition, end_partition - 1)
        )
        hits = _hits(wave_shards, query_block, broadcast(thresholds), bm25, k).union(
            top_hits.drop("rank")
        )
        top_hits = materialize(
            top_n_per_group(hits, ["query_id"], "score", "doc_id", k)
        )
        start_partition = end_partition
        end_partition = end_partition * _WAVE_GROWTH
    query_block.destroy()
    return top_hits


def _hits(
    shards: DataFrame, query_block: Broadcast, thresholds: Broadcast, bm25: Bm25, k: int
) -> DataFrame:
    def search_shard(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        query_ids, doc_freqs, *encoded = query_block.value
        queries = EncodedTexts(*encoded)
        searcher = Searcher(shard, queries.vocabulary, doc_freqs, bm25)
        for query_indices, doc_ids, scores in searcher.search(
            queries, thresholds.value, k
        ):
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_indices],
                    "doc_id": doc_ids,
                    "score": scores,
                }
            )

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _deserialize_shards(batches):
            yield from search_shard(shard)

    return shards.mapInArrow(search_batches, _HIT_SCHEMA)
