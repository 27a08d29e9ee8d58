"""Near-duplicate detection: circulant MinHash, LSH, exact Jaccard checks and connected components.

Texts with the same shingle set collapse into one node. The smallest set in each LSH bucket is its
leader, and buckets whose leaders themselves have the same leader form a candidate group. Two nodes
that share a bucket therefore share a group, and a text is shuffled once per group rather than once
per band or pair. A task compares the full shingle sets of a group and emits one edge per node,
which is enough to preserve connectivity.

A group too large for one task is pruned with exact bounds and then split into tiles (blocks of
pairwise comparisons). No matching candidate pair is ever lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from shelfpulse.llm.arrays import sizes_to_offsets, to_list_array, slice_text_batches
from shelfpulse.llm.corpus import (
    filter_by_row_keys,
    row_key,
    text_or_empty,
    deduplicate_by_key,
)
from shelfpulse.llm.minhash import (
    CirculantMinHash,
    Likeness,
    cluster_by_jaccard,
    iter_shingle_sets,
)
from shelfpulse.operators.graphs import connected_components
from shelfpulse.operators.joins import join_dimension
from shelfpulse.sources.workspace import materialize

# Approximate limits on the number of shingles and sets that a task compares at once.
TILE_SHINGLES, TILE_MEMBERS = 1 << 21, 4096
_SLICE_BYTES = 2 << 20


def find_near_duplicates(
    docs: DataFrame, likeness: Likeness = Likeness(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and the row with that id
    is kept. Null texts and texts without words match nothing. A null id is used as the component id
    only if the component has no other id. If two texts in a component share that id, only one is
    kept. Exact duplicate rows all get the same result.
    """
    return _find_components(docs, likeness, tile_shingles).select(
        col("key.doc_id").alias("doc_id"),
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
        (col("key") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, without duplicate rows."""
    components = _find_components(docs, likeness, TILE_SHINGLES)
    return filter_by_row_keys(
        docs, components.filter(col("key") == col("keeper")).select("key")
    )


def _find_components(
    docs: DataFrame, likeness: Likeness, tile_shingles: int
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and component representative (``keeper``)."""
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    sketches = materialize(_compute_sketches(texts, likeness))
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    nodes = materialize(
        sketches.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(min_key.alias("key"), first("buckets").alias("buckets"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = materialize(_build_candidate_groups(nodes))
    tiles, verified_edges = _tiles(members, texts, likeness, tile_shingles)
    components = connected_components(_links(tiles, likeness).union(verified_edges))

    node_components = materialize(
        nodes.join(components, "node", "left").select(
            "digest", "key", coalesce("component", "node").alias("component")
        )
    )
    representatives = node_components.groupBy("component").agg(min_key.alias("keeper"))
    by_digest = join_dimension(
        node_components.drop("key"), representatives, "component"
    )
    return sketches.join(by_digest, "digest", "left").select(
        "key", "size", coalesce("keeper", "key").alias("keeper")
    )


def _compute_sketches(texts: DataFrame, likeness: Likeness) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = None
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            hasher = hasher or CirculantMinHash(likeness)
            shingle_sets = list(
                iter_shingle_sets(batch["text"], likeness.shingle_words)
            )
            buckets = hasher.buckets(shingle_sets)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        hashlib.blake2b(s, digest_size=16).digest()
                        for s in shingle_sets
                    ],
                    "buckets": to_list_array(
                        buckets.ravel(), np.arange(len(shingle_sets) + 1) * hasher.bands
                    ),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches, f"key {key_type}, size long, digest binary, buckets array<long>"
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return each candidate group's ``leader`` with its members' ``node``, ``key`` and ``size``.

    ``company`` is the total size of a node's shared buckets. It serves as a centrality score, as it
    is highest at the centre of a dense cluster.
    """
    # Use the same ordering in every band, so similar texts tend to get the same leader in each.
    sort_key = (shiftleft("size", 32) + F.hash("node")).alias("order")
    node_buckets = nodes.select("node", sort_key, explode("buckets").alias("bucket"))
    bucket_leaders = (
        node_buckets.groupBy("bucket")
        .agg(min_by("node", "order"), F.min("order"), count("*"))
        .toDF("bucket", "first", "order", "nodes")
        .filter(col("nodes") > 1)
    )
    node_leaders = materialize(
        join_dimension(node_buckets.drop("order"), bucket_leaders, "bucket")
        .groupBy("node")
        .agg(collect_set("first"), min_by("first", "order"), F.sum("nodes"))
        .toDF("node", "firsts", "leader", "company")
    )
    return (
        node_leaders.select("node", "company", explode("firsts").alias("first"))
        .join(node_leaders.select(col("node").alias("first"), "leader"), "first")
        .groupBy("node")
        .agg(collect_set("leader").alias("leaders"), F.max("company").alias("company"))
        .join(nodes, "node")
        .select(explode("leaders").alias("leader"), "node", "key", "size", "company")
    )


def _member_weight(tile_shingles: int) -> Column:
    """Return a member's weight in a tile, with a lower bound that limits the members per tile."""
    return greatest("size", lit(tile_shingles // TILE_MEMBERS))


def _tiles(
    members: DataFrame, texts: DataFrame, likeness: Likeness, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the (``tile``, ``node``, ``text``) rows to compare and the edges already verified."""
    group_weights = members.groupBy("leader").agg(
        F.sum(_member_weight(tile_shingles)).alias("load")
    )
    large_groups = materialize(
        group_weights.filter(col("load") > tile_shingles).select("leader")
    )
    members = members.join(deduplicate_by_key(texts, "key"), "key").drop("key")
    single_tile_cols = array("leader").alias("tile"), "node", "text"
    if large_groups.isEmpty():
        return members.select(*single_tile_cols), large_groups.select(
            "leader", "leader"
        )
    members = materialize(members, compression="zstd")
    tiles, verified_edges = _split_large_groups(
        members.join(large_groups, "leader", "left_semi"), likeness, tile_shingles
    )
    return (
        tiles.union(
            members.join(large_groups, "leader", "left_anti").select(*single_tile_cols)
        ),
        verified_edges,
    )


def _split_large_groups(
    members: DataFrame, likeness: Likeness, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Prune oversized candidate groups in linear time, then split them into tiles.

    Members that match the most central one, such as near copies of a page, need not be compared
    with each other. Members with too many shingles unique within the group, such as pages that
    share only boilerplate, cannot reach the similarity threshold. Only the remaining members are
    compared with all others, chunk by chunk.
    """
    member_keys = ["leader", "node"]
    shingle_sets = _with_shingles(members, likeness)
    central_node = max_by("node", struct("company", "node")).alias("node")
    centres = _with_shingles(
        members.join(members.groupBy("leader").agg(central_node), member_keys), likeness
    )
    centres = centres.toDF("leader", "centre", "centre_size", "centre_shingles")
    intersection_size = size(array_intersect("shingles", "centre_shingles")).cast(
        "long"
    )
    total_size = col("size") + col("centre_size")
    matches_centre = (
        100 + likeness.percent
    ) * intersection_size >= likeness.percent * total_size
    unique_counts = (
        shingle_sets.select(*member_keys, explode("shingles").alias("shingle"))
        .groupBy("leader", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy(*member_keys)
        .agg(count("*").alias("private"))
    )
    shared_count = col("size") - coalesce("private", lit(0))
    candidates = materialize(
        shingle_sets.join(centres, "leader")
        .select(*member_keys, "size", "centre", matches_centre.alias("close"))
        .join(unique_counts, member_keys, "left")
        .filter(100 * shared_count >= likeness.percent * col("size"))
    )

    # Members that match the centre go to chunks -1, -2, ... and the rest ("open") to 0, 1, ...
    chunk_counts = candidates.groupBy("leader").agg(
        *(
            least(
                count_if(condition),
                ceil(
                    2
                    * F.sum(when(condition, _member_weight(tile_shingles)))
                    / tile_shingles
                ),
            ).alias(name)
            for name, condition in (
                ("n_close", col("close")),
                ("n_open", ~col("close")),
            )
        )
    )
    is_close = col("close")
    n_close = col("n_close")
    n_open = col("n_open")
    salt = xxhash64("node")
    chunk = when(is_close, -1 - pmod(salt, n_close)).otherwise(pmod(salt, n_open))
    partner_chunks = sequence(when(is_close, 0).otherwise(-n_close), n_open - 1)
    tile_key = array("leader", least(chunk, "partner"), greatest(chunk, "partner"))
    tiles = (
        join_dimension(candidates, chunk_counts.filter(n_open > 0), "leader")
        .join(members.drop("size"), member_keys)
        .withColumn("partner", explode(partner_chunks))
        .select(tile_key.alias("tile"), "node", "text")
    )
    return tiles, candidates.filter(is_close).select("centre", "node")


def _with_shingles(members: DataFrame, likeness: Likeness) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            shingle_sets = list(
                iter_shingle_sets(batch["text"], likeness.shingle_words)
            )
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                sizes_to_offsets([*map(len, shingle_sets)]),
            )
            yield batch.select(["leader", "node", "size"]).append_column(
                "shingles", shingles
            )

    return members.mapInArrow(
        shingle_batches, "leader long, node long, size long, shingles array<long>"
    )


def _links(tiles: DataFrame, likeness: Likeness) -> DataFrame:
    """Return an edge from each node to the smallest node of its component within each tile."""

    def iter_members(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[list, int, np.ndarray]]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            shingle_sets = iter_shingle_sets(batch["text"], likeness.shingle_words)
            yield from zip(
                batch["tile"].to_pylist(), batch["node"].to_pylist(), shingle_sets
            )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_members in groupby(iter_members(batches), itemgetter(0)):
            _, nodes, shingle_sets = zip(*tile_members)
            nodes = np.array(nodes)
            roots = nodes[cluster_by_jaccard(shingle_sets, likeness.percent)]
            if (is_non_root := roots != nodes).any():
                yield pa.record_batch(
                    {"src": nodes[is_non_root], "dst": roots[is_non_root]}
                )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node")
    return sorted_tiles.mapInArrow(find_edges, "src long, dst long")
