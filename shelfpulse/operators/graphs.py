"""Graph algorithms on edge tables with the columns ``src`` and ``dst``.

Each iteration is a join and an aggregation, materialized to shared storage. This keeps query plans
short and limits executor loss to one iteration of rework. Adjacency lists are never collected.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from shelfpulse.functions.columns import set_fingerprint, zero_if_null
from shelfpulse.operators.joins import filter_by_key, join_dimension, left_join_all
from shelfpulse.sources.workspace import materialize, collect_scalar

# Number of breadth-first search iterations between compressions of the remaining chains.
PLAIN_PASSES = 8

# Number of initial iterations that merge nodes by lowest id, which collapses star graphs in one step.
ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a ``component``, identified by one of its nodes.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into its
    lowest-hash neighbour. Converges in O(log n) iterations on any graph, including long chains.
    """
    edges = materialize(_to_undirected(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        endpoints = array("src", "dst")
        priority = col("neighbour")
        if len(mappings) >= ORDERED_PASSES:
            priority = struct(xxhash64(priority, lit(len(mappings))), priority)
        mapping = materialize(
            edges.select(explode(endpoints).alias("node"), endpoints.alias("ends"))
            .select("node", explode("ends").alias("neighbour"))
            .groupBy("node")
            .agg(min_by("neighbour", priority).alias("component"))
        )
        mappings.append(mapping)
        edges = materialize(
            _to_undirected(_relabel(_relabel(edges, "src", mapping), "dst", mapping))
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def compute_hop_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``depth`` of every ``node`` reachable from the distinct source nodes.

    Runs a breadth-first search with one iteration per level, materializing only the new frontier.
    If the graph is deep, as when a crawler pages through an archive, both unidirectional and
    bidirectional chains are compressed.
    """
    sources = materialize(sources.select("node", lit(0).alias("depth")))
    edges = edges.filter(col("src") != col("dst")).select("src", "dst").distinct()
    edges = materialize(edges.withColumn("hops", lit(1)))
    visited = frontier = sources
    for iteration in count(1):
        candidates = edges.join(
            frontier.withColumnRenamed("node", "src"), "src"
        ).select(col("dst").alias("node"), (col("depth") + col("hops")).alias("depth"))
        is_not_shorter = (col("node") == col("found")) & (
            col("depth") >= col("found_at")
        )
        frontier = materialize(
            _min_depth_per_node(candidates).join(
                visited.toDF("found", "found_at"), is_not_shorter, "left_anti"
            )
        )
        if frontier.isEmpty():
            return _min_depth_per_node(visited)
        visited = visited.union(frontier)
        if iteration % PLAIN_PASSES == 0:
            visited = frontier = materialize(_min_depth_per_node(visited))
            settled = visited.filter(col("depth") <= iteration).select(
                col("node").alias("dst")
            )
            edges = _compress_chains(
                materialize(filter_by_key(edges, settled, "dst", "left_anti"))
            )


def compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every reachable ``src``, ``dst`` pair with its shortest distance in ``hops``.

    A node reaches itself only through a cycle. Each iteration extends the longest paths by one edge
    and materializes only the new pairs. When the join is cheap, as along chains, it also extends
    them by longer paths, which can double the covered distance.
    """
    layers = [materialize(edges.select("src", "dst", lit(1).alias("hops")).distinct())]
    max_hops = 1
    while not (frontier := layers[-1].filter(col("hops") == max_hops)).isEmpty():
        paths = reduce(DataFrame.union, layers)
        prefixes = frontier.drop("hops").toDF("src", "via")
        suffixes = paths.withColumnRenamed("src", "via")
        stride = _choose_stride(prefixes, suffixes) if max_hops > 1 else 1
        extended = (
            prefixes.join(suffixes.filter(col("hops") <= stride), "via")
            .groupBy("src", "dst")
            .agg((F.min("hops") + max_hops).alias("hops"))
        )
        layers.append(materialize(extended.join(paths, ["src", "dst"], "left_anti")))
        max_hops += stride
    return reduce(DataFrame.union, layers)


def aggregate_descendants(edges: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return each parent ``node``'s ``descendants`` count, their total ``amount`` and max ``depth``.

    Edges must be distinct, and ``amounts`` must have one ``amount`` per ``node``. Nodes with the
    same parents and children have identical reachability, so each equivalence class is reduced to
    one representative. A hub's children thus collapse to one node, even if each links back to it.
    """
    edges = materialize(edges.filter(col("src") != col("dst")))
    parents = edges.groupBy(col("dst").alias("node")).agg(
        set_fingerprint("src").alias("above")
    )
    children = edges.groupBy(col("src").alias("node")).agg(
        set_fingerprint("dst").alias("below")
    )
    nodes = materialize(
        left_join_all(parents.join(children, "node", "full"), "node", amounts).select(
            "node", struct("above", "below").alias("family"), *zero_if_null("amount")
        )
    )
    node_classes = materialize(
        nodes.groupBy("family").agg(
            F.min("node").alias("dst"),
            F.count("*").alias("twins"),
            F.sum("amount").alias("total"),
        )
    )
    representatives = node_classes.select("family", col("dst").alias("src"))
    paths = compute_transitive_closure(
        filter_by_key(filter_by_key(edges, node_classes, "dst"), representatives, "src")
    )
    is_cycle = col("src") == col("dst")
    descendant_stats = paths.join(node_classes, "dst").groupBy("src")
    descendant_stats = descendant_stats.agg(
        F.sum("twins").alias("twins"),
        F.sum("total").alias("total"),
        F.max(when(~is_cycle | (col("twins") > 1), col("hops"))).alias("depth"),
        count_if(is_cycle).alias("itself"),
    )
    return join_dimension(
        nodes, descendant_stats.join(representatives, "src"), "family"
    ).select(
        "node",
        (col("twins") - col("itself")).alias("descendants"),
        (col("total") - col("itself") * col("amount")).alias("amount"),
        "depth",
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute a PageRank ``score`` per distinct ``node``, over distinct edges with a ``weight``.

    Each score is the sum of incoming contributions plus a uniform base. The base accounts for both
    teleportation and dangling nodes, and is derived from the constraint that scores sum to 1.

    Scores use a shuffle join, since a broadcast would collect them on the driver every iteration.
    """
    nodes = materialize(nodes)
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", lit(0.0))
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transition_prob = damping * col("weight") / col("outgoing")
    edges = materialize(
        join_dimension(edges, out_weights.hint("shuffle_hash"), "src").select(
            col("src").alias("node"), "dst", transition_prob.alias("share")
        )
    )
    contributions = nodes.limit(0).withColumn("arrived", lit(0.0))
    base = 1 / node_count
    incoming_score = coalesce("arrived", lit(0.0))
    for _ in range(iterations):
        contributions = materialize(
            edges.join(contributions, "node", "left")
            .groupBy(col("dst").alias("node"))
            .agg(F.sum(col("share") * (incoming_score + base)).alias("arrived"))
        )
        base = (1 - collect_scalar(contributions, F.sum("arrived"))) / node_count
        contributions = contributions.hint("shuffle_hash")
    return nodes.join(contributions, "node", "left").select(
        "node", (incoming_score + base).alias("score")
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    ordered = edges.filter(col("src") != col("dst")).select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return ordered.distinct()


def _relabel(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their component labels, keeping unmatched ids as is."""
    labels = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined = rows.join(labels, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*rows.columns)


def _min_depth_per_node(depths: DataFrame) -> DataFrame:
    return depths.groupBy("node").agg(F.min("depth").alias("depth"))


def _choose_stride(prefixes: DataFrame, suffixes: DataFrame) -> int:
    """Return the largest stride (at least 1) whose join size is within the number of known paths."""
    cumulative_rows = F.sum("joined").over(Window.orderBy("hops"))
    row_budget = F.sum("routes").over(Window.partitionBy())
    by_hops = (
        join_dimension(suffixes, prefixes.groupBy("via").count(), "via", "left")
        .groupBy("hops")
        .agg(F.sum("count").alias("joined"), F.count("*").alias("routes"))
        .withColumn("fits", cumulative_rows <= row_budget)
    )
    return max(1, collect_scalar(by_hops.filter("fits"), F.max("hops")))


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Extend each edge backwards while it has a unique predecessor, preserving distances.

    A shortest path never backtracks, so an edge's own reverse is not counted as a predecessor.
    Pointer jumping doubles the skipped length each iteration. Edges that never resolve to a start
    node lie on a cycle with no entry point and are dropped.
    """
    edge = struct("src", "dst")
    in_edges = edges.groupBy(col("dst").alias("node")).agg(
        F.count("*").alias("ways"),
        array_distinct(array(F.min(edge), F.max(edge))).alias("ends"),
    )
    in_edges = in_edges.filter(col("ways") <= 2).select(
        col("node").alias("src"), "ends"
    )
    candidates = F.filter("ends", lambda in_edge: in_edge["src"] != col("dst"))
    predecessor = when(size(candidates) == 1, candidates[0])
    jumps = join_dimension(edges, in_edges, "src", "left")
    jumps = materialize(
        jumps.select(edge.alias("edge"), "src", "hops", predecessor.alias("before"))
    )
    for _ in range(edges.count().bit_length()):
        if jumps.filter(col("before").isNotNull()).isEmpty():
            break
        predecessor_jumps = jumps.toDF("before", "start", "lead", "next_before")
        extended = jumps.join(predecessor_jumps, "before").select(
            "edge", "start", col("hops") + col("lead"), "next_before"
        )
        jumps = materialize(jumps.filter(col("before").isNull()).union(extended))
    resolved = jumps.filter(col("before").isNull())
    return materialize(
        resolved.groupBy("src", "edge.dst").agg(F.min("hops").alias("hops"))
    )
