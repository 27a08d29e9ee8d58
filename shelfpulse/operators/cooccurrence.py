"""Exact top-N item co-occurrence across baskets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from shelfpulse.operators.joins import filter_by_key, join_dimension
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.sources.workspace import materialize

# Baskets up to this size are exploded into pairs. The largest of the rest are encoded as bitsets.
MAX_SMALL_BASKET_SIZE = 128
MAX_OVERSIZED_BASKETS = 1024
# Approximate number of items on each side of a tile. One task compares a tile's bitsets.
TILE_ITEMS = 2048
# Minimum support. Pairs that share only one basket are a weak signal and too numerous to list.
MIN_SHARED_BASKETS = 2


def explode_pairs(
    rows: DataFrame, items_column: str, first: str, second: str
) -> DataFrame:
    """Explode a sorted array of bounded length into one row per pair ``first`` < ``second``."""
    other_columns = [name for name in rows.columns if name != items_column]
    remaining_items = F.slice(items_column, col("_place") + 2, size(items_column))
    return rows.select("*", posexplode(items_column).alias("_place", first)).select(
        *other_columns, first, explode(remaining_items).alias(second)
    )


def get_top_cooccurring_items(
    memberships: DataFrame,
    count: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
    max_oversized_baskets: int = MAX_OVERSIZED_BASKETS,
) -> DataFrame:
    """Return the top ``count`` co-occurring items per ``item``, by ``shared`` baskets (minimum 2).

    ``memberships`` must contain distinct ``basket``, ``item`` pairs and is scanned several times.
    Matches are returned in ``other`` with a ``rank``; ties go to the lowest ``other``. Baskets of
    all sizes are counted exactly, and no materialized result has more rows than ``memberships``.
    """
    sizes = memberships.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(sizes.filter(col("size") > max_small_basket_size))
    if not (large_count := large_baskets.count()):
        pair_counts = _count_symmetric_pairs(
            _generate_small_basket_pairs(memberships, large_baskets)
        )
        return top_n_per_group(pair_counts, ["item"], "shared", "other", count)

    size_order = [desc("size"), "basket"]
    bit = row_number().over(Window.orderBy(*size_order)) - 1
    oversized = broadcast(
        large_baskets.orderBy(*size_order)
        .limit(max_oversized_baskets)
        .withColumn("bit", bit)
    )
    profiles = _BasketProfiles(
        memberships.join(oversized, "basket"), min(large_count, max_oversized_baskets)
    )
    flagged = profiles.mark(memberships)
    pairs = _generate_small_basket_pairs(flagged, large_baskets)
    if large_count > max_oversized_baskets:
        medium_memberships = flagged.join(
            large_baskets.join(oversized, "basket", "left_anti"), "basket"
        )
        pairs = pairs.union(
            _generate_chunked_pairs(medium_memberships, max_small_basket_size)
        )
    candidates = _count_symmetric_pairs(pairs, profiles).unionByName(
        profiles.best_partners(count)
    )
    # Each pair appears at most twice, so the top 2 * count candidates contain the full result. They
    # are then partitioned by item, so deduplicating to the higher count needs no extra shuffle.
    top_candidates = top_n_per_group(candidates, ["item"], "shared", "other", 2 * count)
    pair_counts = top_n_per_group(
        top_candidates, ["item", "other"], "shared", "rank", 1
    )
    return top_n_per_group(pair_counts, ["item"], "shared", "other", count)


def _collect_basket_items(memberships: DataFrame, *extra_keys: Column) -> DataFrame:
    items = sort_array(collect_list("item"))
    return memberships.groupBy("basket", *extra_keys).agg(items.alias("items"))


def _generate_small_basket_pairs(
    memberships: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    small_memberships = filter_by_key(memberships, large_baskets, "basket", "left_anti")
    # Baskets are tiny compared to their pairs, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(
        small_memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    basket_items = _collect_basket_items(
        small_memberships.repartition(num_partitions, "basket")
    )
    return explode_pairs(basket_items.select("items"), "items", "low", "high")


def _generate_chunked_pairs(memberships: DataFrame, chunk_size: int) -> DataFrame:
    """Generate pairs for large baskets by self-joining chunks, spreading the work across tasks."""
    chunk = pmod(xxhash64("item"), ceil(col("size") / chunk_size))
    chunks = _collect_basket_items(memberships, chunk).select("basket", "items")
    return (
        chunks.toDF("basket", "lows")
        .join(chunks.toDF("basket", "highs"), "basket")
        .repartition("lows", "highs")
        .select(explode("lows").alias("low"), "highs")
        .select("low", explode("highs").alias("high"))
        .filter(col("low") < col("high"))
    )


def _count_symmetric_pairs(
    pairs: DataFrame, profiles: _BasketProfiles | None = None
) -> DataFrame:
    """Count pairs that meet minimum support, including oversized baskets if given ``profiles``."""
    both_directions = array(
        struct(col("low").alias("item"), col("high").alias("other")),
        struct(col("high").alias("item"), col("low").alias("other")),
    )
    shared = F.count("*").alias("shared")
    if profiles is None:
        pair_counts = pairs.groupBy("low", "high").agg(shared)
    else:
        low = col("low.item").alias("low")
        high = col("high.item").alias("high")
        both_in_oversized = (col("low.in_giant") & col("high.in_giant")).alias(
            "may_rise"
        )
        pair_counts = (
            pairs.select(low, high, both_in_oversized)
            .groupBy("low", "high", "may_rise")
            .agg(shared)
        )
        candidates = pair_counts.filter(
            (col("shared") >= MIN_SHARED_BASKETS) | col("may_rise")
        )
        pair_counts = profiles.add_shared(candidates)
    return pair_counts.filter(col("shared") >= MIN_SHARED_BASKETS).select(
        inline(both_directions), "shared"
    )


class _BasketProfiles:
    """Count co-occurrences in oversized baskets without enumerating their item pairs.

    An item's profile is a bitset of the oversized baskets that contain it. Items with the same
    profile are interchangeable here, so a mirror that downloads the whole catalogue adds one
    profile instead of a quadratic number of pairs.
    """

    def __init__(self, oversized_memberships: DataFrame, num_bits: int) -> None:
        bit_mask = call_function("shiftleft", lit(1).cast("long"), col("bit") % 64)
        words = [
            bit_or(when(shiftright("bit", 6) == word, bit_mask).otherwise(0))
            for word in range(-(-num_bits // 64))
        ]
        self._items = materialize(
            oversized_memberships.groupBy("item").agg(
                array(*words).alias("profile"),
                sort_array(collect_list("bit")).alias("bits"),
            )
        )

    def mark(self, memberships: DataFrame) -> DataFrame:
        """Wrap each ``item`` in a struct that flags whether it is in an oversized basket.

        Most pairs occur only once, and the flag lets them be dropped without joining the profiles.
        """
        oversized_items = self._items.select("item", lit(True).alias("held"))
        item = struct("item", col("held").isNotNull().alias("in_giant"))
        non_null = memberships.dropna(subset=["item"])
        return non_null.join(oversized_items, "item", "left").select(
            "basket", item.alias("item")
        )

    def add_shared(self, pairs: DataFrame) -> DataFrame:
        """Add the number of oversized baskets containing both items to each pair's ``shared``."""
        profiles = self._items.select("item", "profile")
        bit_counts = zip_with(
            "profile", "peer", lambda a, b: bit_count(a.bitwiseAND(b))
        )
        overlap = coalesce(
            aggregate(bit_counts, lit(0), lambda acc, x: acc + x), lit(0)
        )
        return (
            pairs.join(profiles.toDF("low", "profile"), "low", "left")
            .join(profiles.toDF("high", "peer"), "high", "left")
            .select("low", "high", (col("shared") + overlap).alias("shared"))
        )

    def best_partners(self, count: int) -> DataFrame:
        """Return candidate pairs that could rank in the top ``count`` on oversized baskets alone."""
        # Keep one extra candidate because an item may match itself.
        limit = count + 1
        eligible = self._items.filter(size("bits") >= MIN_SHARED_BASKETS).withColumn(
            "tie", lit(0)
        )
        representatives = materialize(
            top_n_per_group(eligible, ["profile"], "tie", "item", limit)
        )

        def find_top_matches(tile: pa.Table) -> pa.Table:
            def to_bit_matrix(rows: pa.Table) -> np.ndarray:
                words = np.array(rows["profile"].to_pylist(), np.int64)
                bits = np.unpackbits(words.view(np.uint8)).astype(np.float32)
                return bits.reshape(len(rows), 64 * len(tile["profile"][0]))

            probes = tile.filter(tile["probes"])
            targets = tile.filter(~np.asarray(tile["probes"])).sort_by("item")
            overlaps = (to_bit_matrix(probes) @ to_bit_matrix(targets).T).astype(
                np.int32
            )
            sort_keys = np.arange(len(targets), dtype=np.int32) - overlaps * len(
                targets
            )
            top_keys = np.sort(sort_keys, axis=1)[:, :limit]
            rows = np.arange(len(probes)).repeat(top_keys.shape[1])
            columns = top_keys.ravel() % len(targets)
            pairs = [probes["profile"].take(rows), targets["item"].take(columns)]
            return pa.table(
                [*pairs, overlaps[rows, columns]], names=["profile", "other", "shared"]
            )

        template = representatives.select(
            "profile", col("item").alias("other"), lit(0).alias("shared")
        )
        tiles = self._tiles(representatives).groupBy("bit", "tile")
        candidates = tiles.applyInArrow(find_top_matches, template.schema)
        # A pair can appear once per shared basket. dense_rank gives these duplicates the same rank.
        rank_window = Window.partitionBy("profile").orderBy(desc("shared"), "other")
        ranked = candidates.withColumn("place", dense_rank().over(rank_window))
        top_matches = ranked.filter(
            (col("place") <= limit) & (col("shared") >= MIN_SHARED_BASKETS)
        ).distinct()
        return (
            join_dimension(self._items, top_matches, "profile")
            .filter(col("item") != col("other"))
            .select("item", "other", "shared")
        )

    @staticmethod
    def _tiles(representatives: DataFrame) -> DataFrame:
        """Assign each basket's representative items to square tiles with probe and target sides.

        Only one item per profile probes, and it skips its largest basket: two profiles that share
        two baskets are still compared in the other one.
        """
        memberships = representatives.select(
            "item", "profile", "rank", posexplode("bits").alias("nth", "bit")
        )
        grid_sizes = memberships.groupBy("bit").agg(
            ceil(F.count("*") / TILE_ITEMS).alias("side")
        )
        item_bucket = pmod(xxhash64("item"), "side")
        other_bucket = col("across")
        assignments = array(
            struct(
                array(item_bucket, other_bucket).alias("tile"),
                lit(True).alias("probes"),
            ),
            struct(
                array(other_bucket, item_bucket).alias("tile"),
                lit(False).alias("probes"),
            ),
        )
        return (
            memberships.join(broadcast(grid_sizes), "bit")
            .withColumn("across", explode(sequence(lit(0), col("side") - 1)))
            .select("item", "profile", "rank", "nth", "bit", inline(assignments))
            .filter(~col("probes") | (col("rank") == 1) & (col("nth") > 0))
        )
