"""Learning object recommendations by collaborative filtering on download history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    lit,
    log,
    sequence,
    transform,
    xxhash64,
)

from shelfpulse.functions.columns import evaluate_once
from shelfpulse.functions.dates import start_of_day
from shelfpulse.operators.catalog import build_download_baskets
from shelfpulse.operators.prefix_sums import with_exclusive_prefix_sum
from shelfpulse.operators.ranking import with_ordered_id, top_n_per_group, top_n_rows
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import materialize, collect_scalar

# Additive smoothing: pseudo-count of users added to every object in each cluster.
SMOOTHING = 0.5
# Weight of an object's global download share relative to its share within the user's cluster.
POPULARITY_WEIGHT = 0.3
# Broadcast this many top positions of each cluster's ranking, which covers nearly all users.
SHARED_PLACES = 1024

# Fractions are summed as fixed-point integers so that results do not depend on summation order.
_FIXED_POINT_SCALE = 2**20


def recommend_objects(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date | None = None,
    top: int = 10,
    tastes: int = 24,
    rounds: int = 5,
) -> DataFrame:
    """Recommend the ``top`` learning objects that each user has not yet downloaded.

    Users are grouped into ``tastes`` clusters, each with its own distribution over objects (a
    mixture of multinomials; Breese, Heckerman and Kadie, 1998). The model is fitted on all
    downloads, or all before ``train_before``, and the top-N results are exact, not approximate.
    """
    downloads_df = Tables(spark, data_dir).read("downloads")
    if train_before:
        downloads_df = downloads_df.filter(
            col("timestamp") < start_of_day(train_before)
        )
    baskets_df = materialize(
        build_download_baskets(downloads_df).toDF("user_id", "cuid")
    )
    user_index_df = with_ordered_id(
        baskets_df.select("user_id").distinct(), "basket", "user_id"
    )
    item_index_df = with_ordered_id(
        baskets_df.select("cuid").distinct(), "item", "cuid"
    )
    interactions_df = _shuffle_hash_join(
        _shuffle_hash_join(baskets_df, user_index_df, "user_id"), item_index_df, "cuid"
    )
    interactions_df = materialize(
        interactions_df.select("basket", "item").sortWithinPartitions("item", "basket")
    )
    users_df = materialize(
        _fit_clusters(interactions_df, user_index_df, tastes, rounds)
    )
    depth = collect_scalar(users_df, F.max("size")) + top
    ranking_df = materialize(
        _shuffle_hash_join(
            _rank_items(interactions_df, users_df, tastes, depth), item_index_df, "item"
        )
    )

    # Take size + top positions so that enough candidates remain after excluding past downloads.
    positions_df = users_df.withColumn(
        "place", explode(sequence(lit(0), col("size") + top - 1))
    )
    join_keys = ["taste", "place"]
    is_broadcast = col("place") < SHARED_PLACES
    candidates_df = positions_df.join(
        broadcast(ranking_df.filter(is_broadcast)), join_keys
    ).union(
        _shuffle_hash_join(positions_df.filter(~is_broadcast), ranking_df, join_keys)
    )
    unseen_df = candidates_df.join(
        interactions_df.hint("merge"), ["basket", "item"], "left_anti"
    )
    top_items_df = top_n_per_group(unseen_df, ["basket"], "score", "cuid", top)
    return _shuffle_hash_join(top_items_df, user_index_df, "basket").select(
        "user_id", "cuid", "score", "rank"
    )


def _shuffle_hash_join(
    rows: DataFrame, lookup_df: DataFrame, key: str | list[str]
) -> DataFrame:
    """Shuffle hash join a table with unique keys, avoiding sort spills and a broadcast."""
    return rows.join(lookup_df.hint("shuffle_hash"), key)


def _fit_clusters(
    interactions_df: DataFrame, user_index_df: DataFrame, tastes: int, rounds: int
) -> DataFrame:
    """Return each ``basket`` with its ``size`` and most likely cluster (``taste``).

    Clusters are fitted by expectation-maximization. Item counts exclude the user's own contribution
    (leave-one-out); otherwise rare items would lock users into their current cluster. The counts
    are shuffled by user, so log-likelihoods are summed in the partition that already holds the
    user's responsibilities (``shares``).
    """

    def sum_elementwise(column: str) -> Column:
        return array(*(F.sum(col(column)[cluster]) for cluster in range(tastes)))

    def log_likelihood(weight: Column, cluster: Column) -> Column:
        leave_one_out_weight = (
            weight - col("shares")[cluster] + SMOOTHING * _FIXED_POINT_SCALE
        )
        return floor(
            _FIXED_POINT_SCALE * log(leave_one_out_weight / col("totals")[cluster])
        )

    likelihoods = transform(
        "fit", lambda x: exp((x - col("best")) / _FIXED_POINT_SCALE)
    )
    normalizer = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    responsibilities = transform(
        "odds", lambda x: floor(_FIXED_POINT_SCALE * x / col("all_odds"))
    )
    responsibility_sums = sum_elementwise("shares")
    weight_sums = sum_elementwise("weights")
    log_likelihood_sums = sum_elementwise("fit")
    initial_log_likelihoods = transform(
        lit(list(range(tastes))),
        lambda n: xxhash64("user_id", n) % (2 * _FIXED_POINT_SCALE),
    )
    basket_sizes_df = interactions_df.groupBy("basket").agg(count("*").alias("size"))
    users_df = _shuffle_hash_join(basket_sizes_df, user_index_df, "basket").withColumn(
        "fit", initial_log_likelihoods
    )
    for _ in range(rounds):
        responsibilities_df = materialize(
            users_df.withColumn("best", evaluate_once(array_max("fit")))
            .withColumn("odds", likelihoods)
            .withColumn("all_odds", evaluate_once(normalizer))
            .select("basket", responsibilities.cast("array<int>").alias("shares"))
        )
        contributions_df = _shuffle_hash_join(
            interactions_df, responsibilities_df, "basket"
        )
        item_weights_df = materialize(
            contributions_df.groupBy("item").agg(responsibility_sums.alias("weights"))
        )
        cluster_weights, num_items = item_weights_df.agg(
            weight_sums, count("*")
        ).first()
        totals = lit(
            [
                (weight or 0) + SMOOTHING * _FIXED_POINT_SCALE * num_items
                for weight in cluster_weights
            ]
        )
        # A sort-merge join keeps the copies of an item's counts adjacent, so they compress well.
        weighted_df = interactions_df.join(item_weights_df.hint("merge"), "item").drop(
            "item"
        )
        users_df = (
            _shuffle_hash_join(weighted_df, responsibilities_df, "basket")
            .withColumn("totals", totals)
            .select(
                "basket",
                evaluate_once(transform("weights", log_likelihood)).alias("fit"),
            )
            .groupBy("basket")
            .agg(count("*").alias("size"), log_likelihood_sums.alias("fit"))
        )
    return users_df.select(
        "basket", "size", array_position("fit", array_max("fit")).alias("taste")
    )


def _rank_items(
    interactions_df: DataFrame, users_df: DataFrame, tastes: int, depth: int
) -> DataFrame:
    """Return the top ``depth`` items per cluster, with ``score`` and zero-based rank (``place``).

    An item with no downloads in a cluster is scored on popularity alone, so it can qualify only if
    it is among the ``depth`` most popular items overall.
    """
    cluster_totals_df = users_df.groupBy("taste").agg(F.sum("size").alias("total"))
    item_counts_df = materialize(interactions_df.groupBy("item").count())
    cluster_ids = explode(sequence(lit(1), lit(tastes).cast("long")))
    popular_df = top_n_rows(item_counts_df, "count", "item", depth).select(
        "item", cluster_ids, lit(0)
    )
    cluster_counts_df = (
        _shuffle_hash_join(interactions_df, users_df, "basket")
        .select("item", "taste", lit(1).alias("own"))
        .union(popular_df)
        .groupBy("item", "taste")
        .agg(F.sum("own").alias("own"))
    )
    score = col("own") / col("total")
    score += POPULARITY_WEIGHT * col("count") / max(interactions_df.count(), 1)
    scores_df = (
        _shuffle_hash_join(cluster_counts_df, item_counts_df, "item")
        .join(broadcast(cluster_totals_df), "taste")
        .select("taste", "item", score.alias("score"))
    )
    sort_order = [desc("score"), "item"]
    ranked_df = with_exclusive_prefix_sum(
        materialize(scores_df), "place", lit(1), ["taste"], sort_order
    )
    return ranked_df.filter(col("place") < depth)
