"""Co-occurrence analysis of learning object downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.operators import catalog
from shelfpulse.operators.cooccurrence import (
    MIN_SHARED_BASKETS,
    get_top_cooccurring_items,
)
from shelfpulse.operators.joins import join_dimension
from shelfpulse.operators.ranking import with_ordered_id
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import materialize


def co_downloaded_objects(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Return each learning object's top co-downloaded objects, ranked by shared downloaders.

    The counts are exact and include the most active users; see ``operators.cooccurrence``.
    """
    raw_baskets = materialize(
        catalog.build_download_baskets(Tables(spark, data_dir).read("downloads"))
    )
    user_counts = raw_baskets.groupBy("item").count().toDF("cuid", "users")
    # Pairs far outnumber downloads, so encode cuids as compact, order-preserving numeric ids.
    objects = with_ordered_id(
        user_counts.filter(col("users") >= MIN_SHARED_BASKETS), "item", "cuid"
    )
    baskets = join_dimension(
        raw_baskets.toDF("basket", "cuid"), objects.drop("users"), "cuid"
    )
    top_pairs = get_top_cooccurring_items(materialize(baskets.drop("cuid")), top).join(
        objects, "item"
    )
    other_objects = objects.toDF("other_cuid", "other_users", "other")
    union_size = col("users") + col("other_users") - col("shared")
    return join_dimension(top_pairs, other_objects, "other").select(
        "cuid",
        "other_cuid",
        col("shared").alias("shared_users"),
        (col("shared") / union_size).alias("jaccard"),
        "rank",
    )
