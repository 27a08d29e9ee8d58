"""Visitor segmentation by site usage."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if

from shelfpulse.functions import routes
from shelfpulse.operators import traffic
from shelfpulse.operators.clustering import with_cluster
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import materialize

SHARE_FEATURES = {
    f"{section}_share": section for section in ("browse", "detail", "collection")
}


def visitor_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 4
) -> DataFrame:
    """Return each visitor's browse, detail and collection view shares and k-means ``segment``.

    Many visitors have identical shares, so the model is fitted on distinct points weighted by
    visitor count.
    """
    events_df = traffic.filter_identified_visitors(
        Tables(spark, data_dir).read("page_views")
    )
    views_df = traffic.deduplicate_views(
        events_df, "visitor_id", routes.section("url").alias("section")
    )
    share_cols = [
        (count_if(col("section") == section) / count("*")).alias(feature_name)
        for feature_name, section in SHARE_FEATURES.items()
    ]
    visitors_df = materialize(views_df.groupBy("visitor_id").agg(*share_cols))
    points_df = materialize(
        visitors_df.groupBy(*SHARE_FEATURES).agg(count("*").alias("weight"))
    )
    features = array_to_vector(array(*SHARE_FEATURES)).alias("features")
    return with_cluster(
        visitors_df.select("*", features),
        points_df.select("weight", features),
        segments,
        "segment",
    ).drop("features")
