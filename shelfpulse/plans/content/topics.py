"""Topic and tag analytics for the catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    sort_array,
    try_divide,
    when,
    year,
)

from shelfpulse.functions.columns import zero_if_null
from shelfpulse.functions.dates import utc_day
from shelfpulse.functions.urls import parse_query_pairs
from shelfpulse.operators import catalog, traffic
from shelfpulse.operators.cooccurrence import explode_pairs
from shelfpulse.operators.joins import filter_by_key, left_join_all
from shelfpulse.operators.names import FACETS, TAG, TOPIC, build_name_lookup
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.sources.tables import Tables


def topic_demand_and_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare browse filter usage with the released object count for each topic and tag."""
    tables = Tables(spark, data_dir)
    index = tables.read("objects_index")
    object_facets = reduce(
        DataFrame.union, [catalog.get_released_facets(index, name) for name in FACETS]
    )
    supply = object_facets.groupBy("kind", "id").agg(
        count("*").alias("released_objects")
    )

    kinds = [when(col("name") == name, facet.kind) for name, facet in FACETS.items()]
    filter_views = (
        traffic.get_browse_views(tables.read("page_views"))
        .select(
            "event_id", "visitor_id", inline(array_distinct(parse_query_pairs("url")))
        )
        .filter(col("name").isin(*FACETS))
        .withColumns({"kind": coalesce(*kinds), "id": col("value")})
    )
    demand = traffic.count_views_and_visitors(filter_views, "kind", "id")
    facets = build_name_lookup(tables).filter(col("kind").isin(TOPIC.kind, TAG.kind))
    return (
        left_join_all(facets, ["kind", "id"], supply, demand)
        .withColumnRenamed("views", "filter_views")
        .select(
            *facets.columns,
            *zero_if_null("released_objects", "filter_views", "visitors"),
        )
        .withColumn("views_per_object", try_divide("filter_views", "released_objects"))
    )


def top_objects_per_topic(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the most downloaded released objects per topic and year."""
    tables = Tables(spark, data_dir)
    downloads = tables.read("downloads").dropna(subset=["timestamp"])
    yearly_counts = catalog.count_downloads(
        downloads, "cuid", year(utc_day("timestamp")).alias("year")
    )
    object_topics = catalog.get_released_facets(tables.read("objects_index"), "topics")
    ranked = top_n_per_group(
        object_topics.join(yearly_counts, "cuid"),
        ["id", "year"],
        "downloads",
        "cuid",
        top,
    )
    return ranked.join(build_name_lookup(tables), ["kind", "id"]).select(
        col("id").alias("topic_id"),
        col("name").alias("topic"),
        "year",
        "cuid",
        "downloads",
        "rank",
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for tag pairs on released objects.

    Unknown tags are dropped, which bounds each object's tag list by the vocabulary size. Objects
    with identical lists are aggregated before the lists are exploded into pairs.
    """
    tables = Tables(spark, data_dir)
    index = tables.read("objects_index")
    tags = (
        build_name_lookup(tables).filter(col("kind") == TAG.kind).select("id", "name")
    )
    object_tags = filter_by_key(catalog.get_released_facets(index, "tags"), tags, "id")
    tag_lists = (
        object_tags.groupBy("cuid")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .groupBy("ids")
        .agg(count("*").alias("objects"))
    )
    pairs = (
        explode_pairs(tag_lists, "ids", "tag_a", "tag_b")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("objects").alias("objects"))
    )
    tag_counts = tags.join(object_tags.groupBy("id").count(), "id")
    released_count = catalog.filter_released(index).agg(count_distinct("cuid")).scalar()
    marginal_product = col("uses_a").cast("double") * col("uses_b")
    lift = col("objects").cast("double") * released_count / marginal_product
    return (
        pairs.join(tag_counts.toDF("tag_a", "name_a", "uses_a"), "tag_a")
        .join(tag_counts.toDF("tag_b", "name_b", "uses_b"), "tag_b")
        .select("tag_a", "tag_b", "name_a", "name_b", "objects", lift.alias("lift"))
    )
