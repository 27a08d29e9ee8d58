"""Query parameter extraction and usage statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, posexplode, when

from shelfpulse.functions.columns import evaluate_once
from shelfpulse.functions.urls import pairs_to_map, parse_query_pairs
from shelfpulse.operators import traffic
from shelfpulse.operators.ranking import argmax_label
from shelfpulse.sources.tables import Tables


def extract_query_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each visited URL's query string into one row per parameter with an array of values."""
    log = Tables(spark, data_dir).read("page_views")
    return _explode_params(
        log.select("url").filter(col("url").contains("?")).distinct()
    )


def query_param_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count browse page views per query parameter and find its most frequent value."""
    urls = traffic.count_views_by_url(
        traffic.get_browse_views(Tables(spark, data_dir).read("page_views"))
    )
    exploded_values = posexplode(array_distinct("param_values")).alias("place", "value")
    # Attribute a URL's views to the first value only, to avoid double counting per parameter.
    first_value_views = when(col("place") == 0, col("views"))
    return (
        _explode_params(urls)
        .select("name", "views", exploded_values)
        .groupBy("name", "value")
        .agg(
            F.sum("views").alias("value_views"),
            F.sum(first_value_views).alias("first_views"),
        )
        .groupBy("name")
        .agg(
            F.sum("first_views").alias("views"),
            count("*").alias("distinct_values"),
            argmax_label("value_views", "value").alias("top_value"),
            F.max("value_views").alias("top_value_views"),
        )
    )


def _explode_params(urls: DataFrame) -> DataFrame:
    params = explode(pairs_to_map("pairs")).alias("name", "param_values")
    return urls.withColumn("pairs", evaluate_once(parse_query_pairs("url"))).select(
        *urls.columns, params
    )
