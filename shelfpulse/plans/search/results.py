"""Result counts for visitors' searches and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    monotonically_increasing_id,
    sort_array,
)

from shelfpulse.functions.columns import zero_if_null
from shelfpulse.functions.text import words
from shelfpulse.functions.urls import parse_query_pairs, get_param_values
from shelfpulse.operators import traffic
from shelfpulse.operators.catalog import filter_released
from shelfpulse.operators.index_search import CONDITIONS, count_results
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import materialize


def browse_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and results for each observed combination of search words and filters.

    ``results`` counts matching released objects in the current index; 0 marks a zero-result search.
    """
    tables = Tables(spark, data_dir)
    criteria = {
        "words": words(array_join(get_param_values("pairs", "text"), " ")),
        "topics": get_param_values("pairs", "topics"),
        "tags": get_param_values("pairs", "tags"),
    }
    requests = materialize(
        traffic.count_views_by_url(traffic.get_browse_views(tables.read("page_views")))
        .withColumn("pairs", parse_query_pairs("url"))
        .groupBy(
            *(
                sort_array(array_distinct(criteria[name])).alias(name)
                for name in CONDITIONS
            )
        )
        .agg(F.sum("views").alias("views"))
        .withColumn("request", monotonically_increasing_id())
    )
    result_counts = count_results(
        requests, filter_released(tables.read("objects_index"))
    )
    return requests.join(result_counts, "request", "left").select(
        *CONDITIONS, "views", *zero_if_null("results")
    )
