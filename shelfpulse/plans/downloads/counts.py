"""Downloads over time, by collection and by user cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    month,
    months_between,
    when,
    year,
)

from shelfpulse.functions.dates import utc_day, utc_month
from shelfpulse.functions.object_ids import creation_time, is_object_id
from shelfpulse.operators import catalog
from shelfpulse.operators.joins import join_dimension
from shelfpulse.sources.tables import Tables


def downloads_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count downloads and distinct users by collection, year and month, with subtotals.

    Only ``level`` distinguishes subtotal rows from rows for downloads with a null collection.
    """
    tables = Tables(spark, data_dir)
    day = utc_day("timestamp")
    downloads = catalog.flatten_downloads(tables.read("downloads")).dropna(
        subset=["timestamp"]
    )
    object_collections = catalog.get_latest_versions(
        tables.read("learning_objects"), "collection"
    )
    level = (
        when(grouping("collection") == 1, "total")
        .when(grouping("year") == 1, "collection")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    return (
        join_dimension(downloads, object_collections, "cuid", "left")
        .withColumns({"year": year(day), "month": month(day)})
        .rollup("collection", "year", "month")
        .agg(
            level.alias("level"),
            count("*").alias("downloads"),
            count_distinct("user_id").alias("downloaders"),
        )
        .select("level", "collection", "year", "month", "downloads", "downloaders")
    )


def download_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly signup cohort that downloads in each month since signup."""
    tables = Tables(spark, data_dir)
    user_cohorts = (
        tables.read("platform_users")
        .filter(is_object_id("_id"))
        .select(
            col("_id").alias("user_id"), utc_month(creation_time("_id")).alias("cohort")
        )
    )
    cohort_sizes = user_cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    months_since = months_between("month", "cohort").cast("int")
    return (
        catalog.flatten_downloads(tables.read("downloads"))
        .select("user_id", utc_month("timestamp").alias("month"))
        .distinct()
        .join(user_cohorts, "user_id")
        .filter(col("month") >= col("cohort"))
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )
