"""Engagement metrics for learning objects, collections and authors."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from shelfpulse.functions.columns import zero_if_null
from shelfpulse.functions.dates import DAY, start_of_day, utc_week
from shelfpulse.operators import catalog, traffic
from shelfpulse.operators.joins import join_dimension, left_join_all
from shelfpulse.operators.ranking import (
    argmax_label,
    top_n_per_group,
    with_median,
    with_global_rank,
)
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import materialize


def object_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, downloads and ratings for each learning object across its versions."""
    tables = Tables(spark, data_dir)
    objects = tables.read("learning_objects")
    detail_views = traffic.get_detail_views(tables.read("page_views"))
    views = traffic.count_views_and_visitors(detail_views, "cuid")
    downloads = (
        catalog.flatten_downloads(tables.read("downloads"))
        .groupBy("cuid")
        .agg(
            count("*").alias("downloads"),
            count_distinct("user_id").alias("downloaders"),
        )
    )
    ratings = (
        tables.read("ratings")
        .filter(catalog.has_valid_stars())
        .groupBy("source")
        .agg(count("*").alias("ratings"), F.sum("value").alias("stars"))
        .join(catalog.get_version_cuids(objects, "source"), "source")
        .groupBy("cuid")
        .agg(F.sum("ratings").alias("ratings"), F.sum("stars").alias("stars"))
    )
    latest_versions = catalog.get_latest_versions(objects, "name", "status")
    return left_join_all(latest_versions, "cuid", views, downloads, ratings).select(
        *latest_versions.columns,
        *zero_if_null("views", "visitors", "downloads", "downloaders", "ratings"),
        (col("stars") / col("ratings")).alias("avg_rating"),
        (coalesce("downloads", lit(0)) / col("views")).alias("downloads_per_view"),
    )


def collection_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize landing traffic, released objects, downloads and submissions per collection."""
    tables = Tables(spark, data_dir)
    collections = tables.lookups("collection")
    landing_views = traffic.get_landing_views(tables.read("page_views"), collections)
    views = traffic.count_views_and_visitors(landing_views, "collection")
    content_stats = (
        catalog.filter_released(tables.read("objects_index"))
        .select(col("objectCollection").alias("collection"), "cuid")
        .dropna()
        .distinct()
        .join(catalog.count_downloads(tables.read("downloads"), "cuid"), "cuid", "left")
        .groupBy("collection")
        .agg(
            count("*").alias("released_objects"), F.sum("downloads").alias("downloads")
        )
    )
    submissions = tables.read("submissions").groupBy("collection")
    return left_join_all(
        catalog.get_collection_names(collections),
        "collection",
        views.withColumnRenamed("views", "landing_views"),
        content_stats,
        submissions.agg(count("*").alias("submissions")),
    ).select(
        "collection",
        *zero_if_null(
            "landing_views", "visitors", "released_objects", "downloads", "submissions"
        ),
    )


def author_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by downloads, attributing each object to the author of its latest version."""
    tables = Tables(spark, data_dir)
    downloads = tables.read("downloads")
    authored_objects = materialize(
        catalog.get_latest_versions(
            tables.read("learning_objects"), "author.username", "status"
        ).filter(col("username").isNotNull())
    )
    author_stats = (
        authored_objects.join(
            catalog.count_downloads(downloads, "cuid"), "cuid", "left"
        )
        .fillna({"downloads": 0})
        .groupBy("username")
        .agg(
            count("*").alias("objects"),
            count_if(col("status") == catalog.RELEASED).alias("released_objects"),
            F.sum("downloads").alias("downloads"),
            argmax_label("downloads", "cuid").alias("top_cuid"),
        )
    )
    user_downloads = (
        catalog.flatten_downloads(downloads).select("cuid", "user_id").dropna()
    )
    downloader_counts = (
        join_dimension(user_downloads, authored_objects, "cuid")
        .groupBy("username")
        .agg(count_distinct("user_id").alias("downloaders"))
    )
    ranked = with_global_rank(materialize(author_stats), "downloads")
    return ranked.join(downloader_counts, "username", "left").select(
        "username",
        *zero_if_null("objects", "released_objects", "downloads", "downloaders"),
        when(col("downloads") > 0, col("top_cuid")).alias("top_cuid"),
        "rank",
    )


def trending_objects(spark: SparkSession, data_dir: str, *, top: int = 20) -> DataFrame:
    """Return each week's learning objects with the largest week-over-week increase in views."""
    detail_views = traffic.get_detail_views(Tables(spark, data_dir).read("page_views"))
    previous_week = (
        Window.partitionBy("cuid").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    gains = (
        traffic.count_views(detail_views, utc_week("ts").alias("week"), "cuid")
        .withColumn(
            "previous_views", coalesce(F.sum("views").over(previous_week), lit(0))
        )
        .withColumn("gain", col("views") - col("previous_views"))
    )
    return top_n_per_group(gains.filter(col("gain") > 0), ["week"], "gain", "cuid", top)


def dormant_released_objects(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date | None = None,
    idle_days: int = 90,
) -> DataFrame:
    """Return released objects with no views or downloads in the ``idle_days`` before ``today``."""
    tables = Tables(spark, data_dir)
    today = today or datetime.now(UTC).date()
    last_views = (
        traffic.get_detail_views(
            tables.read("page_views").filter(col("ts") < start_of_day(today))
        )
        .groupBy("cuid")
        .agg(F.max("ts").alias("last_view"))
    )
    last_downloads = (
        catalog.flatten_downloads(tables.read("downloads"))
        .filter(col("timestamp") < start_of_day(today))
        .groupBy("cuid")
        .agg(F.max("timestamp").alias("last_download"))
    )
    released = (
        catalog.filter_released(tables.read("objects_index"))
        .select("cuid")
        .dropna()
        .distinct()
    )
    last_activity = greatest("last_view", "last_download")
    return left_join_all(released, "cuid", last_views, last_downloads).filter(
        last_activity.isNull() | (last_activity < start_of_day(today - idle_days * DAY))
    )


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each object's ratings across versions, keeping each user's latest valid rating."""
    tables = Tables(spark, data_dir)
    ratings = (
        tables.read("ratings").filter(catalog.has_valid_stars()).dropna(subset=["user"])
    )
    versions = catalog.get_version_cuids(tables.read("learning_objects"), "source")
    histogram = (
        join_dimension(ratings, versions, "source")
        .groupBy("cuid", "user")
        .agg(max_by("value", struct("date", "_id")).alias("value"))
        .groupBy("cuid", "value")
        .agg(count("*").alias("raters"))
    )
    star_counts = [
        F.sum(when(col("value") == stars, col("raters")).otherwise(0))
        for stars in catalog.STAR_RANGE
    ]
    return (
        with_median(histogram, ["cuid"], "value", "raters")
        .groupBy("cuid")
        .agg(
            F.sum("raters").alias("raters"),
            (F.sum(col("value") * col("raters")) / F.sum("raters")).alias("avg_rating"),
            F.max("median").alias("median_rating"),
            array(*star_counts).alias("stars"),
        )
    )
