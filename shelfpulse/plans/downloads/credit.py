"""Download attribution to object versions and marketing channels using as-of joins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    unix_micros,
    when,
)

from shelfpulse.functions.columns import evaluate_once, zero_if_null
from shelfpulse.functions.text import null_if_empty
from shelfpulse.functions.urls import get_first_param
from shelfpulse.operators import catalog
from shelfpulse.operators.timelines import join_latest
from shelfpulse.sources.tables import Tables


def downloads_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count downloads per version, attributing each to the latest version at download time."""
    tables = Tables(spark, data_dir)
    versions = catalog.get_versions_with_created_at(tables.read("learning_objects"))
    downloads = catalog.flatten_downloads(tables.read("downloads")).drop("user_id")
    history = versions.select("cuid", "created_at", "_id")
    version_stats = (
        join_latest(
            downloads.dropna(), history, "cuid", "timestamp", "created_at", "_id"
        )
        .groupBy("latest._id")
        .agg(
            count("*").alias("downloads"),
            F.min("timestamp").alias("first_download"),
            F.max("timestamp").alias("last_download"),
        )
    )
    return versions.join(version_stats, "_id", "left").select(
        "_id",
        "cuid",
        "version",
        "created_at",
        *zero_if_null("downloads"),
        "first_download",
        "last_download",
    )


def download_attribution(
    spark: SparkSession, data_dir: str, *, lookback_days: int = 7
) -> DataFrame:
    """Attribute each download to its user's last-touch campaign or referrer, or to ``direct``."""
    tables = Tables(spark, data_dir)
    channel = coalesce(
        concat(lit("campaign:"), lower(get_first_param("url", "utm_campaign"))),
        concat(lit("referrer:"), lower(null_if_empty("referrer"))),
    )
    signed_in_views = tables.read("page_views").filter(col("user_id").isNotNull())
    channel_views = signed_in_views.withColumn(
        "channel", evaluate_once(channel)
    ).dropna(subset=["channel"])
    # No deduplication is needed, since only the latest touchpoint is used.
    touchpoints = channel_views.select("event_id", "user_id", "ts", "channel")
    downloads = catalog.flatten_downloads(tables.read("downloads"))
    touch_age_micros = unix_micros("timestamp") - unix_micros("latest.ts")
    in_lookback = touch_age_micros <= timedelta(days=lookback_days) // timedelta(
        microseconds=1
    )
    return join_latest(
        downloads, touchpoints, "user_id", "timestamp", "ts", "event_id"
    ).select(
        "_id",
        "cuid",
        when(in_lookback, col("latest.event_id")).alias("event_id"),
        when(in_lookback, col("latest.channel")).otherwise("direct").alias("channel"),
    )
