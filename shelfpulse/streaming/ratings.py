"""Streaming upserts of each user's latest rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shelfpulse.operators.catalog import has_valid_stars
from shelfpulse.sources.schemas import SCHEMAS
from shelfpulse.sources.store import Store, Table
from shelfpulse.streaming.runner import Backlog, LiveTable


def _keep_latest(ratings: DataFrame) -> DataFrame:
    latest = F.max(struct("date", "rating_id", "value", "comment")).alias("latest")
    return (
        ratings.groupBy("source", "user")
        .agg(latest)
        .select("source", "user", "latest.*")
    )


LATEST_RATINGS = Table(
    "latest_ratings",
    "source string, user string, rating_id string, value int, comment string, date timestamp",
    _keep_latest,
)
QUARANTINE = Table(
    "quarantine", f"{SCHEMAS['ratings']}, reason string", lambda df: df.distinct()
)


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available ratings and return the latest rating per object version and user."""
    backlog = Backlog(spark, data_dir, output_dir)
    return backlog.work_off(live_latest_ratings(backlog.stream("ratings")))


def live_latest_ratings(ratings: DataFrame) -> LiveTable:
    """Keep the latest valid rating per version and user, routing invalid rows to ``QUARANTINE``."""
    reason = (
        when(col("user").isNull(), "missing_user")
        .when(col("source").isNull(), "missing_source")
        .when(col("value").isNull() | ~has_valid_stars(), "bad_value")
    )
    return LiveTable(
        ratings.withColumn("reason", reason), _apply_ratings, LATEST_RATINGS
    )


def _apply_ratings(store: Store, ratings: DataFrame) -> None:
    is_valid = col("reason").isNull()
    store.add(QUARANTINE, ratings.filter(~is_valid))
    valid_df = ratings.filter(is_valid).withColumnRenamed("_id", "rating_id")
    store.add(LATEST_RATINGS, valid_df)
