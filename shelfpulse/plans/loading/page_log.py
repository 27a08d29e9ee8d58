"""Exactly-once ingestion and daily aggregation of the raw page-view log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from shelfpulse.functions.dates import start_of_day, utc_day
from shelfpulse.operators import traffic
from shelfpulse.plans.defaults import FIRST_TRACKED_DAY
from shelfpulse.sources.exports import append_new
from shelfpulse.sources.folders import Location
from shelfpulse.sources.seen import make_seen_views_table
from shelfpulse.sources.store import Store, Table
from shelfpulse.sources.tables import DEDUPLICATED_MARKER, Tables
from shelfpulse.sources.workspace import new_scratch_path

# How far a browser's clock may run ahead of the server's.
CLOCK_SKEW_TOLERANCE = timedelta(minutes=5)


def _aggregate_daily_views(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "path").agg(
        F.sum("views").alias("views"),
        F.max("last_received_at").alias("last_received_at"),
    )


SEEN_VIEWS = make_seen_views_table("path string")
DAILY_VIEWS = Table(
    "daily_views",
    "day date, path string, views bigint, last_received_at timestamp",
    _aggregate_daily_views,
)


def land_page_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate the log, write it partitioned by day and return daily counts.

    Valid events are written to ``page_views.parquet`` in ``output_dir``, and invalid events to
    ``quarantine`` with their outcome. Reruns are idempotent. Jobs that read this table instead of
    the raw log benefit from partition pruning and can skip deduplication.
    """
    output_dir = output_dir or new_scratch_path(spark, "landed")
    events_df = Tables(spark, data_dir).read("page_views")
    outcome = (
        when(col("url").isNull() | ~col("url").startswith("/"), "bad_url")
        .when(col("ts") < start_of_day(FIRST_TRACKED_DAY), "too_early")
        .when(col("ts") > col("received_at") + CLOCK_SKEW_TOLERANCE, "from_future")
        .otherwise("loaded")
    )
    validated_df = events_df.withColumns({"outcome": outcome, "day": utc_day("ts")})
    is_valid = col("outcome") == "loaded"
    target_dir = Location(spark, f"{output_dir}/page_views.parquet")
    append_new(
        validated_df.filter(is_valid).drop("outcome"),
        target_dir.path,
        "event_id",
        "day",
    )
    append_new(
        validated_df.filter(~is_valid),
        f"{output_dir}/quarantine",
        "event_id",
        "outcome",
    )
    if not (target_dir / DEDUPLICATED_MARKER).exists():
        (target_dir / DEDUPLICATED_MARKER).create_text("")
    is_late = utc_day("received_at") > col("day")
    return (
        validated_df.groupBy("event_id", "day", "outcome", is_late.alias("is_late"))
        .count()
        .groupBy("day", "outcome")
        .agg(
            count("*").alias("events"),
            F.sum(col("count") - 1).alias("repeats"),
            count_if("is_late").alias("late_events"),
        )
    )


def daily_views_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Incrementally upsert the log into a table of daily views per path and return the table.

    ``cutoffs`` split the log into batches by arrival time. An interrupted run resumes at the first
    uncommitted batch. The batch after the last cutoff stays open, so later runs pick up newly
    arrived events.
    """
    store = Store(spark, output_dir or new_scratch_path(spark, "daily-views"))
    events_df = pending_df = Tables(spark, data_dir).read("page_views")
    for cutoff in sorted(cutoffs):
        if not store.progress or cutoff > datetime.fromisoformat(store.progress):
            merge_views(
                store,
                pending_df.filter(col("received_at") < cutoff),
                cutoff.isoformat(),
            )
        pending_df = events_df.filter(col("received_at") >= cutoff)
    merge_views(store, pending_df)
    return store.read(DAILY_VIEWS)


def merge_views(store: Store, batch_df: DataFrame, progress: str | None = None) -> None:
    """Merge a batch of views into the daily counts by event date, however late they arrive.

    Events are deduplicated against all earlier batches, so batches may be replayed or overlap.
    """
    new_views_df = store.add_new(
        SEEN_VIEWS, traffic.with_path(batch_df.dropna(subset=["url"])), "event_id"
    )
    increments_df = new_views_df.withColumns(
        {"day": utc_day("ts"), "views": lit(1), "last_received_at": col("received_at")}
    )
    store.add(DAILY_VIEWS, increments_df)
    store.commit(progress)
