"""Streaming interval join of downloads with the page views that preceded them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from shelfpulse.operators import traffic
from shelfpulse.operators.catalog import flatten_downloads
from shelfpulse.operators.intervals import join_following_outcomes
from shelfpulse.operators.sessions import DOWNLOAD_WINDOW
from shelfpulse.sources.store import Store, Table
from shelfpulse.streaming.runner import Backlog, LiveTable

# One state table buffers both views and downloads for later matches; see ``sources.seen``.
SEEN_EVENTS = Table(
    "seen",
    "id struct<event_id:bigint,download_id:string>, user_id string, cuid string, ts timestamp",
    time="ts",
)
PAIRS = Table(
    "download_views",
    "download_id string, event_id bigint, user_id string, cuid string, viewed_at timestamp,"
    " downloaded_at timestamp",
    time="downloaded_at",
)


def stream_download_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available page views and downloads and return the matched pairs."""
    backlog = Backlog(spark, data_dir, output_dir)
    page_views_df = backlog.stream("page_views")
    downloads_df = backlog.stream("downloads")
    return backlog.work_off(live_download_views(page_views_df, downloads_df))


def live_download_views(page_views_df: DataFrame, downloads_df: DataFrame) -> LiveTable:
    """Join each download to the same user's views of the object in the preceding 30 minutes.

    Events from either side may arrive out of order and arbitrarily late.
    """
    views_df = traffic.get_detail_views(page_views_df).select(
        "event_id", "user_id", "cuid", "ts"
    )
    flat_downloads_df = flatten_downloads(downloads_df).withColumnsRenamed(
        {"_id": "download_id", "timestamp": "ts"}
    )
    events = views_df.unionByName(flat_downloads_df, allowMissingColumns=True).select(
        struct("event_id", "download_id").alias("id"), "user_id", "cuid", "ts"
    )
    return LiveTable(events.dropna(), _append_pairs, PAIRS)


def _append_pairs(store: Store, events: DataFrame) -> None:
    """Append the pairs completed by an event in this batch, so each is written exactly once."""
    time_ranges = store.spans(SEEN_EVENTS, events)
    existing_df = store.read_near(SEEN_EVENTS, events, DOWNLOAD_WINDOW, time_ranges)
    new_df = store.add_new(SEEN_EVENTS, events, "id", time_ranges)
    # Put only one event type from this batch on the buffered side, or its pairs would match twice.
    if time_ranges:
        pairs_df = _join_views_and_downloads(
            existing_df.union(new_df.filter(~_is_view())), new_df
        )
    else:
        pairs_df = _join_views_and_downloads(
            new_df.filter(_is_view()), new_df.filter(~_is_view())
        )
    store.add(PAIRS, pairs_df)


def _join_views_and_downloads(buffered_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Match buffered views to new downloads and vice versa, in one join that scans each side once.

    A view matches downloads in the next 30 minutes; a download matches views in the previous 30.
    """
    join_keys = ["user_id", "cuid"]
    is_view_buffered = col("view_waits")
    window_start = col("since")
    ts = col("ts")
    start_expr = when(_is_view(), ts).otherwise(ts - DOWNLOAD_WINDOW)
    windows_df = buffered_df.select(
        "id.*", *join_keys, _is_view().alias("view_waits"), start_expr.alias("since")
    )
    candidates_df = new_df.select(
        "id.*", *join_keys, (~_is_view()).alias("view_waits"), "ts"
    )
    candidates_df = candidates_df.withColumnsRenamed(
        {"event_id": "new_view", "download_id": "new_download"}
    )
    matched_df = join_following_outcomes(
        windows_df,
        candidates_df,
        [*join_keys, "view_waits"],
        "since",
        "ts",
        DOWNLOAD_WINDOW,
    )
    return matched_df.select(
        coalesce("download_id", "new_download").alias("download_id"),
        coalesce("event_id", "new_view").alias("event_id"),
        *join_keys,
        when(is_view_buffered, window_start).otherwise(ts).alias("viewed_at"),
        when(is_view_buffered, ts)
        .otherwise(window_start + DOWNLOAD_WINDOW)
        .alias("downloaded_at"),
    )


def _is_view() -> Column:
    """Return true for views, false for downloads and null for events without an ID."""
    is_download = col("id.download_id").isNotNull()
    return when(col("id.event_id").isNotNull(), True).when(is_download, False)
