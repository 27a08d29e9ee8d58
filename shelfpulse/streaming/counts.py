"""Streaming counts of object views, collection views and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window

from shelfpulse.functions.dates import utc_day
from shelfpulse.operators import traffic
from shelfpulse.operators.catalog import get_released_pages
from shelfpulse.sources.schemas import INDEX_PAGES_SCHEMA
from shelfpulse.sources.seen import make_seen_views_table
from shelfpulse.sources.store import Store, Table
from shelfpulse.sources.workspace import materialize
from shelfpulse.streaming.runner import Backlog, LiveTable

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"


def _sum_views(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.drop("views").columns).agg(
        F.sum("views").alias("views")
    )


def _aggregate_searches(terms: DataFrame) -> DataFrame:
    return terms.groupBy("term").agg(
        F.sum("searches").alias("searches"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


DETAIL_VIEWS = Table("detail_views", "day date, cuid string, views bigint", _sum_views)
COLLECTION_VIEWS = Table(
    "collection_views",
    "collection string, window_start timestamp, window_end timestamp, views bigint",
    _sum_views,
)
SEARCH_TERMS = Table(
    "search_terms",
    "term string, searches bigint, first_seen timestamp, last_seen timestamp",
    _aggregate_searches,
)


def stream_detail_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available page views and return daily view counts per released learning object."""
    backlog = Backlog(spark, data_dir, output_dir)
    index_df = backlog.tables.read("objects_index", INDEX_PAGES_SCHEMA)
    return backlog.work_off(live_detail_views(backlog.stream("page_views"), index_df))


def stream_collection_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available page views and return landing page counts per one-hour sliding window."""
    backlog = Backlog(spark, data_dir, output_dir)
    page_views_df = backlog.stream("page_views")
    return backlog.work_off(
        live_collection_views(page_views_df, backlog.tables.lookups("collection"))
    )


def stream_search_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available page views and return search term counts with first and last seen times."""
    backlog = Backlog(spark, data_dir, output_dir)
    return backlog.work_off(live_search_terms(backlog.stream("page_views")))


def live_detail_views(page_views_df: DataFrame, index_df: DataFrame) -> LiveTable:
    """Count daily views of pages whose author and cuid exactly match a released index row.

    The index is snapshotted once, when this function is called.
    """
    seen_table = make_seen_views_table("username string, cuid string")
    released_pages_df = materialize(
        get_released_pages(index_df).select("username", "cuid").distinct()
    )

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        updates_df = (
            store.add_new(seen_table, batch_df, "event_id")
            .groupBy(utc_day("ts").alias("day"), "username", "cuid")
            .agg(count("*").alias("views"))
            .join(released_pages_df, ["username", "cuid"])
        )
        store.add(DETAIL_VIEWS, updates_df)

    return LiveTable(
        traffic.get_detail_views(page_views_df).select(*seen_table.columns),
        apply_batch,
        DETAIL_VIEWS,
    )


def live_collection_views(
    page_views_df: DataFrame, collections_df: DataFrame
) -> LiveTable:
    """Count landing page views per collection in one-hour windows that slide every 15 minutes."""
    seen_table = make_seen_views_table("collection string")

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        updates_df = (
            store.add_new(seen_table, batch_df, "event_id")
            .groupBy("collection", window("ts", WINDOW_LENGTH, WINDOW_SLIDE))
            .count()
            .select("collection", "window.start", "window.end", "count")
        )
        store.add(COLLECTION_VIEWS, updates_df.toDF(*COLLECTION_VIEWS.columns))

    landing_views_df = traffic.get_landing_views(page_views_df, collections_df).select(
        *seen_table.columns
    )
    return LiveTable(landing_views_df, apply_batch, COLLECTION_VIEWS)


def live_search_terms(page_views_df: DataFrame) -> LiveTable:
    """Count searches per term and track each term's first and last seen times."""
    seen_table = make_seen_views_table("term string")

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        updates_df = store.add_new(seen_table, batch_df, "event_id").withColumns(
            {"searches": lit(1), "first_seen": col("ts"), "last_seen": col("ts")}
        )
        store.add(SEARCH_TERMS, updates_df)

    return LiveTable(
        traffic.get_search_views(page_views_df).select(*seen_table.columns),
        apply_batch,
        SEARCH_TERMS,
    )
