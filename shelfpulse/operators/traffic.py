"""Filters and aggregations for the raw page-view log.

The log has one row per delivery, and a view may be delivered more than once. Rows with the same
``event_id`` are exact duplicates, so a job can deduplicate on just the columns it needs.
A log written by ``land_page_views`` is already deduplicated and is counted directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, date_add, date_sub, lit

from shelfpulse.functions import routes
from shelfpulse.functions.columns import evaluate_once
from shelfpulse.functions.dates import DateRange
from shelfpulse.functions.urls import url_path
from shelfpulse.operators.catalog import get_collection_names
from shelfpulse.operators.joins import filter_by_key
from shelfpulse.sources.tables import DEDUPLICATED_MARKER


def filter_date_range(page_views: DataFrame, date_range: DateRange) -> DataFrame:
    """Filter views to a date range, pruning partitions if the log is partitioned by UTC ``day``."""
    if "day" in page_views.columns:
        margin = 0 if date_range.time_zone == "UTC" else 1
        first_day = date_sub(lit(date_range.start), margin)
        last_day = date_add(lit(date_range.end), margin)
        page_views = page_views.filter(col("day").between(first_day, last_day))
    return page_views.filter(date_range.holds("ts"))


def filter_identified_visitors(page_views: DataFrame) -> DataFrame:
    """Keep views with a ``visitor_id``, which is set only for visitors who consented to tracking."""
    return page_views.filter(col("visitor_id").isNotNull())


def with_path(page_views: DataFrame) -> DataFrame:
    """Add a ``path`` column parsed from ``url``."""
    return page_views.withColumn("path", url_path("url"))


def deduplicate_views(page_views: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per view, with ``event_id`` and the given columns."""
    projected = page_views.select("event_id", *columns)
    return projected.distinct() if _may_have_duplicates(page_views) else projected


def count_views(page_views: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``views`` per group. The shuffle is keyed by event, avoiding skew by page or day."""
    view_count = (
        count_distinct("event_id") if _may_have_duplicates(page_views) else count("*")
    )
    return page_views.groupBy(*keys).agg(view_count.alias("views"))


def count_views_and_visitors(page_views: DataFrame, *keys: str) -> DataFrame:
    """Count ``views`` and distinct ``visitors`` per group."""
    return (
        deduplicate_views(page_views, *keys, "visitor_id")
        .groupBy(*keys)
        .agg(count("*").alias("views"), count_distinct("visitor_id").alias("visitors"))
    )


def count_views_by_url(page_views: DataFrame) -> DataFrame:
    """Count ``views`` per non-null ``url``."""
    return count_views(page_views.filter(col("url").isNotNull()), "url")


def count_views_by_path(page_views: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``views`` per non-null ``path`` and any additional keys."""
    return count_views(
        with_path(page_views.filter(col("url").isNotNull())), "path", *keys
    )


def get_detail_views(page_views: DataFrame, url: str = "url") -> DataFrame:
    """Return learning object page views, with ``username`` and ``cuid`` parsed from the path."""
    return page_views.filter(routes.is_detail_page(url)).withColumns(
        {
            "username": routes.detail_segment(url, routes.AUTHOR_SEGMENT),
            "cuid": routes.detail_segment(url, routes.CUID_SEGMENT),
        }
    )


def get_browse_views(page_views: DataFrame) -> DataFrame:
    """Return browse page views."""
    return page_views.filter(routes.is_browse_page("url"))


def get_search_views(page_views: DataFrame) -> DataFrame:
    """Return browse page views that have a non-empty search term, added as ``term``."""
    with_terms = get_browse_views(page_views).withColumn(
        "term", evaluate_once(routes.search_term("url"))
    )
    return with_terms.filter(col("term") != "")


def count_searches_by_term(page_views: DataFrame) -> DataFrame:
    """Count ``searches`` per ``term``."""
    return count_views(get_search_views(page_views), "term").withColumnRenamed(
        "views", "searches"
    )


def get_landing_views(
    page_views: DataFrame, collections: DataFrame, url: str = "url"
) -> DataFrame:
    """Return landing page views of known collections, adding a ``collection`` column."""
    collection_views = page_views.filter(routes.is_collection_page(url))
    with_collection = collection_views.withColumn(
        "collection", routes.path_after_route(url)
    )
    return filter_by_key(
        with_collection, get_collection_names(collections), "collection"
    )


def _may_have_duplicates(page_views: DataFrame) -> bool:
    return DEDUPLICATED_MARKER not in page_views.schema["event_id"].metadata
