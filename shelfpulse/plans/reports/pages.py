"""Page-view counts with web analytics dimensions, date ranges, filters and row limits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
)

from shelfpulse.functions.dates import DAY, DateRange, start_of_day, utc_day
from shelfpulse.functions.routes import is_browse_traffic
from shelfpulse.functions.text import regex_full_match
from shelfpulse.functions.urls import url_path
from shelfpulse.operators import traffic
from shelfpulse.operators.ranking import top_n_rows
from shelfpulse.plans.defaults import FIRST_TRACKED_DAY, LOG_START
from shelfpulse.sources.tables import Tables

SITE_TIME_ZONE = "America/New_York"
# The all-time range plus the standard dashboard ranges.
DATE_RANGES = (
    f"{FIRST_TRACKED_DAY}..today",
    "30daysAgo..yesterday",
    "7daysAgo..today",
    "yesterday..yesterday",
)


def views_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views by both page dimensions: full URL and path only."""
    urls = traffic.count_views_by_url(Tables(spark, data_dir).read("page_views"))
    return _label_pages(urls, "dimension", "pagePathPlusQueryString").unionByName(
        _label_pages(_sum_by_path(urls), "dimension", "pagePath")
    )


def limit_report_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    browse_limit: int = 200_000,
    path_limit: int = 10_000,
) -> DataFrame:
    """Rank browse URLs and paths by views and truncate each report to its row limit."""
    log = Tables(spark, data_dir).read("page_views")
    browse_urls = traffic.count_views_by_url(log.filter(is_browse_traffic("url")))
    top_urls = top_n_rows(browse_urls, "views", "url", browse_limit)
    top_paths = top_n_rows(
        traffic.count_views_by_path(log), "views", "path", path_limit
    )
    return _label_pages(top_urls, "report", "browse").unionByName(
        _label_pages(top_paths, "report", "paths")
    )


def views_in_date_ranges(
    spark: SparkSession,
    data_dir: str,
    date_ranges: Sequence[str] = DATE_RANGES,
    *,
    today: date | None = None,
    time_zone: str = SITE_TIME_ZONE,
) -> DataFrame:
    """Count views per path for multiple ``START..END`` ranges of site-local dates in one pass.

    Raises ``ValueError`` if a bound cannot be parsed or a range starts after it ends.
    """
    ranges = {}
    for label in date_ranges:
        start, _, end = label.partition("..")
        ranges[label] = DateRange.resolve(start, end, today, time_zone)
    overall_range = DateRange(
        min(date_range.start for date_range in ranges.values()),
        max(date_range.end for date_range in ranges.values()),
        time_zone,
    )
    range_counts = [
        struct(
            lit(label).alias("date_range"),
            lit(date_range.start).alias("start_date"),
            lit(date_range.end).alias("end_date"),
            "path",
            count_if(date_range.holds("ts")).alias("views"),
        )
        for label, date_range in ranges.items()
    ]
    log = traffic.filter_date_range(
        Tables(spark, data_dir).read("page_views"), overall_range
    )
    return (
        traffic.deduplicate_views(
            traffic.with_path(log.dropna(subset=["url"])), "path", "ts"
        )
        .groupBy("path")
        .agg(array(*range_counts).alias("counts"))
        .select(inline("counts"))
        .filter(col("views") > 0)
    )


def filter_pages(
    spark: SparkSession, data_dir: str, condition: Column | None = None
) -> DataFrame:
    """Count views for each URL that satisfies a filter condition on the ``url`` column.

    Build the condition from ``contains`` and ``regex_full_match`` with ``&``, ``|`` and ``~``. The
    default selects browse traffic, plain collection pages and version-specific detail pages.
    """
    if condition is None:
        condition = (
            is_browse_traffic("url")
            | regex_full_match("url", "/(c|collections)/[a-z0-9]+", case_sensitive=True)
            | regex_full_match("url", "/details/[^/]+/[^/]+/[0-9]+")
        )
    return traffic.count_views_by_url(
        Tables(spark, data_dir).read("page_views").filter(condition)
    )


def traffic_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    log_start: date = LOG_START,
    baseline_days: int = 28,
    factor: int = 3,
    min_views: int = 5,
) -> DataFrame:
    """Detect days when a path's views exceed ``factor`` times its trailing daily average.

    Reporting starts once the log covers a full baseline window. Days without views count as zero.
    """
    log = (
        Tables(spark, data_dir)
        .read("page_views")
        .filter(col("ts") >= start_of_day(log_start))
    )
    window = (
        Window.partitionBy("path")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = col("earlier") / baseline_days
    return (
        traffic.count_views_by_path(log, utc_day("ts").alias("day"))
        .withColumn("earlier", coalesce(F.sum("views").over(window), lit(0)))
        .filter(col("day") >= log_start + baseline_days * DAY)
        .filter(col("views") >= min_views)
        .filter(col("views") * baseline_days > col("earlier") * factor)
        .select("path", "day", "views", baseline.alias("baseline"))
        .withColumn("ratio", try_divide("views", "baseline"))
    )


def _sum_by_path(urls: DataFrame) -> DataFrame:
    return urls.groupBy(url_path("url").alias("path")).agg(
        F.sum("views").alias("views")
    )


def _label_pages(pages: DataFrame, label_col: str, label: str) -> DataFrame:
    """Prepend a constant label column and rename ``url`` or ``path`` to ``page``."""
    renamed = pages.withColumnsRenamed({"url": "page", "path": "page"})
    return renamed.select(lit(label).alias(label_col), "*")
