"""Publish the three traffic reports for any date range from archived responses and the raw log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfpulse.functions import routes
from shelfpulse.functions.dates import DateRange, start_of_day
from shelfpulse.functions.text import contains
from shelfpulse.operators import reports, traffic
from shelfpulse.operators.catalog import get_released_pages
from shelfpulse.operators.names import NameResolver, build_name_lookup
from shelfpulse.operators.path_matching import flag_matching_paths
from shelfpulse.plans.defaults import LOG_START
from shelfpulse.plans.reports.from_log import ALL_TIME
from shelfpulse.sources.exports import write_export
from shelfpulse.sources.responses import newest_counts, page_counts
from shelfpulse.sources.schemas import INDEX_PAGES_SCHEMA
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import new_scratch_path


def publish_traffic_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start_date: str = ALL_TIME,
    end_date: str = "yesterday",
    today: date | None = None,
    log_start: date = LOG_START,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the ``detail``, ``browse`` and ``collection`` reports for a date range.

    Dates before ``log_start`` use each page's latest archived count; all other dates use the log.
    The reports correspond to ``detail_page_views``, ``browse_page_views_wide`` and
    ``collection_page_views``. Returns the row count and views for each cuid, URL and collection.
    """
    date_range = DateRange.resolve(start_date, end_date, today)
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "reports")
    log = traffic.filter_date_range(tables.read("page_views"), date_range)
    log = traffic.with_path(log.filter(col("ts") >= start_of_day(log_start)))
    responses = tables.read("report_responses").filter(
        col("report_date").between(date_range.start, date_range.end)
        & (col("report_date") < log_start)
    )

    def sum_views(report: str, page_col: str, condition: Column) -> DataFrame:
        latest = newest_counts(page_counts(responses, report))
        archived_counts = latest.select(col("page").alias(page_col), "views").filter(
            condition
        )
        combined = archived_counts.union(
            traffic.count_views(log.filter(condition), page_col)
        )
        return (
            combined.groupBy(page_col)
            .agg(F.sum("views").alias("views"))
            .filter(col("views") > 0)
        )

    def write_and_summarize(
        report: str, df: DataFrame, item_col: str, views_agg: Column
    ) -> DataFrame:
        exported = write_export(df, f"{output_dir}/{report}", file_format)
        grouped = exported.groupBy(
            lit(report).alias("report"), col(item_col).alias("item")
        )
        return grouped.agg(count("*").alias("n_rows"), views_agg.alias("views"))

    resolver = NameResolver(build_name_lookup(tables))
    paths = sum_views("detail", "path", contains("path", routes.DETAIL_PREFIX))
    released = get_released_pages(tables.read("objects_index", INDEX_PAGES_SCHEMA))
    matched = flag_matching_paths(paths, released, "released", "contains").filter(
        "released"
    )
    detail = reports.build_object_report(
        matched, tables.read_whole("learning_objects"), resolver
    )
    urls = sum_views(
        "browse", "url", routes.has_clean_query("url") & routes.is_browse_traffic("url")
    )
    collection_paths = sum_views(
        "collection", "path", routes.is_collection_page("path")
    )
    landing_views = traffic.get_landing_views(
        collection_paths, tables.lookups("collection"), url="path"
    )
    collection = reports.build_collection_report(landing_views)
    return (
        write_and_summarize("detail", detail, "lo_cuid", F.max("views"))
        .union(
            write_and_summarize(
                "browse",
                reports.build_full_browse_report(urls, resolver),
                "url",
                F.max("visits"),
            )
        )
        .union(
            write_and_summarize("collection", collection, "collection", F.sum("views"))
        )
    )
