"""Detail, browse and collection traffic reports, aggregated from the raw page-view log.

Each report covers ``start_date`` to ``end_date`` inclusive in ``time_zone``. Bounds must be
``YYYY-MM-DD``, ``today``, ``yesterday`` or ``NdaysAgo``; anything else raises ``ValueError``.
``today`` defaults to the current date. Reports are never truncated, and a range with no views
returns an empty DataFrame with the full schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions import routes
from shelfpulse.functions.dates import DateRange
from shelfpulse.functions.text import contains
from shelfpulse.operators import reports, traffic
from shelfpulse.operators.catalog import get_released_pages
from shelfpulse.operators.names import NameResolver, build_name_lookup
from shelfpulse.operators.path_matching import MatchMode, flag_matching_paths
from shelfpulse.operators.query_params import explode_params
from shelfpulse.plans.defaults import FIRST_TRACKED_DAY
from shelfpulse.sources.schemas import INDEX_PAGES_SCHEMA
from shelfpulse.sources.tables import Tables

ALL_TIME = FIRST_TRACKED_DAY.isoformat()


def detail_page_views(
    spark: SparkSession,
    data_dir: str,
    start_date: str = ALL_TIME,
    end_date: str = "today",
    *,
    today: date | None = None,
    time_zone: str = "UTC",
    match: MatchMode = "contains",
) -> DataFrame:
    """Count views per released learning object, adding catalogue fields and topic and tag names.

    The object's total is repeated for each of its versions. By default, a path is counted if it
    contains a released object's path, which also includes drafts whose cuid starts with a released
    cuid. Use ``match="exact"`` to exclude them.
    """
    date_range = DateRange.resolve(start_date, end_date, today, time_zone)
    tables = Tables(spark, data_dir)
    log = traffic.filter_date_range(tables.read("page_views"), date_range)
    paths = traffic.count_views_by_path(
        log.filter(contains("url", routes.DETAIL_PREFIX))
    )
    released = get_released_pages(tables.read("objects_index", INDEX_PAGES_SCHEMA))
    matched = flag_matching_paths(paths, released, "released", match).filter("released")
    objects = tables.read_whole("learning_objects")
    return reports.build_object_report(
        matched, objects, NameResolver(build_name_lookup(tables))
    )


def browse_page_views(
    spark: SparkSession,
    data_dir: str,
    start_date: str = ALL_TIME,
    end_date: str = "today",
    *,
    today: date | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Count visits per browse URL and decode its search and filter parameters.

    Each URL is exploded by its ``text`` and ``currPage`` values; every row repeats the URL's total.
    """
    date_range = DateRange.resolve(start_date, end_date, today, time_zone)
    tables = Tables(spark, data_dir)
    urls = traffic.count_views_by_url(_browse_log(tables, date_range))
    return reports.build_browse_report(urls, NameResolver(build_name_lookup(tables)))


def browse_page_views_wide(
    spark: SparkSession,
    data_dir: str,
    start_date: str = ALL_TIME,
    end_date: str = "today",
    *,
    today: date | None = None,
    time_zone: str = "UTC",
    explode_searches: bool = False,
    params: Sequence[str] = (),
) -> DataFrame:
    """Build the browse report with one array column per query parameter found in the data.

    Returns one row per URL, or one per ``text`` and ``currPage`` value with ``explode_searches``.
    Parameter names are user input, so the column count is unbounded. For a fixed schema, list the
    ``params`` to include besides the four defaults; the rest are collected in ``other_params``.
    """
    date_range = DateRange.resolve(start_date, end_date, today, time_zone)
    tables = Tables(spark, data_dir)
    urls = traffic.count_views_by_url(_browse_log(tables, date_range))
    resolver = NameResolver(build_name_lookup(tables))
    if params:
        selected_params = dict.fromkeys([*reports.BROWSE_PARAMS, *params])
        report = reports.build_wide_browse_report(urls, resolver, list(selected_params))
    else:
        report = reports.build_full_browse_report(urls, resolver)
    return (
        explode_params(report, *reports.SEARCH_PARAMS) if explode_searches else report
    )


def collection_page_views(
    spark: SparkSession,
    data_dir: str,
    start_date: str = ALL_TIME,
    end_date: str = "today",
    *,
    today: date | None = None,
    time_zone: str = "UTC",
    merge_routes: bool = False,
) -> DataFrame:
    """Count views of each collection's landing pages.

    A collection is served under two routes, reported separately unless ``merge_routes`` is set.
    """
    date_range = DateRange.resolve(start_date, end_date, today, time_zone)
    tables = Tables(spark, data_dir)
    log = traffic.filter_date_range(tables.read("page_views"), date_range)
    paths = traffic.count_views_by_path(log.filter(routes.is_collection_page("url")))
    landing_views = traffic.get_landing_views(
        paths, tables.lookups("collection"), url="path"
    )
    return reports.build_collection_report(landing_views, merge_routes=merge_routes)


def _browse_log(tables: Tables, date_range: DateRange) -> DataFrame:
    log = traffic.filter_date_range(tables.read("page_views"), date_range)
    return log.filter(routes.has_clean_query("url") & routes.is_browse_traffic("url"))
