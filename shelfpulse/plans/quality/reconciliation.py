"""Reconcile the page-view log with the three traffic reports, giving a reason for exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower, when

from shelfpulse.functions import routes
from shelfpulse.functions.text import contains
from shelfpulse.functions.urls import path_segment
from shelfpulse.operators import traffic
from shelfpulse.operators.catalog import get_collection_names, get_released_pages
from shelfpulse.operators.joins import join_dimension
from shelfpulse.operators.path_matching import flag_matching_paths
from shelfpulse.sources.schemas import INDEX_PAGES_SCHEMA
from shelfpulse.sources.tables import Tables


def detail_view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each visited detail path by why the object report includes or excludes it.

    Excluded paths are labelled ``not_released``, ``error_page`` or ``no_object``. Included paths
    are ``counted_exact``, or ``counted_loose`` if they only contain a released object's path.
    """
    tables = Tables(spark, data_dir)
    log = traffic.with_path(tables.read("page_views")).filter(
        contains("path", routes.DETAIL_PREFIX)
    )
    released = get_released_pages(tables.read("objects_index", INDEX_PAGES_SCHEMA))
    paths = flag_matching_paths(
        traffic.count_views(log, "path"), released, "loose", "contains"
    )
    paths = flag_matching_paths(paths, released, "exact", "exact")
    paths_with_cuid = paths.withColumn(
        "cuid", path_segment("path", routes.CUID_SEGMENT)
    )
    cuids = (
        tables.read("learning_objects")
        .select("cuid", lit(True).alias("known"))
        .distinct()
    )
    outcome = (
        when(~col("loose"), "not_released")
        .when(routes.is_error_page("path"), "error_page")
        .when(col("known").isNull(), "no_object")
        .when(col("exact"), "counted_exact")
        .otherwise("counted_loose")
    )
    return join_dimension(paths_with_cuid, cuids, "cuid", "left").select(
        "path", outcome.alias("outcome"), "views"
    )


def browse_view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each visited URL containing the browse keyword by its browse report outcome.

    A URL is either ``counted`` or excluded as ``local_development``, ``no_query`` or ``mangled``.
    """
    log = (
        Tables(spark, data_dir)
        .read("page_views")
        .filter(contains("url", routes.BROWSE_KEYWORD))
    )
    outcome = (
        when(~routes.is_browse_traffic("url"), "local_development")
        .when(~col("url").contains("?"), "no_query")
        .when(~routes.has_clean_query("url"), "mangled")
        .otherwise("counted")
    )
    return traffic.count_views_by_url(log).select(
        "url", outcome.alias("outcome"), "views"
    )


def collection_view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each visited path under a collection route by its collection report outcome.

    A path is ``counted``, or excluded as a collection's ``sub_page`` or as ``wrong_case``.
    Unmatched paths are labelled ``unknown_name``, suggesting a dead link or a renamed collection.
    """
    tables = Tables(spark, data_dir)
    log = tables.read("page_views").filter(routes.is_collection_page(lower("url")))
    collections = get_collection_names(tables.lookups("collection"))
    matches_route = routes.is_collection_page("path")
    name_segment = path_segment("path", 2)
    # Map each outcome to its join keys: (path expression, collection name expression).
    join_keys = {
        "counted": (
            when(matches_route, routes.path_after_route("path")),
            col("collection"),
        ),
        "sub_page": (when(matches_route, name_segment), col("collection")),
        "wrong_case": (lower(name_segment), lower("collection")),
    }
    paths = traffic.count_views_by_path(log)
    for outcome, (path_key, name_key) in join_keys.items():
        lookup = collections.select(
            name_key.alias("key"), lit(outcome).alias(outcome)
        ).distinct()
        paths = join_dimension(paths.withColumn("key", path_key), lookup, "key", "left")
    return paths.select(
        "path", coalesce(*join_keys, lit("unknown_name")).alias("outcome"), "views"
    )
