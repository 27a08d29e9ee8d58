"""The object, browse and collection traffic reports, built from pre-aggregated page views.

The counts may come from the raw log or from saved responses of the analytics service. All string
processing happens here, after aggregation, since there are far fewer distinct pages than views.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfpulse.functions import routes
from shelfpulse.functions.columns import verbatim
from shelfpulse.functions.urls import last_segment, path_segment
from shelfpulse.operators.joins import join_dimension
from shelfpulse.operators.names import FACETS, NameResolver
from shelfpulse.operators.query_params import (
    explode_params,
    collect_param_names,
    pivot_params,
)
from shelfpulse.sources.workspace import materialize

# The browse page's query parameters for search text and pagination.
SEARCH_PARAMS = ("text", "currPage")
BROWSE_PARAMS = (*SEARCH_PARAMS, *FACETS)


def sum_views_by_object(
    path_views: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum ``views`` per ``lo_cuid`` across versions and sub-pages, excluding error pages."""
    return (
        path_views.filter(~routes.is_error_page("path"))
        .groupBy(
            *group_cols, path_segment("path", routes.CUID_SEGMENT).alias("lo_cuid")
        )
        .agg(F.sum("views").alias("views"))
    )


def join_objects(totals: DataFrame, objects: DataFrame) -> DataFrame:
    """Join totals to catalogue rows on ``lo_cuid``. Conflicting columns get a ``_right`` suffix."""
    renames = {
        name: f"{name}_right" for name in objects.columns if name in totals.columns
    }
    objects = objects.withColumnsRenamed(renames).withColumnRenamed("cuid", "lo_cuid")
    catalog_columns = [verbatim(name) for name in objects.columns if name != "lo_cuid"]
    return join_dimension(objects, totals, "lo_cuid").select(
        *totals.columns, *catalog_columns
    )


def build_object_report(
    path_views: DataFrame,
    objects: DataFrame,
    resolver: NameResolver,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``views`` per ``path`` into object totals and add the catalogue fields."""
    return resolver.resolve_facets(
        join_objects(sum_views_by_object(path_views, group_cols), objects)
    )


def build_wide_browse_report(
    url_views: DataFrame,
    resolver: NameResolver,
    params: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Report ``views`` as ``visits`` for each clean ``url``, with an array column per parameter."""
    clean_urls = url_views.filter(routes.has_clean_query("url"))
    pivoted = pivot_params(
        clean_urls.select(*group_cols, "url", col("views").alias("visits")), params
    )
    return resolver.resolve_facets(pivoted.selectExpr("* EXCEPT (visits)", "visits"))


def build_full_browse_report(url_views: DataFrame, resolver: NameResolver) -> DataFrame:
    """Build the wide report with columns for ``BROWSE_PARAMS`` and every observed parameter."""
    url_views = materialize(url_views.filter(routes.has_clean_query("url")))
    params = dict.fromkeys([*BROWSE_PARAMS, *collect_param_names(url_views)])
    return build_wide_browse_report(url_views, resolver, list(params)).drop(
        "other_params"
    )


def build_browse_report(
    url_views: DataFrame, resolver: NameResolver, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one row per clean URL, search text and results page from ``url`` and ``views``."""
    return explode_params(
        build_wide_browse_report(url_views, resolver, BROWSE_PARAMS, group_cols),
        *SEARCH_PARAMS,
    )


def build_collection_report(
    path_views: DataFrame, group_cols: Sequence[str] = (), *, merge_routes: bool = False
) -> DataFrame:
    """Report ``views`` per landing page ``path``, or per collection if ``merge_routes`` is set."""
    report = path_views.select(
        *group_cols, last_segment("path").alias("collection"), "views"
    )
    if merge_routes:
        return report.groupBy(*group_cols, "collection").agg(
            F.sum("views").alias("views")
        )
    return report
