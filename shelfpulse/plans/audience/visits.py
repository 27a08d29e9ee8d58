"""Session, funnel and site navigation analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from shelfpulse.functions import routes
from shelfpulse.functions.dates import utc_week
from shelfpulse.operators import graphs, traffic
from shelfpulse.operators.sessions import (
    flag_downloaded,
    merge_fragments,
    session_fragments,
    steps,
)
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import materialize

DWELL_TIME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's page views, returning entry page, exit page and session length.

    A session ends after more than 30 minutes of inactivity and may span midnight.
    """
    page_views = traffic.with_path(
        traffic.filter_identified_visitors(Tables(spark, data_dir).read("page_views"))
    )
    signed_in = col("user_id").isNotNull().alias("signed_in")
    view = struct("ts", "event_id", "path")
    fragments = session_fragments(
        traffic.deduplicate_views(page_views, "visitor_id", "ts", "path", signed_in),
        count("*").alias("views"),
        F.min(view).alias("entry"),
        F.max(view).alias("exit"),
        bool_or("signed_in").alias("signed_in"),
    )
    return merge_fragments(
        fragments,
        F.sum("views").alias("views"),
        F.min("entry")["path"].alias("entry_path"),
        F.max("exit")["path"].alias("exit_path"),
        bool_or("signed_in").alias("signed_in"),
    )


def browse_to_download_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly sessions at each funnel stage: browse, detail page and download.

    A session reaches a stage if its last view of that type follows its first browse view. This
    needs only min and max aggregates, which duplicate events do not affect.
    """
    tables = Tables(spark, data_dir)
    page_views = traffic.filter_identified_visitors(tables.read("page_views"))
    view = struct("ts", "event_id")
    funnel_events = page_views.select(
        "visitor_id",
        "ts",
        when(routes.is_browse_page("url"), view).alias("browse"),
        when(routes.is_detail_page("url"), view).alias("open"),
    )
    signed_in_views = traffic.get_detail_views(
        page_views.filter(col("user_id").isNotNull())
    )
    conversions = flag_downloaded(signed_in_views, tables.read("downloads")).filter(
        "downloaded"
    )
    funnel_events = funnel_events.unionByName(
        conversions.select("visitor_id", "ts", view.alias("download")),
        allowMissingColumns=True,
    )
    stage_aggs = [
        F.min("browse").alias("browse"),
        F.max("open").alias("open"),
        F.max("download").alias("download"),
    ]
    return (
        merge_fragments(session_fragments(funnel_events, *stage_aggs), *stage_aggs)
        .groupBy(utc_week("started_at").alias("week"))
        .agg(
            count("*").alias("sessions"),
            count("browse").alias("browsed"),
            count_if(col("open") > col("browse")).alias("opened"),
            count_if(col("download") > col("browse")).alias("downloaded"),
        )
    )


def approx_time_on_page(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the median and upper percentiles of dwell time per path, in seconds.

    Each percentile is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    page_views = traffic.with_path(Tables(spark, data_dir).read("page_views"))
    dwell_seconds = (unix_micros("next.ts") - unix_micros("ts")) / 1e6
    quantiles = percentile_approx(
        dwell_seconds, list(DWELL_TIME_QUANTILES.values()), accuracy
    )
    return (
        steps(page_views, "path")
        .dropna(subset=["path", "next"])
        .groupBy("path")
        .agg(
            count("*").alias("stays"),
            *(quantiles[i].alias(name) for i, name in enumerate(DWELL_TIME_QUANTILES)),
        )
    )


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each path's minimum observed click depth from the home page; null if unreachable."""
    page_views = traffic.with_path(Tables(spark, data_dir).read("page_views"))
    paths = materialize(traffic.count_views_by_path(page_views))
    edges = steps(page_views, "path").select(
        col("path").alias("src"), col("next.path").alias("dst")
    )
    roots = paths.filter(col("path").isin(*routes.HOME_PATHS)).select(
        col("path").alias("node")
    )
    depths = graphs.compute_hop_distances(edges, roots).withColumnRenamed(
        "node", "path"
    )
    return paths.join(depths, "path", "left").select("path", "depth", "views")


def object_navigation_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each learning object's PageRank over visitors' object-to-object transitions."""
    detail_views = traffic.get_detail_views(Tables(spark, data_dir).read("page_views"))
    edges = (
        steps(detail_views, "cuid")
        .filter(col("cuid") != col("next.cuid"))
        .groupBy(col("cuid").alias("src"), col("next.cuid").alias("dst"))
        .agg(count("*").alias("weight"))
    )
    nodes = detail_views.select(col("cuid").alias("node")).distinct()
    return graphs.page_rank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "cuid"
    )
