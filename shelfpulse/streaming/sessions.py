"""Streaming sessionization in which late-arriving page views can extend or merge sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfpulse.operators import traffic
from shelfpulse.operators.sessions import merge_fragments, session_fragments
from shelfpulse.sources.seen import make_seen_views_table
from shelfpulse.sources.store import Store, Table
from shelfpulse.streaming.runner import Backlog, LiveTable

SEEN_VIEWS = make_seen_views_table("visitor_id bigint")
SESSIONS = Table(
    "sessions",
    "visitor_id bigint, started_at timestamp, ended_at timestamp, views bigint",
    lambda fragments: merge_fragments(fragments, F.sum("views").alias("views")),
)


def stream_visitor_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the page view stream, including late arrivals, and return the sessions table."""
    backlog = Backlog(spark, data_dir, output_dir)
    return backlog.work_off(live_sessions(backlog.stream("page_views")))


def live_sessions(page_views: DataFrame) -> LiveTable:
    """Build a live table of each session's start, end and view count, including open sessions."""
    return LiveTable(
        traffic.filter_identified_visitors(page_views).select(*SEEN_VIEWS.columns),
        _merge_sessions,
        SESSIONS,
    )


def _merge_sessions(store: Store, views: DataFrame) -> None:
    """Add session fragments for unseen views; the table merges them with adjoining sessions."""
    new_views = store.add_new(SEEN_VIEWS, views, "event_id")
    store.add(SESSIONS, session_fragments(new_views, count("*").alias("views")))
