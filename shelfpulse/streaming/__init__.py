"""Structured Streaming jobs that maintain exact results despite late or duplicate events.

Each ``stream_*`` job processes the currently available input files and returns the result. The
underlying ``live_*`` function accepts any streaming DataFrame and can run indefinitely.
"""

from shelfpulse.streaming.counts import (
    stream_collection_views,
    stream_detail_views,
    stream_search_terms,
)
from shelfpulse.streaming.pairs import stream_download_views
from shelfpulse.streaming.ratings import stream_latest_ratings
from shelfpulse.streaming.sessions import stream_visitor_sessions

__all__ = [
    "stream_collection_views",
    "stream_detail_views",
    "stream_download_views",
    "stream_latest_ratings",
    "stream_search_terms",
    "stream_visitor_sessions",
]
