"""Deduplication state for incremental jobs.

Page views can arrive arbitrarily late and more than once. A watermark would drop late events, and
without one Spark's state store would grow unbounded on the executors. Each job therefore records
processed events in a table in its store, and each batch reads only its own time range from it.
That table is committed atomically with the results, so replaying a batch after a restart finds no
new events and is a no-op.
"""

from __future__ import annotations

from shelfpulse.sources.store import Table


def make_seen_views_table(extra_columns_ddl: str) -> Table:
    """Define a deduplication table for page views, with additional job-specific columns.

    Duplicates share the ``received_at`` of the first delivery, so a batch is checked only against
    views in the same arrival time range, regardless of event time.
    """
    schema = (
        f"event_id bigint, received_at timestamp, ts timestamp, {extra_columns_ddl}"
    )
    return Table("seen", schema, time="received_at")
