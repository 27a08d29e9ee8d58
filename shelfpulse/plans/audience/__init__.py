"""Analyses of visitors and their visits."""

from shelfpulse.plans.audience.visitors import (
    approx_object_visitors,
    approx_visitor_rollup,
    crawler_visitors,
    rolling_active_visitors,
    visitor_identity_groups,
)
from shelfpulse.plans.audience.visits import (
    approx_time_on_page,
    browse_to_download_funnel,
    object_navigation_rank,
    page_click_depth,
    visitor_sessions,
)

__all__ = [
    "approx_object_visitors",
    "approx_time_on_page",
    "approx_visitor_rollup",
    "browse_to_download_funnel",
    "crawler_visitors",
    "object_navigation_rank",
    "page_click_depth",
    "rolling_active_visitors",
    "visitor_identity_groups",
    "visitor_sessions",
]
