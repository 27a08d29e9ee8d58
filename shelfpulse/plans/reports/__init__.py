"""Traffic reports: views of learning objects, searches, collections and individual pages."""

from shelfpulse.plans.reports.from_log import (
    browse_page_views,
    browse_page_views_wide,
    collection_page_views,
    detail_page_views,
)
from shelfpulse.plans.reports.from_responses import (
    browse_views_from_responses,
    collection_views_from_responses,
    detail_views_from_responses,
    object_traffic_history,
)
from shelfpulse.plans.reports.pages import (
    filter_pages,
    limit_report_rows,
    traffic_spikes,
    views_by_page,
    views_in_date_ranges,
)
from shelfpulse.plans.reports.publishing import publish_traffic_reports

__all__ = [
    "browse_page_views",
    "browse_page_views_wide",
    "browse_views_from_responses",
    "collection_page_views",
    "collection_views_from_responses",
    "detail_page_views",
    "detail_views_from_responses",
    "filter_pages",
    "limit_report_rows",
    "object_traffic_history",
    "publish_traffic_reports",
    "traffic_spikes",
    "views_by_page",
    "views_in_date_ranges",
]
