"""Date-dependent jobs pinned to the first six months of the raw log.

By default these jobs use the current date. Here they always report as of 1 March 2025, and the
models are trained on earlier data so that the rest is held out for evaluation.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial, update_wrapper

from pyspark.sql import DataFrame

from shelfpulse.plans import audience, content, loading, models, reports

REPORTING_DAY = date(2025, 3, 1)


def _bind_dates(
    job: Callable[..., DataFrame], **dates: object
) -> Callable[..., DataFrame]:
    return update_wrapper(partial(job, **dates), job)


detail_page_views = _bind_dates(reports.detail_page_views, today=REPORTING_DAY)
browse_page_views = _bind_dates(reports.browse_page_views, today=REPORTING_DAY)
browse_page_views_wide = _bind_dates(
    reports.browse_page_views_wide, today=REPORTING_DAY
)
collection_page_views = _bind_dates(reports.collection_page_views, today=REPORTING_DAY)
publish_traffic_reports = _bind_dates(
    reports.publish_traffic_reports, start_date="2023-10-01", today=REPORTING_DAY
)
# Include the default ranges plus the 25-hour day on which daylight saving time ended.
views_in_date_ranges = _bind_dates(
    reports.views_in_date_ranges,
    date_ranges=(*reports.pages.DATE_RANGES, "2024-11-03..2024-11-03"),
    today=REPORTING_DAY,
)
dormant_released_objects = _bind_dates(
    content.dormant_released_objects, today=REPORTING_DAY
)
rolling_active_visitors = _bind_dates(
    audience.rolling_active_visitors, end=date(2025, 3, 2)
)
daily_views_upsert = _bind_dates(
    loading.daily_views_upsert,
    cutoffs=(
        datetime(2024, 10, 16, 18, tzinfo=UTC),
        datetime(2025, 1, 15, 18, tzinfo=UTC),
    ),
)
suggest_topics = _bind_dates(models.suggest_topics, train_before=date(2024, 1, 1))
recommend_objects = _bind_dates(
    models.recommend_objects, train_before=date(2024, 12, 1)
)
download_propensity = _bind_dates(
    models.download_propensity, train_before=date(2025, 1, 15)
)
forecast_daily_views = _bind_dates(
    models.forecast_daily_views, train_before=date(2025, 2, 3)
)
