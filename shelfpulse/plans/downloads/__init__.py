"""Download analytics."""

from shelfpulse.plans.downloads.counts import (
    download_cohort_retention,
    downloads_rollup,
)
from shelfpulse.plans.downloads.credit import download_attribution, downloads_by_version
from shelfpulse.plans.downloads.together import co_downloaded_objects

__all__ = [
    "co_downloaded_objects",
    "download_attribution",
    "download_cohort_retention",
    "downloads_by_version",
    "downloads_rollup",
]
