"""Default start dates for the site's traffic data sources. Jobs also accept other dates."""

from datetime import date

# The analytics service has no data before this day.
FIRST_TRACKED_DAY = date(2015, 8, 14)

# First day of the raw page-view log. Earlier traffic is only available in saved reports.
LOG_START = date(2024, 9, 2)
