"""Machine learning jobs: recommendation, classification, clustering and forecasting."""

from shelfpulse.plans.models.forecast import forecast_daily_views
from shelfpulse.plans.models.propensity import download_propensity
from shelfpulse.plans.models.recommendations import recommend_objects
from shelfpulse.plans.models.segments import visitor_segments
from shelfpulse.plans.models.topics import suggest_topics

__all__ = [
    "download_propensity",
    "forecast_daily_views",
    "recommend_objects",
    "suggest_topics",
    "visitor_segments",
]
