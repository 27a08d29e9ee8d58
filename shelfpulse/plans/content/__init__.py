"""Performance metrics for learning objects, topics, collections and authors."""

from shelfpulse.plans.content.engagement import (
    author_scorecard,
    collection_scorecard,
    dormant_released_objects,
    object_engagement,
    rating_summary,
    trending_objects,
)
from shelfpulse.plans.content.structure import (
    file_types_by_collection,
    object_hierarchy_rollup,
    submission_lead_times,
)
from shelfpulse.plans.content.topics import (
    tag_cooccurrence,
    top_objects_per_topic,
    topic_demand_and_supply,
)

__all__ = [
    "author_scorecard",
    "collection_scorecard",
    "dormant_released_objects",
    "file_types_by_collection",
    "object_engagement",
    "object_hierarchy_rollup",
    "rating_summary",
    "submission_lead_times",
    "tag_cooccurrence",
    "top_objects_per_topic",
    "topic_demand_and_supply",
    "trending_objects",
]
