"""Analyses of searches and filters on the browse page."""

from shelfpulse.plans.search.params import extract_query_params, query_param_usage
from shelfpulse.plans.search.results import browse_result_counts
from shelfpulse.plans.search.terms import (
    approx_frequent_searches,
    search_outcomes,
    search_spelling_variants,
    search_word_gaps,
    top_search_terms,
)

__all__ = [
    "approx_frequent_searches",
    "browse_result_counts",
    "extract_query_params",
    "query_param_usage",
    "search_outcomes",
    "search_spelling_variants",
    "search_word_gaps",
    "top_search_terms",
]
