"""Classify and parse URLs according to the catalogue site's routes."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    locate,
    substr,
    substring_index,
    when,
)

from shelfpulse.functions.columns import ColumnOrName, as_column
from shelfpulse.functions.text import contains, normalize_text
from shelfpulse.functions.urls import get_first_param, url_path

# The site's routes.
HOME_PATHS = ("/", "/home")
BROWSE_PATH = "/browse"
DETAIL_PREFIX = "/details/"
COLLECTION_PREFIXES = ("/c/", "/collections/")
ERROR_MARKER = "/unauthorized"

# Segment indices of the author and the cuid in /details/AUTHOR/CUID.
AUTHOR_SEGMENT = 2
CUID_SEGMENT = 3

# The browse report includes URLs that contain the keyword but not the dev traffic marker.
BROWSE_KEYWORD = "browse"
DEV_TRAFFIC_MARKER = "localhost"

# Substrings indicating that a URL was double-escaped or rewritten by a page translator.
MALFORMED_QUERY_MARKERS = ("amp;", "?_x_", "&_x_")

# Placeholder for null values in paths and labels.
NULL_PLACEHOLDER = "None"

SECTIONS = ("browse", "detail", "collection", "other")


def fill_null_text(text: ColumnOrName) -> Column:
    """Replace null with ``NULL_PLACEHOLDER`` for use in a path or label."""
    return coalesce(text, lit(NULL_PLACEHOLDER))


def detail_path(username: ColumnOrName, cuid: ColumnOrName) -> Column:
    """Build the path of a learning object's detail page. Never returns null."""
    return concat(
        lit(DETAIL_PREFIX), fill_null_text(username), lit("/"), fill_null_text(cuid)
    )


def is_error_page(path: ColumnOrName) -> Column:
    """Check whether the path is an access-denied page."""
    return as_column(path).contains(ERROR_MARKER)


def is_detail_page(url: ColumnOrName) -> Column:
    """Check whether the path starts with ``/details/AUTHOR/CUID`` and is not an error page."""
    url = as_column(url)
    return (
        url.startswith(DETAIL_PREFIX)
        & url.rlike(rf"\A{DETAIL_PREFIX}[^/?]+/[^/?]")
        & ~is_error_page(url_path(url))
    )


def detail_segment(url: ColumnOrName, index: int) -> Column:
    """Extract the author or cuid segment from a URL that satisfies ``is_detail_page``."""
    return substring_index(substring_index(url_path(url), "/", index + 1), "/", -1)


def opened_cuid(url: ColumnOrName) -> Column:
    """Return the learning object's cuid for a detail page URL, or null for any other page."""
    return when(is_detail_page(url), detail_segment(url, CUID_SEGMENT))


def is_browse_page(url: ColumnOrName) -> Column:
    """Check whether the URL path is exactly ``BROWSE_PATH``."""
    url = as_column(url)
    return (url == BROWSE_PATH) | url.startswith(BROWSE_PATH + "?")


def is_browse_traffic(url: ColumnOrName) -> Column:
    """Check the browse report's broader filter: any non-dev URL containing ``BROWSE_KEYWORD``."""
    return contains(url, BROWSE_KEYWORD) & ~contains(url, DEV_TRAFFIC_MARKER)


def has_clean_query(url: ColumnOrName) -> Column:
    """Check whether the URL has a query string and none of the ``MALFORMED_QUERY_MARKERS``."""
    url = as_column(url)
    return url.contains("?") & ~reduce(
        or_, (url.contains(marker) for marker in MALFORMED_QUERY_MARKERS)
    )


def search_term(url: ColumnOrName) -> Column:
    """Return the normalized search term, or an empty string if the URL is not a search."""
    term = when(is_browse_page(url), normalize_text(get_first_param(url, "text")))
    return coalesce(term, lit(""))


def is_collection_page(url: ColumnOrName) -> Column:
    """Check whether the URL starts with a collection route prefix."""
    url = as_column(url)
    return reduce(or_, (url.startswith(prefix) for prefix in COLLECTION_PREFIXES))


def path_after_route(url: ColumnOrName) -> Column:
    """Return the path after its second slash, which on a landing page is the collection name."""
    path = url_path(url)
    return substr(path, locate("/", path, 2) + 1)


def section(url: ColumnOrName) -> Column:
    """Classify a URL into one of ``SECTIONS``."""
    return (
        when(is_browse_page(url), "browse")
        .when(as_column(url).startswith(DETAIL_PREFIX), "detail")
        .when(is_collection_page(url), "collection")
        .otherwise("other")
    )
