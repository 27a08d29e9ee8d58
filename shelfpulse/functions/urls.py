"""Lenient parsing of paths and query parameters in real-world browser URLs.

Spark's ``parse_url``, ``str_to_map`` and ``url_decode`` fail on spaces, duplicate keys and stray
percent signs, all of which occur in page-view logs. These expressions never fail.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    get,
    instr,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

from shelfpulse.functions.columns import ColumnOrName, as_column

_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"
# The JVM decodes an encoded surrogate to one U+FFFD, whereas browsers emit one per byte.
_SURROGATE_LEAD = r"(?i)%ED(?=%[AB][0-9A-F])"


def url_path(url: ColumnOrName) -> Column:
    """Return the part of the URL before the first ``?``."""
    return substring_index(url, "?", 1)


def path_segment(path: ColumnOrName, index: int) -> Column:
    """Return the path segment after the ``index``-th slash, or null if there are fewer slashes."""
    return get(split(path, "/", index + 2), index)


def last_segment(path: ColumnOrName) -> Column:
    """Return the segment after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def query_string(url: ColumnOrName) -> Column:
    """Extract the query string after the first ``?``, without tabs, newlines or the fragment."""
    return regexp_extract(_strip_tabs_and_newlines(url), r"\A[^?#]*+\?([^#]*)", 1)


def form_decode(text: ColumnOrName) -> Column:
    """Decode ``+`` and ``%XX``. A stray ``%`` is preserved and invalid UTF-8 becomes U+FFFD."""
    return _decode(text, may_have_escapes=as_column(text).contains("%"))


def parse_query_pairs(url: ColumnOrName) -> Column:
    """Parse the query string into ordered, decoded ``(name, value)`` pairs; skip empty values."""
    raw_pairs = regexp_extract_all(query_string(url), lit(r"(?:\A|&)([^&=]*=[^&]+)"), 1)
    return transform(
        raw_pairs,
        lambda pair: struct(
            form_decode(substring_index(pair, "=", 1)).alias("name"),
            form_decode(substr(pair, instr(pair, "=") + 1)).alias("value"),
        ),
    )


def get_param_values(pairs: ColumnOrName, name: Column | str) -> Column:
    """Return a parameter's values from ``parse_query_pairs`` output, in order; empty if absent."""
    return F.filter(pairs, lambda pair: pair["name"] == name)["value"]


def pairs_to_map(pairs: ColumnOrName) -> Column:
    """Convert ``parse_query_pairs`` output to a map from each name to its list of values."""
    names = array_distinct(as_column(pairs)["name"])
    return map_from_arrays(
        names, transform(names, lambda name: get_param_values(pairs, name))
    )


def get_first_param(url: ColumnOrName, name: str) -> Column:
    """Return the first non-empty value of a parameter, decoded, or null if there is none.

    Matches the name in the raw query string and decodes only that value, which makes it the
    cheaper option when scanning a full log.
    """
    name_pattern = "".join(_build_char_pattern(character) for character in name)
    pattern = rf"\A[^?#]*+\?(?:[^#]*?&)??{name_pattern}=([^&#]+)"
    raw_value = get(
        regexp_extract_all(_strip_tabs_and_newlines(url), lit(pattern), 1), 0
    )
    return _decode(raw_value, may_have_escapes=as_column(url).contains("%"))


def _strip_tabs_and_newlines(url: ColumnOrName) -> Column:
    return reduce(replace, map(lit, "\t\r\n"), as_column(url))


def _decode(text: ColumnOrName, may_have_escapes: Column) -> Column:
    """URL-decode the text, skipping the regexes in the common case where it has no escapes."""
    sanitized = regexp_replace(text, _STRAY_PERCENT, "%25")
    sanitized = regexp_replace(sanitized, _SURROGATE_LEAD, "\ufffd")
    plus_decoded = replace(text, lit("+"), lit(" "))
    return when(may_have_escapes, url_decode(sanitized)).otherwise(plus_decoded)


def _build_char_pattern(character: str) -> str:
    """Build a regex matching one character of a parameter name, literal or percent-encoded."""
    if character in " %&+=#":
        raise ValueError(
            f"use query_pairs for a parameter whose name holds {character!r}"
        )
    escaped = "".join(f"%{byte:02X}" for byte in character.encode())
    return rf"(?:\Q{character}\E|(?i:{escaped}))"
