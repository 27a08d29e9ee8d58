"""Text predicates and normalization.

The predicates are ordinary boolean columns, so they can be combined with ``&``, ``|`` and ``~``.
Like the page filters of an analytics service, they are case-insensitive by default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from shelfpulse.functions.columns import ColumnOrName, as_column


def contains(
    text: ColumnOrName, substring: str, *, case_sensitive: bool = False
) -> Column:
    """Check whether the text contains the literal ``substring``."""
    if case_sensitive:
        return as_column(text).contains(substring)
    return lower(text).contains(substring.lower())


def regex_full_match(
    text: ColumnOrName, pattern: str, *, case_sensitive: bool = False
) -> Column:
    """Check whether the entire text matches a Java regular expression."""
    flags = "" if case_sensitive else "iu"
    return as_column(text).rlike(rf"\A(?{flags}:{pattern})\z")


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and trim the text, collapsing runs of ASCII whitespace to single spaces."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def words(text: ColumnOrName) -> Column:
    """Tokenize the lowercased text into maximal runs of Unicode letters and decimal digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))
