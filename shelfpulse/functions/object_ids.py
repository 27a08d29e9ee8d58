"""Helpers for ObjectIds: 12 bytes (24 hex digits) that start with a creation timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    length,
    lower,
    substring,
    timestamp_seconds,
    when,
)

from shelfpulse.functions.columns import ColumnOrName, as_column, raise_if_unparsed

ID_BYTES = 12


def is_object_id(text: ColumnOrName) -> Column:
    """Check whether the text is exactly 24 hex digits, ignoring case."""
    return as_column(text).rlike(r"\A[0-9a-fA-F]{24}\z")


def to_hex(binary_id: ColumnOrName, *, strict: bool = False) -> Column:
    """Convert a 12-byte id to lowercase hex. Other lengths return null, or raise if ``strict``."""
    hex_id = F.hex(binary_id)
    parsed = when(length(binary_id) == ID_BYTES, lower(hex_id))
    return (
        raise_if_unparsed(parsed, hex_id, f"not an id of {ID_BYTES} bytes")
        if strict
        else parsed
    )


def creation_time(object_id: ColumnOrName) -> Column:
    """Extract the creation time from the id's first eight hex digits (unsigned epoch seconds)."""
    seconds = conv(substring(object_id, 1, 8), 16, 10).cast("bigint")
    return when(is_object_id(object_id), timestamp_seconds(seconds))
