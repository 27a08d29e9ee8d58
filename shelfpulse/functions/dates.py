"""Date arithmetic and parsing, independent of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    rpad,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

from shelfpulse.functions.columns import ColumnOrName, as_column, raise_if_unparsed

DAY = timedelta(days=1)

# Accepted ISO-8601 formats. A Z after a positive offset is tolerated, as some producers emit it.
_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?"
_OFFSET = r"(?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_EXTENDED_DATE = (
    rf"\A{_YEAR}-\d\d-\d\d(?:[T ]{_TIME}(?:Z|\+{_OFFSET}Z?|-{_OFFSET})?)?\z"
)
_BASIC_DATE = rf"\A({_YEAR})(\d\d)(\d\d)\z"
_ORDINAL_DATE = rf"\A{_YEAR}-\d\d\d\z"


def time_bucket(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing the timestamp."""
    return floor(unix_seconds(timestamp) / interval.total_seconds())


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def start_of_day(day: date, time_zone: str = "UTC") -> Column:
    """Return the start of a day as a constant timestamp, allowing predicate pushdown."""
    start = datetime.combine(day, time.min, ZoneInfo(time_zone))
    return timestamp_seconds(lit(int(start.timestamp())))


def parse_iso_date(text: ColumnOrName, *, strict: bool = False) -> Column:
    """Parse the date from an ISO-8601 string without applying its UTC offset.

    Accepts ``YYYYMMDD``, ``YYYY-DDD`` and ``YYYY-MM-DD`` with an optional time and zone. Any other
    input, including invalid dates and times, returns null, or raises an error if ``strict``.
    """
    text = as_column(text)
    year = substring(text, 1, 4).try_cast("int")
    day_of_year = substring(text, 6, 3).try_cast("int")
    ordinal_date = date_add(make_date(year, lit(1), lit(1)), day_of_year - 1)
    extended_text = regexp_replace(text, _BASIC_DATE, "$1-$2-$3")
    parsed = (
        when(text.rlike(_EXTENDED_DATE), substring(text, 1, 10).try_cast("date"))
        .when(text.rlike(_BASIC_DATE), extended_text.try_cast("date"))
        .when(text.rlike(_ORDINAL_DATE) & (F.year(ordinal_date) == year), ordinal_date)
    )
    return raise_if_unparsed(parsed, text, "not an ISO-8601 date") if strict else parsed


def iso_instant(text: ColumnOrName) -> Column:
    """Parse a string accepted by ``parse_iso_date`` as a timestamp, truncated to microseconds.

    The offset defaults to UTC and the time defaults to midnight.
    """

    def extract_int(pattern: str, digits: int = 2) -> Column:
        return rpad(regexp_extract(text, pattern, 1), digits, "0").cast("bigint")

    second_of_day = (
        3600 * extract_int(r"[T ](\d\d)")
        + 60 * extract_int(r":(\d\d)")
        + extract_int(r":\d\d:(\d\d)")
    )
    offset = 3600 * extract_int(r"[+-](\d\d):") + 60 * extract_int(r"[+-]\d\d:(\d\d)")
    utc_shift = when(as_column(text).contains("+"), -offset).otherwise(offset)
    seconds = (
        unix_date(parse_iso_date(text)).cast("bigint") * 86_400
        + second_of_day
        + utc_shift
    )
    return timestamp_micros(seconds * 1_000_000 + extract_int(r"\.(\d+)", digits=6))


def current_day(time_zone: str = "UTC") -> date:
    """Return the current date in the given time zone."""
    return datetime.now(ZoneInfo(time_zone)).date()


def resolve_day(date_spec: str, today: date) -> date:
    """Resolve ``YYYY-MM-DD``, ``today``, ``yesterday`` or ``NdaysAgo`` to a date."""
    message = (
        f"{date_spec!r} is not a date: use YYYY-MM-DD, today, yesterday or NdaysAgo"
    )
    normalized = {"today": "0daysAgo", "yesterday": "1daysAgo"}.get(
        date_spec, date_spec
    )
    try:
        if days_ago := re.fullmatch(r"([0-9]+)daysAgo", normalized):
            return today - timedelta(days=int(days_ago[1]))
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date_spec):
            return date.fromisoformat(date_spec)
    except (ValueError, OverflowError) as error:
        raise ValueError(message) from error
    raise ValueError(message)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end`` in a given time zone."""

    start: date
    end: date
    time_zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"the start {self.start} lies after the end {self.end}")

    @classmethod
    def resolve(
        cls, start: str, end: str, today: date | None = None, time_zone: str = "UTC"
    ) -> DateRange:
        """Resolve absolute or relative bounds; ``today`` defaults to the current date."""
        today = today or current_day(time_zone)
        return cls(resolve_day(start, today), resolve_day(end, today), time_zone)

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def holds(self, timestamp: ColumnOrName) -> Column:
        """Check whether a timestamp is in range, using the raw column for predicate pushdown."""
        timestamp = as_column(timestamp)
        start_condition = timestamp >= start_of_day(self.start, self.time_zone)
        if self.end == date.max:
            return start_condition
        return start_condition & (
            timestamp < start_of_day(self.end + DAY, self.time_zone)
        )
