"""Small helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    lit,
    raise_error,
    when,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def verbatim(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_column_names(
    names: Iterable[str], existing_names: Iterable[str]
) -> list[str]:
    """Make column names unique with numeric suffixes, comparing case-insensitively like Spark."""
    used_names = {name.lower() for name in existing_names}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while not candidate or candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def get_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return deduplicate_column_names([name], df.columns)[0]


def literal_map(entries: dict[str, str | None]) -> Column:
    """Build a map literal from a small dict. It is parsed once at planning time, not per row."""
    return from_json(lit(json.dumps(entries)), "map<string,string>")


def evaluate_once(column: Column) -> Column:
    """Wrap a ``select`` or ``withColumn`` expression so it is evaluated only once per row.

    Spark inlines a column's expression into every filter on it. Generators are not inlined, so
    wrapping an expensive parse in one prevents downstream filters from repeating it.
    """
    return explode(array(column))


def raise_if_unparsed(parsed: Column, raw: Column, message: str) -> Column:
    """Return ``parsed``, failing the job if it is null for a non-null ``raw`` string."""
    error = raise_error(concat(lit(f"{message}: "), raw))
    return when(raw.isNotNull(), coalesce(parsed, error))


def zero_if_null(*names: str) -> list[Column]:
    """Replace nulls with zero in the named count columns, typically after an outer join."""
    return [coalesce(name, lit(0)).alias(name) for name in names]


def set_fingerprint(distinct_values: ColumnOrName) -> Column:
    """Aggregate a group's distinct values into a 128-bit digest without collecting them."""
    hashes = [bit_xor(xxhash64(lit(seed), distinct_values)) for seed in (1, 2)]
    return concat_ws(":", *hashes)
