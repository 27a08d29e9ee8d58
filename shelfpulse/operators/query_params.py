"""Parsing of URL query strings into columns."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    concat_ws,
    explode,
    explode_outer,
    from_json,
    lit,
    transform,
)
from pyspark.sql.types import StructField, StructType

from shelfpulse.functions.columns import deduplicate_column_names
from shelfpulse.functions.urls import pairs_to_map, parse_query_pairs


def collect_param_names(pages: DataFrame) -> list[str]:
    """Return all query parameter names in ``url``, ordered by descending row count."""
    names = pages.select(
        explode(array_distinct(parse_query_pairs("url")["name"])).alias("name")
    )
    counts = names.groupBy("name").count().collect()
    return [
        name for name, _ in sorted(counts, key=lambda row: (-row["count"], row["name"]))
    ]


def pivot_params(pages: DataFrame, param_names: Sequence[str]) -> DataFrame:
    """Add an array column for each given parameter of ``url``, null where the URL lacks it.

    All remaining parameters are kept in ``other_params`` as ``name=value``. Parameter names are
    user input, so column names are sanitized: punctuation becomes ``_``, and empty or duplicate
    names get a numeric suffix. The original name is stored in the column's ``parameter`` metadata.
    """
    sanitized_names = [re.sub(r"\W", "_", name) for name in param_names]
    columns = deduplicate_column_names(
        sanitized_names, [*pages.columns, "other_params", "_params"]
    )
    pivoted_names = from_json(lit(json.dumps(list(param_names))), "array<string>")
    other_params = transform(
        F.filter("_pairs", lambda pair: ~array_contains(pivoted_names, pair["name"])),
        lambda pair: concat_ws("=", pair["name"], pair["value"]),
    )
    parsed = pages.withColumn("_pairs", parse_query_pairs("url")).select(
        *pages.columns,
        pairs_to_map("_pairs").alias("_params"),
        other_params.alias("other_params"),
    )
    # SQL expressions build thousands of columns in one call. Hex literals avoid escaping the names.
    lookup_exprs = [
        f"_params[string(X'{n.encode().hex()}')] AS `{c}`"
        for n, c in zip(param_names, columns)
    ]
    pivoted = parsed.selectExpr(*pages.columns, *lookup_exprs, "other_params")
    metadata = {
        column: {"parameter": name} for column, name in zip(columns, param_names)
    }
    return pivoted.to(
        StructType(
            [
                StructField(f.name, f.dataType, True, metadata.get(f.name))
                for f in pivoted.schema
            ]
        )
    )


def explode_params(pages: DataFrame, *columns: str) -> DataFrame:
    """Explode array columns into one row per combination of values. A null array yields one null."""
    for column in columns:
        pages = pages.withColumn(column, explode_outer(column))
    return pages
