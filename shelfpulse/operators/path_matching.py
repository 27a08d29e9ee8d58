"""Matching of visited paths against a large set of detail page paths."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    collect_set,
    count,
    explode_outer,
    flatten,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
)

from shelfpulse.functions.routes import DETAIL_PREFIX
from shelfpulse.functions.urls import last_segment
from shelfpulse.operators.joins import join_dimension

MatchMode = Literal["contains", "exact"]


def flag_matching_paths(
    visited: DataFrame, targets: DataFrame, flag_col: str, match: MatchMode = "contains"
) -> DataFrame:
    """Add a boolean ``flag_col`` to distinct rows: whether their ``path`` matches a target path.

    ``contains`` is a case-insensitive substring match, so the target may end mid-segment.
    ``exact`` requires the path to be the target or one of its sub-pages.

    A cross join of paths and targets would not scale. Targets have very few distinct shapes
    (slash count, length of the last segment), so each path has only a few candidate substrings.
    These are extracted and matched with an equi-join.
    """
    if match not in ("contains", "exact"):
        raise ValueError(f"match must be 'contains' or 'exact', not {match!r}")
    is_contains = match == "contains"
    target_paths = (
        targets.select(lower("path") if is_contains else "path")
        .toDF("_piece")
        .distinct()
    )
    shape = struct(
        regexp_count("_piece", lit("/")).alias("slashes"),
        length(last_segment("_piece")).alias("tail"),
    )
    shapes = (
        target_paths.select(shape.alias("shape")).agg(collect_set("shape")).scalar()
    )
    substrings = (
        _candidate_substrings("path", "_shapes")
        if is_contains
        else _candidate_prefixes("path", "_shapes")
    )
    candidates = visited.withColumn("_shapes", shapes).select(
        *visited.columns, explode_outer(array_distinct(substrings)).alias("_piece")
    )
    return (
        join_dimension(
            candidates, target_paths.withColumn("_found", lit(True)), "_piece", "left"
        )
        .groupBy(*visited.columns)
        .agg((count("_found") > 0).alias(flag_col))
    )


def _candidate_prefixes(path_col: str, shapes_col: str) -> Column:
    return transform(
        shapes_col,
        lambda shape: _substring_before_slash(col(path_col), shape["slashes"] + 1),
    )


def _candidate_substrings(path_col: str, shapes_col: str) -> Column:
    def truncate(suffix: Column, shape: Column) -> Column:
        return left(
            suffix,
            length(_substring_before_slash(suffix, shape["slashes"]))
            + 1
            + shape["tail"],
        )

    suffixes = regexp_extract_all(
        lower(path_col), lit(f"(?s)(?=({DETAIL_PREFIX}.*))"), 1
    )
    return flatten(
        transform(
            suffixes,
            lambda suffix: transform(shapes_col, lambda shape: truncate(suffix, shape)),
        )
    )


def _substring_before_slash(text: Column, occurrence: Column) -> Column:
    return call_function("substring_index", text, lit("/"), occurrence)
