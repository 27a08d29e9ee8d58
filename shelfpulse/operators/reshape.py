"""Helpers for projecting and flattening columns and for generating spine tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, lit

from shelfpulse.functions.columns import verbatim
from shelfpulse.functions.dates import DateRange


def project_fields(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select and rename columns. ``fields`` maps output names to source columns or dotted paths."""
    return df.select(*(col(path).alias(name) for name, path in fields.items()))


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, preserving column order."""
    columns = [
        f"{name}.*" if name == struct_col else verbatim(name) for name in df.columns
    ]
    return df.select(*columns)


def create_values_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Return one row per value, for reports that must include groups with no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def create_date_spine(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Return one row per ``day`` in the date range."""
    day = date_add(lit(date_range.start), col("id").cast("int"))
    return spark.range(len(date_range), numPartitions=1).select(day.alias("day"))
