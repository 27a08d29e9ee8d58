"""Completeness checks for the source data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from shelfpulse.operators.reshape import create_values_df
from shelfpulse.sources.responses import parse_bodies
from shelfpulse.sources.schemas import LOOKUP_TABLES
from shelfpulse.sources.tables import Tables

REQUIRED_TABLES = (
    "objects_index",
    "platform_users",
    "downloads",
    "ratings",
    "submissions",
    "directory_users",
)


class EmptySourcesError(RuntimeError):
    """Raised when required sources are empty or missing. ``sources`` lists their names."""

    def __init__(self, sources: list[str]) -> None:
        super().__init__(f"required sources are empty or missing: {', '.join(sources)}")
        self.sources = sources


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the ten required sources. Missing sources count as empty."""
    tables = Tables(spark, data_dir)
    source_dfs = {name: tables.read(name) for name in REQUIRED_TABLES if name in tables}
    if "lookups" in tables:
        lookups_df = tables.read("lookups")
        for name, kind in LOOKUP_TABLES.items():
            source_dfs[name] = lookups_df.filter(col("kind") == kind)
    required_df = create_values_df(
        spark, "table_name", [*REQUIRED_TABLES, *LOOKUP_TABLES]
    )
    tagged_dfs = [df.select(lit(name), lit(1)) for name, df in source_dfs.items()]
    return (
        reduce(DataFrame.union, tagged_dfs, required_df.withColumn("n_rows", lit(0)))
        .groupBy("table_name")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("is_empty", col("n_rows") == 0)
    )


def require_sources(spark: SparkSession, data_dir: str) -> None:
    """Raise ``EmptySourcesError`` listing all empty or missing required sources, if any."""
    empty_sources = source_audit(spark, data_dir).filter("is_empty").collect()
    if empty_sources:
        raise EmptySourcesError(sorted(row["table_name"] for row in empty_sources))


def report_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report dates that have no successful response and need a backfill.

    A report is expected for every day between its first and last date. ``failed_fetches`` counts
    the day's malformed and error responses, and is 0 if the day was never requested.
    """
    report_window = Window.partitionBy("report").orderBy("report_date")
    days_until_next = coalesce(
        datediff(lead("report_date").over(report_window), "report_date"), lit(1)
    )
    was_fetched = col("later") == 0
    return (
        parse_bodies(Tables(spark, data_dir).read("report_responses"))
        .groupBy("report", "report_date")
        .agg(count("*").alias("fetches"), count("body_problem").alias("failures"))
        .withColumn("until_next", days_until_next)
        .withColumn("later", explode(sequence(lit(0), col("until_next") - 1)))
        .filter(~was_fetched | (col("failures") == col("fetches")))
        .select(
            "report",
            date_add("report_date", "later").alias("report_date"),
            when(was_fetched, col("failures")).otherwise(0).alias("failed_fetches"),
        )
    )
