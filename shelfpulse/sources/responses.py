"""Parse page view counts from saved JSON responses of the web analytics service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode_outer, struct, when

from shelfpulse.sources.documents import parse_objects
from shelfpulse.sources.schemas import RESPONSE_BODY_SCHEMA

_RESPONSE_COLUMNS = ["response_id", "report", "report_date", "fetched_at"]


def parse_bodies(responses_df: DataFrame) -> DataFrame:
    """Deduplicate responses, parse ``body`` and flag malformed or error bodies in ``body_problem``."""
    body = col("body")
    reason = when(body.isNull(), "unreadable_body").when(
        body["error"].isNotNull(), "error_body"
    )
    return (
        parse_objects(
            responses_df.select(*_RESPONSE_COLUMNS, "body").distinct(), "body"
        )
        .select(
            *_RESPONSE_COLUMNS,
            col("document").try_cast(RESPONSE_BODY_SCHEMA).alias("body"),
        )
        .withColumn("body_problem", reason)
    )


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Explode distinct responses into one row per ``body.rows`` element or invalid body.

    Valid elements have ``position``, ``page`` and ``views``. All other rows have a rejection
    ``reason``. A valid response with no elements produces no rows.
    """
    exploded_df = parse_bodies(responses_df).select(
        *_RESPONSE_COLUMNS,
        "body_problem",
        posexplode_outer("body.rows").alias("position", "row"),
    )
    metric = _first_value("row.metricValues")
    counts_df = exploded_df.withColumns(
        {
            "page": _first_value("row.dimensionValues"),
            "views": when(metric.rlike(r"\A[0-9]{1,12}\z"), metric.try_cast("bigint")),
        }
    )
    reason = (
        when(col("position").isNull(), col("body_problem"))
        .when(col("page").isNull(), "missing_page")
        .when(col("views").isNull(), "bad_count")
    )
    validated_df = counts_df.select(
        *_RESPONSE_COLUMNS, "position", "page", "views", reason.alias("reason")
    )
    return validated_df.filter(col("position").isNotNull() | col("reason").isNotNull())


def page_counts(responses_df: DataFrame, report: str | None = None) -> DataFrame:
    """Return the valid page view counts, optionally filtered to one report."""
    if report is not None:
        responses_df = responses_df.filter(col("report") == report)
    return (
        validate_responses(responses_df).dropna(subset=["page", "views"]).drop("reason")
    )


def newest_counts(counts: DataFrame) -> DataFrame:
    """Return the most recently fetched count for each report, date and page."""
    key_cols = ["report", "report_date", "page"]
    latest = F.max(struct("fetched_at", "response_id", "position", "views"))
    return (
        counts.groupBy(*key_cols)
        .agg(latest.alias("newest"))
        .select(*key_cols, "newest.*")
    )


def _first_value(array_col: str) -> Column:
    return get(array_col, 0)["value"]
