"""Jobs that load saved analytics service responses into tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from shelfpulse.functions.dates import utc_day
from shelfpulse.sources.exports import write_export
from shelfpulse.sources.responses import validate_responses, newest_counts, page_counts
from shelfpulse.sources.store import Store, Table
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import new_scratch_path, materialize

# The service keeps revising a day's metrics for about this long after the start of the day.
SETTLING_TIME = timedelta(days=3)

ARCHIVE = Table(
    "archive",
    "report string, report_date date, page string, views bigint, response_id bigint,"
    " fetched_at timestamp, position int",
    newest_counts,
)


def report_rows_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten all responses into the ``report_rows`` table of page counts and return it.

    Malformed bodies, error responses and invalid elements go to ``quarantine`` with a reason.
    """
    output_dir = output_dir or new_scratch_path(spark, "report-rows")
    validated_df = materialize(
        validate_responses(Tables(spark, data_dir).read("report_responses"))
    )
    is_valid = col("reason").isNull()
    rejected_df = validated_df.filter(~is_valid).select(
        "response_id", "position", "page", "reason"
    )
    write_export(rejected_df, f"{output_dir}/quarantine")
    valid_df = validated_df.filter(is_valid).select(
        "response_id", "position", "report", "report_date", "page", "views"
    )
    return write_export(valid_df, f"{output_dir}/report_rows")


def report_archive_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge initial fetches, then later revisions, into the page count archive and return it.

    The latest count is kept for each report, day and page, so batch order does not matter.
    """
    store = Store(spark, output_dir or new_scratch_path(spark, "report-archive"))
    responses_df = Tables(spark, data_dir).read("report_responses")
    is_provisional = datediff(utc_day("fetched_at"), "report_date") < SETTLING_TIME.days
    for batch_df in (
        responses_df.filter(is_provisional),
        responses_df.filter(~is_provisional),
    ):
        merge_responses(store, batch_df)
    return store.read(ARCHIVE).drop("position")


def merge_responses(store: Store, responses_df: DataFrame) -> None:
    """Upsert one batch of responses into the archive. The operation is idempotent."""
    store.add(ARCHIVE, page_counts(responses_df))
    store.commit()
