"""Detail, browse and collection traffic reports, rebuilt per archived analytics response.

The analytics service has already filtered and aggregated the data. Malformed responses and
elements are skipped here; ``report_rows_flatten`` quarantines them for inspection.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from shelfpulse.functions.columns import zero_if_null
from shelfpulse.functions.dates import start_of_day, utc_month
from shelfpulse.operators import reports, traffic
from shelfpulse.operators.names import NameResolver, build_name_lookup
from shelfpulse.plans.defaults import LOG_START
from shelfpulse.sources.responses import newest_counts, page_counts
from shelfpulse.sources.tables import Tables

_RESPONSE_KEY = ["response_id"]


def detail_views_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views and catalogue fields per learning object in each archived detail response."""
    tables = Tables(spark, data_dir)
    paths = page_counts(tables.read("report_responses"), "detail").withColumnRenamed(
        "page", "path"
    )
    objects = tables.read_whole("learning_objects")
    return reports.build_object_report(
        paths, objects, NameResolver(build_name_lookup(tables)), _RESPONSE_KEY
    )


def browse_views_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits and decoded parameters per URL in each archived browse response."""
    tables = Tables(spark, data_dir)
    urls = page_counts(tables.read("report_responses"), "browse").withColumnRenamed(
        "page", "url"
    )
    return reports.build_browse_report(
        urls, NameResolver(build_name_lookup(tables)), _RESPONSE_KEY
    )


def collection_views_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views per landing page in each archived collection response."""
    counts = page_counts(Tables(spark, data_dir).read("report_responses"), "collection")
    return reports.build_collection_report(
        counts.withColumnRenamed("page", "path"), _RESPONSE_KEY
    )


def object_traffic_history(
    spark: SparkSession, data_dir: str, *, log_start: date = LOG_START
) -> DataFrame:
    """Aggregate monthly views per learning object from archived responses and the raw log.

    The two sources overlap, so dates before ``log_start`` use the latest archived count and dates
    from ``log_start`` onward use the log.
    """
    tables = Tables(spark, data_dir)
    responses = tables.read("report_responses").filter(col("report_date") < log_start)
    archived = traffic.get_detail_views(
        newest_counts(page_counts(responses, "detail")), url="page"
    )
    archived_counts = archived.select(
        "cuid",
        trunc("report_date", "month").alias("month"),
        col("views").alias("archive_views"),
    )
    log = traffic.get_detail_views(
        tables.read("page_views").filter(col("ts") >= start_of_day(log_start))
    )
    log_counts = traffic.count_views(log, "cuid", utc_month("ts").alias("month"))
    return (
        archived_counts.unionByName(log_counts, allowMissingColumns=True)
        .groupBy("cuid", "month")
        .agg(
            F.sum("archive_views").alias("archive_views"),
            F.sum("views").alias("log_views"),
        )
        .select("cuid", "month", *zero_if_null("archive_views", "log_views"))
        .withColumn("views", col("archive_views") + col("log_views"))
    )
