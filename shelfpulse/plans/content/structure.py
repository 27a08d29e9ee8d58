"""Learning object hierarchies, attached file types and submission lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    lower,
    regexp_replace,
    when,
    year,
)

from shelfpulse.functions.columns import zero_if_null
from shelfpulse.functions.dates import parse_iso_date, utc_day
from shelfpulse.functions.object_ids import creation_time
from shelfpulse.functions.text import null_if_empty
from shelfpulse.operators import catalog
from shelfpulse.operators.graphs import aggregate_descendants
from shelfpulse.operators.joins import join_dimension, left_join_all, with_group_share
from shelfpulse.operators.ranking import with_median
from shelfpulse.sources.file_documents import latest_files
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import materialize


def object_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up downloads for each learning object and all of its descendants.

    Each descendant is counted once, even if it is reachable through multiple paths or cycles.
    """
    tables = Tables(spark, data_dir)
    objects = tables.read("learning_objects")
    cuids = objects.select("cuid").dropna().distinct()
    raw_edges = catalog.get_latest_versions(objects, "children").select(
        col("cuid").alias("src"), explode(array_distinct("children")).alias("dst")
    )
    edges = join_dimension(raw_edges, cuids.toDF("dst"), "dst", "left_semi")
    own_downloads = catalog.count_downloads(tables.read("downloads"), "cuid").toDF(
        "cuid", "own_downloads"
    )
    descendant_stats = aggregate_descendants(
        edges, own_downloads.toDF("node", "amount")
    ).withColumnRenamed("node", "cuid")
    return (
        left_join_all(cuids, "cuid", descendant_stats, own_downloads)
        .select(
            "cuid", *zero_if_null("descendants", "depth", "own_downloads", "amount")
        )
        .withColumn("total_downloads", col("own_downloads") + col("amount"))
        .drop("amount")
    )


def file_types_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total size and share of attached files by type in each collection."""
    tables = Tables(spark, data_dir)
    files = latest_files(
        tables.read("file_exports"), "extension", "size", "learningObjectId"
    )
    object_collections = tables.read("learning_objects").select(
        col("_id").alias("learningObjectId"), "collection"
    )
    file_type = null_if_empty(regexp_replace(lower("extension"), r"\A\.", ""))
    counts = materialize(
        join_dimension(files, object_collections, "learningObjectId", "left")
        .groupBy("collection", file_type.alias("file_type"))
        .agg(count("*").alias("files"), coalesce(F.sum("size"), lit(0)).alias("bytes"))
    )
    return with_group_share(counts, "collection", "files")


def submission_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize submissions and their lead time from version creation, by collection and year."""
    tables = Tables(spark, data_dir)
    submissions = tables.read("submissions").select(
        "learningObjectId",
        "collection",
        parse_iso_date("timestamp").alias("submitted_on"),
    )
    versions = tables.read("learning_objects").select(
        col("_id").alias("learningObjectId"),
        utc_day(creation_time("_id")).alias("created_on"),
    )
    histogram = (
        join_dimension(submissions, versions, "learningObjectId", "left")
        .groupBy(
            "collection",
            year("submitted_on").alias("year"),
            datediff("submitted_on", "created_on").alias("days"),
        )
        .agg(count("*").alias("submissions"))
    )
    count_with_lead_time = when(col("days").isNotNull(), col("submissions")).otherwise(
        0
    )
    return (
        with_median(histogram, ["collection", "year"], "days", "submissions")
        .groupBy("collection", "year")
        .agg(
            F.sum("submissions").alias("submissions"),
            F.sum(count_with_lead_time).alias("timed"),
            F.max("median").alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )
