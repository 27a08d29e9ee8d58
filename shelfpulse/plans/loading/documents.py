"""Jobs that import catalogue documents and maintain tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, struct, when

from shelfpulse.functions.columns import zero_if_null
from shelfpulse.operators.catalog import (
    get_latest_versions,
    get_versions_with_created_at,
)
from shelfpulse.operators.timelines import with_neighbours
from shelfpulse.sources.exports import write_export
from shelfpulse.sources.file_documents import latest_files, rejected_lines
from shelfpulse.sources.schemas import SCHEMAS
from shelfpulse.sources.store import Store, Table
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import new_scratch_path, materialize


def _latest_merge(entries: DataFrame) -> DataFrame:
    """Return the entries from the latest merge of each cuid, including the null cuid."""
    keyed_df = entries.withColumn("_mark", struct("cuid", "merge"))
    latest_key = struct("cuid", F.max("merge").alias("merge"))
    return keyed_df.join(
        entries.groupBy("cuid").agg(latest_key.alias("_mark")), "_mark", "left_semi"
    )


# Each merge writes only changed rows. A row with a null id is a tombstone for a deleted cuid.
INDEX = Table("objects_index", f"{SCHEMAS['objects_index']}, merge int", _latest_merge)


def import_file_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw file export into the typed ``files`` table and return it.

    The latest valid record is kept for each file. Invalid lines are written to ``quarantine``
    with a rejection reason.
    """
    output_dir = output_dir or new_scratch_path(spark, "files")
    raw_df = Tables(spark, data_dir).read("file_exports")
    write_export(rejected_lines(raw_df), f"{output_dir}/quarantine")
    return write_export(latest_files(raw_df), f"{output_dir}/files")


def object_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``version_history``, with each version's validity interval (SCD Type 2)."""
    output_dir = output_dir or new_scratch_path(spark, "history")
    versions_df = get_versions_with_created_at(
        Tables(spark, data_dir).read("learning_objects")
    )
    history_df = with_neighbours(
        versions_df, "cuid", "created_at", "_id", ["status"]
    ).select(
        "_id",
        "cuid",
        "version",
        "status",
        col("previous.status").alias("previous_status"),
        col("created_at").alias("valid_from"),
        col("next.created_at").alias("valid_to"),
        col("next").isNull().alias("is_newest"),
    )
    return write_export(history_df, f"{output_dir}/version_history")


def objects_index_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the stored search index with the catalogue and return the merge action per cuid.

    The action is ``insert``, ``update``, ``delete`` or ``keep``. The merged index contains exactly
    the current version of every cuid, so the merge is idempotent.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir or new_scratch_path(spark, "index"))
    if store.progress is None:
        store.add(INDEX, tables.read("objects_index").withColumn("merge", lit(0)))
        store.commit("0")
    plan_df = materialize(
        _plan_merge(read_merged_index(store), tables.read("learning_objects"))
    )
    if not (changes_df := plan_df.filter(col("action") != "keep")).isEmpty():
        merge_id = int(store.progress) + 1
        entries_df = changes_df.select(col("cuid").alias("changed"), "wanted.*")
        store.add(
            INDEX,
            entries_df.withColumns({"cuid": col("changed"), "merge": lit(merge_id)}),
        )
        store.commit(str(merge_id))
    merged_df = read_merged_index(store).select("cuid", "_id", "version", "status")
    return (
        plan_df.drop("wanted").dropna(subset=["cuid"]).join(merged_df, "cuid", "left")
    )


def read_merged_index(store: Store) -> DataFrame:
    """Read the search index maintained by ``objects_index_merge``, excluding tombstones."""
    return store.read(INDEX).filter(col("_id").isNotNull()).drop("merge")


def _plan_merge(index_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Return each cuid's ``action``, stored row count (``old_rows``) and new row (``wanted``)."""
    row = struct(*index_df.columns)
    objects_df = objects_df.withColumnRenamed("collection", "objectCollection")
    source_df = get_latest_versions(objects_df, row.alias("wanted"))
    target_df = index_df.groupBy("cuid").agg(
        count("*").alias("old_rows"), first(row).alias("stored")
    )
    action = (
        when(col("old_rows").isNull(), "insert")
        .when(col("wanted").isNull(), "delete")
        .when((col("old_rows") == 1) & (col("stored") == col("wanted")), "keep")
        .otherwise("update")
    )
    return target_df.join(source_df, "cuid", "full").select(
        "cuid", action.alias("action"), *zero_if_null("old_rows"), "wanted"
    )
