"""Referential integrity checks for the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, lower, trim, when
from pyspark.sql.types import ArrayType

from shelfpulse.functions.columns import zero_if_null
from shelfpulse.operators.reshape import create_values_df
from shelfpulse.sources.tables import Tables

# Maps each foreign key column to the column or lookup kind that it references.
FOREIGN_KEYS = {
    "learning_objects.topics": "lookups.topic",
    "learning_objects.tags": "lookups.tag",
    "directory_users.organization": "lookups.organization",
    "directory_resources.organizations": "lookups.organization",
    "objects_index.cuid": "learning_objects.cuid",
    "downloads.learningObject.cuid": "learning_objects.cuid",
    "ratings.source": "learning_objects._id",
    "submissions.learningObjectId": "learning_objects._id",
    "ratings.user": "platform_users._id",
}


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and dangling values of each foreign key."""
    counts_df = (
        _check_foreign_keys(Tables(spark, data_dir), FOREIGN_KEYS)
        .groupBy("reference")
        .agg(
            F.sum("uses").alias("total"),
            F.sum(when(col("id").isNull(), col("uses"))).alias("missing"),
            F.sum(when(col("dangles"), col("uses"))).alias("dangling"),
            count_if("dangles").alias("dangling_ids"),
        )
    )
    return (
        create_values_df(spark, "reference", list(FOREIGN_KEYS))
        .join(counts_df, "reference", "left")
        .select(
            "reference", *zero_if_null("total", "missing", "dangling", "dangling_ids")
        )
    )


def unresolved_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic, tag and organization ids that show as unknown in datasets and need repair.

    If an id only has the wrong case, padding or kind, the ``likely_`` columns identify the intended
    lookup row.
    """
    tables = Tables(spark, data_dir)
    lookup_keys = {
        source: target
        for source, target in FOREIGN_KEYS.items()
        if target.startswith("lookups.")
    }
    lookups_df = tables.read_whole("lookups").select("_id", "kind", "name")
    return (
        _check_foreign_keys(tables, lookup_keys)
        .filter("dangles")
        .select("reference", "id", "uses")
        .join(
            lookups_df.toDF("likely_id", "likely_kind", "likely_name"),
            lower(trim("id")) == col("likely_id"),
            "left",
        )
    )


def _check_foreign_keys(tables: Tables, foreign_keys: Mapping[str, str]) -> DataFrame:
    """Return each foreign key's distinct ids with their count (``uses``) and a ``dangles`` flag."""
    source_dfs = [
        _select_key_values(tables, source).withColumns(
            {"reference": lit(source), "target": lit(target)}
        )
        for source, target in foreign_keys.items()
    ]
    target_dfs = [
        _select_key_values(tables, target).withColumn("target", lit(target))
        for target in dict.fromkeys(foreign_keys.values())
    ]
    valid_ids_df = (
        reduce(DataFrame.union, target_dfs).distinct().withColumn("known", lit(True))
    )
    return (
        reduce(DataFrame.union, source_dfs)
        .groupBy("reference", "target", "id")
        .agg(count("*").alias("uses"))
        .join(valid_ids_df, ["target", "id"], "left")
        .withColumn("dangles", col("id").isNotNull() & col("known").isNull())
    )


def _select_key_values(tables: Tables, key_path: str) -> DataFrame:
    """Select the values of a ``table.column`` or ``lookups.kind`` as ``id``, exploding arrays."""
    table_name, _, column = key_path.partition(".")
    if table_name == "lookups":
        return tables.lookups(column).select(col("_id").alias("id"))
    ids_df = tables.read(table_name).select(col(column).alias("id"))
    is_array = isinstance(ids_df.schema["id"].dataType, ArrayType)
    return ids_df.select(explode("id").alias("id")) if is_array else ids_df
