"""Core catalogue transformations: released objects, latest versions, downloads and ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit, max_by, struct

from shelfpulse.functions.object_ids import creation_time, is_object_id, to_hex
from shelfpulse.functions.routes import detail_path
from shelfpulse.operators.names import FACETS
from shelfpulse.operators.reshape import flatten_struct

RELEASED = "released"
STAR_RANGE = range(1, 6)


def filter_released(objects: DataFrame) -> DataFrame:
    """Keep the catalogue or index rows whose status is exactly ``released``."""
    return objects.filter(col("status") == RELEASED)


def get_released_pages(index: DataFrame) -> DataFrame:
    """Return ``cuid``, ``username`` and the detail page ``path`` for each released index row."""
    flattened = flatten_struct(filter_released(index), "author")
    return flattened.select(
        "cuid", "username", detail_path("username", "cuid").alias("path")
    )


def get_released_facets(index: DataFrame, column: str) -> DataFrame:
    """Explode released rows' ``topics`` or ``tags`` into distinct ``cuid``, ``kind``, ``id`` rows."""
    kind = lit(FACETS[column].kind)
    facets = filter_released(index).select(
        "cuid", kind.alias("kind"), explode(column).alias("id")
    )
    return facets.dropna().distinct()


def get_collection_names(collections: DataFrame) -> DataFrame:
    """Return the distinct non-null collection abbreviations as ``collection``."""
    return collections.select(col("abvName").alias("collection")).dropna().distinct()


def get_latest_versions(objects: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` from each ``cuid``'s highest version, breaking ties by highest ``_id``."""
    latest = max_by(struct(*columns), struct("version", "_id"))
    return (
        objects.filter(col("cuid").isNotNull())
        .groupBy("cuid")
        .agg(latest.alias("current"))
        .select("cuid", "current.*")
    )


def get_versions_with_created_at(objects: DataFrame) -> DataFrame:
    """Return versions with a cuid and a valid ObjectId, adding its timestamp as ``created_at``."""
    valid_versions = objects.filter(col("cuid").isNotNull() & is_object_id("_id"))
    return valid_versions.withColumn("created_at", creation_time("_id"))


def get_version_cuids(objects: DataFrame, id_column: str) -> DataFrame:
    """Map each version id, aliased as ``id_column``, to its ``cuid``, skipping null cuids."""
    return objects.filter(col("cuid").isNotNull()).select(
        col("_id").alias(id_column), "cuid"
    )


def flatten_downloads(downloads: DataFrame) -> DataFrame:
    """Flatten downloads to ``_id``, ``timestamp``, ``cuid`` and, where parseable, ``user_id``."""
    return downloads.select(
        "_id",
        "timestamp",
        col("learningObject.cuid").alias("cuid"),
        to_hex("downloadedBy").alias("user_id"),
    )


def count_downloads(downloads: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``flatten_downloads`` rows by ``keys`` as ``downloads``, including double clicks."""
    return (
        flatten_downloads(downloads).groupBy(*keys).agg(count("*").alias("downloads"))
    )


def build_download_baskets(downloads: DataFrame) -> DataFrame:
    """Return distinct pairs of user (``basket``) and downloaded cuid (``item``)."""
    user_items = flatten_downloads(downloads).select("user_id", "cuid")
    return user_items.toDF("basket", "item").dropna().distinct()


def has_valid_stars() -> Column:
    """Return a predicate checking that a rating's value is within ``STAR_RANGE``."""
    return col("value").between(min(STAR_RANGE), max(STAR_RANGE))
