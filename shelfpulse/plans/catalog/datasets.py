"""Entity datasets that map each source table to its analyst-facing schema.

No dataset filters or deduplicates rows, except for files, which come from a raw export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.object_ids import creation_time
from shelfpulse.operators.catalog import get_released_pages
from shelfpulse.operators.names import ORGANIZATION, NameResolver, build_name_lookup
from shelfpulse.operators.reshape import project_fields
from shelfpulse.sources.documents import decode_documents, normalize_object_ids
from shelfpulse.sources.file_documents import latest_files
from shelfpulse.sources.schemas import INDEX_PAGES_SCHEMA
from shelfpulse.sources.tables import Tables

# Mappings from output column name to source field for each dataset.
DOWNLOAD_FIELDS = {
    "Timestamp": "timestamp",
    "cuid": "learningObject.cuid",
    "downloadedBy": "downloadedBy",
}
SUBMISSION_FIELDS = {
    "lo_id": "learningObjectId",
    "collection": "collection",
    "timestamp": "timestamp",
}
ORGANIZATION_FIELDS = {"Name": "name", "Type": "type"}
DIRECTORY_USER_FIELDS = {
    "_id": "_id",
    "Name": "name",
    "Email": "email",
    "Organization": "organization",
    "Access": "accessGroups",
}
DIRECTORY_RESOURCE_FIELDS = {
    "_id": "_id",
    "Name": "name",
    "Status": "status",
    "URL": "url",
    "Notes": "notes",
    "Organizations": "organizations",
    "Category": "category",
}
RATING_FIELDS = {
    "Value": "value",
    "Comment": "comment",
    "User": "user",
    "Source": "source",
    "Date": "date",
}


def collections_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every collection with all of its source fields."""
    return Tables(spark, data_dir).lookups("collection").drop("kind", "type")


def users_dataset(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = ()
) -> DataFrame:
    """Return all catalogue users, optionally selecting only ``columns`` to limit PII exposure."""
    users = Tables(spark, data_dir).read_whole("platform_users")
    return users.select(*columns) if columns else users


def files_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attached file's id and extension from its latest valid export record."""
    return latest_files(Tables(spark, data_dir).read("file_exports"), "extension")


def scan_documents(
    spark: SparkSession, data_dir: str, *, schema: str | None = None
) -> DataFrame:
    """Parse each raw file export document into a typed row, using a given or inferred schema."""
    return decode_documents(Tables(spark, data_dir).read("file_exports"), schema)


def learning_objects_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all learning object versions, leaving topic and tag ids unresolved."""
    return Tables(spark, data_dir).read_whole("learning_objects")


def learning_objects_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning object search index with topic and tag ids resolved to names."""
    tables = Tables(spark, data_dir)
    index = tables.read_whole("objects_index").withColumnRenamed(
        "objectCollection", "collection"
    )
    return NameResolver(build_name_lookup(tables)).resolve_facets(index)


def downloads_dataset(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return all downloads with the object's cuid and the hex-encoded user id.

    A user id that is not 12 bytes long becomes null, or fails the job if ``strict`` is set.
    """
    downloads = project_fields(
        Tables(spark, data_dir).read("downloads"), DOWNLOAD_FIELDS
    )
    return normalize_object_ids(downloads, "downloadedBy", strict=strict)


def submissions_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all learning object submissions to collections, keeping timestamps as strings."""
    return project_fields(
        Tables(spark, data_dir).read("submissions"), SUBMISSION_FIELDS
    )


def organizations_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and type of every organization in the directory."""
    return project_fields(
        Tables(spark, data_dir).lookups(ORGANIZATION.kind), ORGANIZATION_FIELDS
    )


def directory_users_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directory users with their organization name and creation time."""
    tables = Tables(spark, data_dir)
    users = project_fields(tables.read("directory_users"), DIRECTORY_USER_FIELDS)
    resolved = NameResolver(build_name_lookup(tables)).resolve_one(
        users, "Organization", ORGANIZATION
    )
    return resolved.withColumn("createdAt", creation_time("_id"))


def directory_resources_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directory resources with their organization names and creation time."""
    tables = Tables(spark, data_dir)
    resources = project_fields(
        tables.read("directory_resources"), DIRECTORY_RESOURCE_FIELDS
    )
    resolved = NameResolver(build_name_lookup(tables)).resolve_list(
        resources, "Organizations", ORGANIZATION
    )
    return resolved.withColumn("Created", creation_time("_id"))


def ratings_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings and their comments, including ratings with out-of-range values."""
    return project_fields(Tables(spark, data_dir).read("ratings"), RATING_FIELDS)


def name_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic, tag and organization id-to-name lookup used by reports and datasets."""
    return build_name_lookup(Tables(spark, data_dir))


def released_object_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail page path for each released row in the search index."""
    return get_released_pages(
        Tables(spark, data_dir).read("objects_index", INDEX_PAGES_SCHEMA)
    )
