"""Jobs that import database dumps and exports as typed tables with hex ids."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, concat, lit
from pyspark.sql.types import ArrayType

from shelfpulse.functions.dates import parse_iso_date, iso_instant
from shelfpulse.functions.object_ids import creation_time
from shelfpulse.operators.names import (
    FACETS,
    ORGANIZATION,
    NameResolver,
    LookupKind,
    build_name_lookup,
)
from shelfpulse.sources.exports import write_export
from shelfpulse.sources.schemas import LOOKUP_TABLES
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import new_scratch_path

# Foreign key columns per table, mapped to the lookup kind that resolves their names, if any.
REFERENCES: dict[str, dict[str, LookupKind | None]] = {
    **{name: {} for name in LOOKUP_TABLES},
    "learning_objects": FACETS,
    "objects_index": FACETS,
    "platform_users": {},
    "ratings": {"user": None, "source": None},
    "submissions": {"learningObjectId": None},
    "directory_users": {"organization": ORGANIZATION},
    "directory_resources": {"organizations": ORGANIZATION},
}


def import_binary_id_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = tuple(REFERENCES),
    strict: bool = False,
) -> DataFrame:
    """Import tables, converting 12-byte binary ids to hex, and return one summary row per record.

    Each row contains the creation time, the foreign keys (``refs``) and the names of the referenced
    topics, tags and organizations (``ref_names``). ``output_dir`` can be reused as a ``data_dir``.
    Ids of any other length become null, or fail the job if ``strict`` is set.
    """
    output_dir = output_dir or new_scratch_path(spark, "readable")
    source = Tables(spark, data_dir, strict=strict)
    imported_dfs = {
        name: write_export(source.read_whole(name), f"{output_dir}/{name}.parquet")
        for name in tables
    }
    resolver = NameResolver(build_name_lookup(source))
    return reduce(
        DataFrame.union,
        (_build_import_rows(name, df, resolver) for name, df in imported_dfs.items()),
    )


def import_catalog_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Import learning object and submission exports as typed tables and return the submissions.

    Each submission is joined to the submitted version. Its time, either a ``$date`` or an ISO-8601
    string, is parsed to a timestamp, while ``submitted_on`` preserves the date as written.
    Unparseable dates become null, or fail the job if ``strict`` is set.
    """
    output_dir = output_dir or new_scratch_path(spark, "typed")
    source = Tables(spark, data_dir, strict=strict)
    date_cols = {
        "timestamp": iso_instant("timestamp"),
        "submitted_on": parse_iso_date("timestamp", strict=strict),
    }
    parsed_df = source.read("submissions").withColumns(date_cols)
    submissions_df = write_export(parsed_df, f"{output_dir}/submissions")
    objects_df = write_export(
        source.read("learning_objects"), f"{output_dir}/learning_objects"
    )
    version_cols = ["cuid", "version", "author", "topics", "updatedAt"]
    versions_df = objects_df.select(col("_id").alias("learningObjectId"), *version_cols)
    return submissions_df.join(versions_df, "learningObjectId", "left").select(
        "_id",
        "collection",
        "submitted_on",
        col("timestamp").alias("submitted_at"),
        *version_cols,
    )


def _build_import_rows(
    table_name: str, df: DataFrame, resolver: NameResolver
) -> DataFrame:
    def to_id_array(column: str) -> Column:
        is_array = isinstance(df.schema[column].dataType, ArrayType)
        return array_compact(coalesce(column, array()) if is_array else array(column))

    empty_array = array().cast("array<string>")
    references = REFERENCES[table_name]
    refs_df = df.select(
        "_id", *(to_id_array(column).alias(column) for column in references)
    )
    refs_df = refs_df.withColumn("refs", concat(empty_array, *references))
    lookup_cols = {column: kind for column, kind in references.items() if kind}
    for column, kind in lookup_cols.items():
        refs_df = resolver.resolve_list(
            refs_df, column, LookupKind(kind.kind, kind.unknown)
        )
    return refs_df.select(
        lit(table_name).alias("table_name"),
        "_id",
        creation_time("_id").alias("created_at"),
        "refs",
        concat(empty_array, *lookup_cols).alias("ref_names"),
    )
