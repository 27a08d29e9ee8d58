"""Parse and validate the raw export of file attachment metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, max_by, struct, when

from shelfpulse.functions.extended_json import (
    as_instant,
    as_integer,
    as_object_id,
    as_text,
    extract_field,
)
from shelfpulse.functions.object_ids import is_object_id
from shelfpulse.sources.documents import parse_objects

# Maps each output column to its decoder and its field path in the document.
FILE_FIELDS = {
    "name": (as_text, ["name"]),
    "extension": (as_text, ["extension"]),
    "size": (as_integer, ["size"]),
    "learningObjectId": (as_object_id, ["learningObjectId"]),
    "uploaded_at": (as_instant, ["uploaded", "at"]),
    "uploaded_by": (as_object_id, ["uploaded", "by"]),
}


def validate_lines(export_df: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and ``_id``, plus a rejection ``reason`` for invalid lines."""
    file_id = as_text(extract_field(col("document"), "_id", "$oid"))
    reason = (
        when(col("document").isNull(), "not_a_json_object")
        .when(col("_id").isNull(), "missing_id")
        .when(~is_object_id("_id"), "malformed_id")
    )
    parsed_df = parse_objects(export_df, "line").withColumn("_id", lower(file_id))
    return parsed_df.withColumn("reason", reason)


def rejected_lines(export_df: DataFrame) -> DataFrame:
    """Return ``line_no``, ``reason`` and the raw ``line`` for lines that fail validation."""
    rejected_df = validate_lines(export_df).filter(col("reason").isNotNull())
    return rejected_df.select("line_no", "reason", "line")


def latest_files(export_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``_id`` and the requested columns from the last valid line for each file.

    Only the requested columns are decoded and shuffled. Defaults to all of ``FILE_FIELDS``.
    """
    columns = columns or tuple(FILE_FIELDS)
    decoded_cols = []
    for name in columns:
        decode, field_path = FILE_FIELDS[name]
        decoded_cols.append(
            decode(extract_field(col("document"), *field_path)).alias(name)
        )
    return (
        validate_lines(export_df)
        .filter(col("reason").isNull())
        .select("_id", "line_no", struct(*decoded_cols).alias("file"))
        .groupBy("_id")
        .agg(max_by("file", "line_no").alias("file"))
        .select("_id", "file.*")
    )
