"""Export results as Parquet, JSON or CSV directories that round-trip losslessly."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from shelfpulse.functions.columns import verbatim
from shelfpulse.sources.folders import Location

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    **_JSON_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMATS = {"csv": _CSV_OPTIONS, "json": _JSON_OPTIONS, "parquet": {}}

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def is_export_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the export at ``path`` has a success marker."""
    return (Location(spark, path) / _SUCCESS_MARKER).exists()


def write_export(
    df: DataFrame, path: str, file_format: str = "parquet", **writer_options: str | int
) -> DataFrame:
    """Write ``df`` to the directory ``path`` and return the data read back from it.

    Files are staged in a sibling ``_unfinished`` directory and moved once the write completes.
    Any previous export stays in place until then, and is then archived under ``_replaced``.
    CSV encodes arrays, maps and structs as JSON, nulls as empty fields and empty strings as ``""``.
    """
    if file_format not in FORMATS:
        raise ValueError(f"{file_format!r} is not one of {', '.join(FORMATS)}")
    spark = df.sparkSession
    target = Location(spark, path)
    if not all(name.startswith(("part-", "_", ".")) for name in target.names()):
        raise FileExistsError(f"{path} holds something other than an export")
    unique_name = f"{target.name}-{uuid4().hex}"
    staging_dir = target.parent / f"_unfinished/{unique_name}"
    output_df = _nested_as_json(df) if file_format == "csv" else df
    options = {
        **FORMATS[file_format],
        **writer_options,
        _SUCCESS_MARKER_SETTING: "false",
    }
    output_df.write.format(file_format).save(staging_dir.path, **options)
    # Directory moves are not atomic on object stores, so remove the marker first and write it last.
    if target.exists():
        archive_dir = target.parent / f"_replaced/{unique_name}"
        if is_export_complete(spark, path):
            (target / _SUCCESS_MARKER).move_to(target / "_REPLACED")
        target.move_to(archive_dir)
    staging_dir.move_to(target)
    (target / _SUCCESS_MARKER).create_text("")
    return read_export(spark, path, df.schema, file_format)


def read_export(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a directory written by ``write_export``, using the original DataFrame's schema."""
    reader = spark.read.format(file_format).options(**FORMATS[file_format])
    if file_format != "csv":
        return reader.schema(schema).load(path)
    csv_schema = StructType(
        [StructField(f.name, StringType()) if _is_nested(f) else f for f in schema]
    )
    # Spark always reads an unquoted empty field as null. Setting nullValue to a sentinel that
    # cannot occur in the data stops it from also reading quoted empty strings as null.
    csv_df = reader.schema(csv_schema).option("nullValue", uuid4().hex).load(path)
    return csv_df.withColumns(
        {
            f.name: from_json(verbatim(f.name), f.dataType, _JSON_OPTIONS)
            for f in schema
            if _is_nested(f)
        }
    )


def append_new(df: DataFrame, path: str, key: str, partition_col: str) -> None:
    """Deduplicate ``df`` and append the rows with new keys to a partitioned Parquet table.

    Rows sharing a key must be exact duplicates, and the partition column must have low cardinality
    (e.g. a date). Only the partitions present in ``df`` are scanned. The append is idempotent, even
    when retried after a partial write.
    """
    spark, new_df = df.sparkSession, df.distinct()
    if Location(spark, path).exists():
        partitions = [row[0] for row in df.select(partition_col).distinct().collect()]
        existing_df = spark.read.schema(df.schema).parquet(path)
        new_df = new_df.join(
            existing_df.filter(col(partition_col).isin(partitions)), key, "left_anti"
        )
    new_df.hint("rebalance", partition_col).write.mode("append").partitionBy(
        partition_col
    ).parquet(path)


def _nested_as_json(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            f.name: to_json(verbatim(f.name), _JSON_OPTIONS)
            for f in df.schema
            if _is_nested(f)
        }
    )


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | MapType | StructType)
