"""Profile and clean loosely typed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    map_entries,
    to_json,
    when,
)

from shelfpulse.functions.columns import evaluate_once
from shelfpulse.functions.dates import parse_iso_date
from shelfpulse.functions.extended_json import json_type, as_map
from shelfpulse.sources.documents import LEVELS_PER_PASS, parse_objects
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import materialize

# A field path can only repeat within a document if a key contains a dot ("a.b" vs. "b" nested in
# "a"). Those lines need a distinct count; all others are pre-aggregated before the shuffle.
_MAY_HAVE_DOTTED_KEY = r'\\"|\\u002[eE]|\.[^".]*+"\s*:'


def clean_iso_dates(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Clean each submission's ISO-8601 timestamp string and parse it as a date.

    Invalid dates become null, or fail the job if ``strict`` is set.
    """
    parsed = parse_iso_date("timestamp", strict=strict).alias("parsed_date")
    return (
        Tables(spark, data_dir).read("submissions").select("_id", "timestamp", parsed)
    )


def infer_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per field and type in the raw file export, including nested fields.

    One pass is usually enough. Objects nested deeper than ``LEVELS_PER_PASS`` are kept as JSON
    strings, and subsequent passes expand only those objects.
    """
    ambiguous_line = when(col("line").rlike(_MAY_HAVE_DOTTED_KEY), col("line_no"))
    export = Tables(spark, data_dir).read("file_exports")
    field_counts = export.select(
        lit(None).cast("string").alias("field"),
        lit("object").alias("type"),
        ambiguous_line.alias("ambiguous_line"),
        col("line").alias("unopened"),
        lit(1).alias("found"),
    )
    while not field_counts.filter(col("unopened").isNotNull()).isEmpty():
        field_counts = materialize(_expand_next_levels(field_counts))
    doc_count = when(col("ambiguous_line").isNull(), col("found")).otherwise(1)
    total_docs = (
        field_counts.filter(col("field").isNull()).agg(F.sum(doc_count)).scalar()
    )
    return (
        field_counts.filter(col("field").isNotNull())
        .groupBy("field", "type")
        .agg(F.sum(doc_count).alias("documents"))
        .withColumn("share", col("documents") / total_docs)
    )


def _expand_next_levels(field_counts: DataFrame) -> DataFrame:
    """Expand and count the next nesting levels of ``unopened``. A null field denotes the root."""
    fields = parse_objects(field_counts, "unopened", into="value")
    fields = fields.filter(col("unopened").isNull() | col("value").isNotNull())
    for _ in range(LEVELS_PER_PASS):
        fields = _explode_objects(fields)
    unexpanded_json = to_json("value").alias("unopened")
    grouped = fields.groupBy("field", "type", "ambiguous_line", unexpanded_json)
    return grouped.agg(F.sum("found").alias("found"))


def _explode_objects(fields: DataFrame) -> DataFrame:
    """Add a row per member of each object in ``value``. Only unexpanded objects keep a value."""
    entries = coalesce(map_entries(as_map(col("value"))), array())
    is_member = col("member").isNotNull()
    path = when(is_member, concat_ws(".", "field", "member.key")).otherwise(
        col("field")
    )
    value_type = when(is_member, json_type(col("member.value"))).otherwise(col("type"))
    return (
        fields.withColumn("member", explode(array_prepend(entries, lit(None))))
        .withColumn("type", evaluate_once(value_type))
        .select(path.alias("field"), "type", "ambiguous_line", "found", "member.value")
        .withColumn("value", when(col("type") == "object", col("value")))
    )
