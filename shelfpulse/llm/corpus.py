"""Corpus loading and column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    row_number,
    struct,
    xxhash64,
)

from shelfpulse.functions.columns import get_temp_column_name, verbatim
from shelfpulse.sources.tables import CATALOG_PREFIX, Tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet or catalog table."""
    _, location = Tables(spark, data_dir).locate(name)
    in_catalog = str(data_dir).startswith(CATALOG_PREFIX)
    return spark.table(location) if in_catalog else spark.read.parquet(location)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, a non-null ``text`` and any extra columns."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Build a key that distinguishes documents with null or reused ids. Duplicate rows share it."""
    # Cast to the exact type of a stored key, or joins would add a cast and an extra shuffle.
    return struct("doc_id", xxhash64(text_or_empty())).cast(
        "struct<doc_id:long,version:long>"
    )


def deterministic_tiebreaker(df: DataFrame, exclude_col: str) -> Column:
    """Build a deterministic final sort key by casting all other columns, of any type, to a string."""
    return struct(*map(verbatim, df.drop(exclude_col).columns)).cast("string")


def deduplicate_by_key(docs: DataFrame, key_col: str) -> DataFrame:
    """Keep one deterministically chosen row for each value of ``key_col``.

    Spark also drops duplicates before the shuffle, and a later join on ``key_col`` reuses the
    partitioning.
    """
    row_number_col = get_temp_column_name(docs, "repeat")
    tiebreaker = deterministic_tiebreaker(docs, "text")
    ranked_df = docs.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
    )
    return ranked_df.filter(col(row_number_col) == 1).drop(row_number_col)


def filter_by_row_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``row_key`` in the single-column ``keys_df``."""
    key_col = get_temp_column_name(docs, "row_key")
    deduplicated_df = deduplicate_by_key(docs.withColumn(key_col, row_key()), key_col)
    return deduplicated_df.join(keys_df.toDF(key_col), key_col, "left_semi").drop(
        key_col
    )
