"""Join helpers that handle skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with few rows per key.

    Adaptive query execution (AQE) broadcasts the dimension if it is small. Otherwise it splits
    the skewed partitions of ``facts`` across tasks. That requires both sides to come directly
    from a shuffle, which is not the case for a dimension just grouped by the join key.
    Rebalancing the dimension, the smaller side, adds that shuffle.
    """
    return facts.join(dimension.hint("rebalance"), on, how)


def filter_by_key(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Apply a semi or anti join to rows that will then be grouped by the same key.

    After a plain join, Spark would reuse the join's partitioning for the aggregation, leaving a
    hot key in one task. Wrapping the join key in a struct lets it split skewed partitions.
    """
    wrapped_keys = keys_df.dropna(subset=[key]).select(struct(key).alias("_key"))
    return df.join(wrapped_keys, struct(key) == col("_key"), how)


def left_join_all(
    base: DataFrame, on: str | list[str], *others: DataFrame
) -> DataFrame:
    """Left join several DataFrames, each with one row per key, to ``base``."""
    for other in others:
        base = base.join(other, on, "left")
    return base


def with_group_share(df: DataFrame, group_col: str, amount_col: str) -> DataFrame:
    """Add each row's ``share`` of its group's total amount, without a window over the group."""
    # Wrap the key in a struct to make the join null-safe.
    keyed = df.withColumn("_group", struct(group_col))
    totals = keyed.groupBy("_group").agg(F.sum(amount_col).alias("_total"))
    share = col(amount_col) / col("_total")
    return join_dimension(keyed, totals, "_group").select(
        *df.columns, share.alias("share")
    )
