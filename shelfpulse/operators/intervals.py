"""Time range joins and rolling counts using fixed-length time buckets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    unix_micros,
    when,
)

from shelfpulse.functions.dates import time_bucket
from shelfpulse.operators.joins import join_dimension


def flag_followed_by(
    events: DataFrame,
    outcomes: DataFrame,
    keys: list[str],
    time_col: str,
    max_gap: timedelta,
    flag_col: str,
) -> DataFrame:
    """Add ``flag_col``: whether an outcome with the same keys occurs 0 to ``max_gap`` later.

    With time buckets of length ``max_gap``, only two outcomes matter: the last in the event's
    bucket and the first in the next. This avoids a many-to-many join of events and outcomes.
    """
    bucket = time_bucket(time_col, max_gap)
    is_same_bucket = col("_slot") == bucket
    outcome_bounds = (
        outcomes.dropna(subset=[*keys, time_col])
        .withColumn("_slot", explode(array(bucket - 1, bucket)))
        .groupBy(*keys, "_slot")
        .agg(
            F.max(when(is_same_bucket, col(time_col))).alias("_last_here"),
            F.min(when(~is_same_bucket, col(time_col))).alias("_first_next"),
        )
    )
    has_outcome = (col("_last_here") >= col(time_col)) | (
        col("_first_next") <= col(time_col) + max_gap
    )
    joined = join_dimension(
        events.withColumn("_slot", bucket), outcome_bounds, [*keys, "_slot"], "left"
    )
    return joined.select(
        *events.columns, coalesce(has_outcome, lit(False)).alias(flag_col)
    )


def join_following_outcomes(
    events: DataFrame,
    outcomes: DataFrame,
    keys: list[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Join each event to outcomes with the same keys whose ``end_col`` is 0 to ``max_gap`` later.

    The time bucket is part of the join key, so only rows that are close in time are compared.
    """
    bucket = time_bucket(end_col, max_gap)
    return (
        events.withColumn("_slot", time_bucket(start_col, max_gap))
        .join(
            outcomes.withColumn("_slot", explode(array(bucket - 1, bucket))),
            [*keys, "_slot"],
        )
        .filter(col(end_col).between(col(start_col), col(start_col) + max_gap))
        .drop("_slot")
    )


def compute_rolling_counts(
    events: DataFrame, key: str, time_col: str, duration: timedelta
) -> DataFrame:
    """Return the event ``count`` over the trailing ``duration`` per key and distinct timestamp.

    The window excludes its start. It covers the start of the event's bucket and the end of the
    previous one. Both are running sums, so the cost per event does not grow during bursts.
    """
    bucket = time_bucket(time_col, duration)
    offset = pmod(unix_micros(time_col), lit(duration // timedelta(microseconds=1)))
    is_same_bucket = col("_slot") == bucket
    offset_counts = (
        events.select(key, time_col, explode(array(bucket, bucket + 1)).alias("_slot"))
        .groupBy(key, "_slot", offset.alias("_offset"))
        .agg(
            F.max(time_col).alias("_time"),
            count_if(is_same_bucket).alias("_own"),
            count_if(~is_same_bucket).alias("_earlier"),
        )
    )
    bucket_window = Window.partitionBy(key, "_slot")
    running_delta = F.sum(col("_own") - col("_earlier")).over(
        bucket_window.orderBy("_offset")
    )
    return (
        offset_counts.withColumn(
            "count", F.sum("_earlier").over(bucket_window) + running_delta
        )
        .filter(col("_own") > 0)
        .select(key, col("_time").alias(time_col), "count")
    )
