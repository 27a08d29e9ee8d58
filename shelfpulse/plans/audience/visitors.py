"""Visitor counts, crawler detection and identity resolution."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from shelfpulse.functions import routes
from shelfpulse.functions.columns import zero_if_null
from shelfpulse.functions.dates import (
    DAY,
    DateRange,
    current_day,
    start_of_day,
    time_bucket,
    utc_day,
)
from shelfpulse.operators import traffic
from shelfpulse.operators.graphs import connected_components
from shelfpulse.operators.intervals import compute_rolling_counts
from shelfpulse.operators.joins import filter_by_key, join_dimension, left_join_all
from shelfpulse.operators.ranking import argmax_label
from shelfpulse.operators.reshape import create_date_spine
from shelfpulse.plans.defaults import LOG_START
from shelfpulse.sources.exports import write_export
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import new_scratch_path, materialize

ACTIVITY_WINDOWS = {"active_1d": 1, "active_7d": 7, "active_28d": 28}
RATE_WINDOW = timedelta(seconds=60)
# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14


def rolling_active_visitors(
    spark: SparkSession, data_dir: str, start: date = LOG_START, end: date | None = None
) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active visitor counts and new visitors for each day.

    ``end`` defaults to today. Each visitor is counted through their most recent active day, so
    grouping active days by how long they remain the most recent avoids a distinct count per
    trailing window.
    """
    end = end or current_day()
    max_window_days = max(ACTIVITY_WINDOWS.values())
    page_views = traffic.filter_identified_visitors(
        Tables(spark, data_dir).read("page_views")
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("day")
    active_days = (
        page_views.filter(col("ts") < start_of_day(end + DAY))
        .select("visitor_id", utc_day("ts").alias("day"))
        .distinct()
        .select(
            "day",
            least(
                datediff(lead("day").over(visitor_window), "day"), lit(max_window_days)
            ).alias("lasts"),
            lag("day").over(visitor_window).isNull().alias("is_first"),
        )
        .groupBy("day", "lasts", "is_first")
        .agg(count("*").alias("visitors"))
    )
    conditions = {name: col("age") < days for name, days in ACTIVITY_WINDOWS.items()}
    conditions["new_visitors"] = col("is_first") & (col("age") == 0)
    sums = [
        F.sum(when(cond, col("visitors"))).alias(name)
        for name, cond in conditions.items()
    ]
    counts = (
        active_days.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(*sums)
    )
    date_spine = create_date_spine(spark, DateRange(start, end))
    return date_spine.join(counts, "day", "left").select(
        "day", *zero_if_null(*conditions)
    )


def crawler_visitors(
    spark: SparkSession, data_dir: str, *, min_rate: int = 20
) -> DataFrame:
    """Detect likely crawlers: visitors with at least ``min_rate`` page views in 60 seconds.

    A 60-second window overlaps at most two one-minute buckets, so one holds at least half its
    views. This cheap prefilter misses no crawlers and limits the rolling count to the candidates.
    """
    page_views = traffic.with_path(
        traffic.filter_identified_visitors(Tables(spark, data_dir).read("page_views"))
    )
    candidates = materialize(
        page_views.groupBy("visitor_id", time_bucket("ts", RATE_WINDOW))
        .count()
        .filter(2 * col("count") >= min_rate)
        .select("visitor_id")
        .distinct()
    )
    candidate_views = filter_by_key(page_views, candidates, "visitor_id")
    views = traffic.deduplicate_views(candidate_views, "visitor_id", "ts", "path")
    peaks = (
        compute_rolling_counts(views, "visitor_id", "ts", RATE_WINDOW)
        .filter(col("count") >= min_rate)
        .groupBy("visitor_id")
        .agg(
            F.max("count").alias("peak_rate"),
            argmax_label("count", "ts").alias("peak_at"),
        )
    )
    totals = views.groupBy("visitor_id").agg(
        count("*").alias("views"), count_distinct("path").alias("paths")
    )
    return peaks.join(totals, "visitor_id")


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitor ids linked by shared sign-ins, for cross-device identity resolution."""
    page_views = traffic.filter_identified_visitors(
        Tables(spark, data_dir).read("page_views")
    )
    visitor_users = materialize(page_views.select("visitor_id", "user_id").distinct())
    sign_ins = visitor_users.filter(col("user_id").isNotNull())
    # Link each user's visitor ids to the smallest one to connect them without building all pairs.
    anchors = sign_ins.groupBy("user_id").agg(F.min("visitor_id").alias("dst"))
    edges = join_dimension(
        sign_ins.withColumnRenamed("visitor_id", "src"), anchors, "user_id"
    )
    members = materialize(
        left_join_all(
            visitor_users.select("visitor_id").distinct(),
            "visitor_id",
            connected_components(edges).withColumnRenamed("node", "visitor_id"),
            anchors.groupBy(col("dst").alias("visitor_id")).agg(
                count("*").alias("users")
            ),
        ).withColumn("component", coalesce("component", "visitor_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("visitor_id").alias("group_id"),
        count("*").alias("group_visitors"),
        F.sum("users").alias("group_users"),
    )
    return join_dimension(members, groups, "component").select(
        "visitor_id", "group_id", "group_visitors", *zero_if_null("group_users")
    )


def approx_object_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct visitors to each learning object's detail page."""
    page_views = traffic.filter_identified_visitors(
        Tables(spark, data_dir).read("page_views")
    )
    visitors = hll_sketch_estimate(hll_sketch_agg("visitor_id", SKETCH_BITS))
    return (
        traffic.get_detail_views(page_views)
        .groupBy("cuid")
        .agg(visitors.alias("visitors"))
    )


def approx_visitor_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct visitors per site section by day, week and month.

    Writes one small HyperLogLog sketch per day and section to ``visitor_sketches``. All estimates
    are derived from these sketches, so longer periods do not rescan the log.
    """
    output_dir = output_dir or new_scratch_path(spark, "sketches")
    sketches = (
        traffic.filter_identified_visitors(Tables(spark, data_dir).read("page_views"))
        .groupBy(routes.section("url").alias("section"), utc_day("ts").alias("day"))
        .agg(hll_sketch_agg("visitor_id", SKETCH_BITS).alias("sketch"))
    )
    return roll_up_sketches(write_export(sketches, f"{output_dir}/visitor_sketches"))


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates for each period, per section and for ``all``."""
    period_start = when(col("period") == "day", col("day")).otherwise(
        call_function("trunc", col("day"), col("period"))
    )
    return (
        sketches.withColumn("section", explode(array("section", lit("all"))))
        .withColumn("period", explode(lit(["day", "week", "month"])))
        .groupBy("section", "period", period_start.alias("period_start"))
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"))
    )
