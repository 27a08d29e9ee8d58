"""Daily page-view forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    explode,
    least,
    lit,
    median,
    try_divide,
    weekday,
    when,
)

from shelfpulse.functions import routes
from shelfpulse.functions.dates import DAY, DateRange, current_day, utc_day
from shelfpulse.operators import traffic
from shelfpulse.operators.reshape import create_date_spine
from shelfpulse.plans.defaults import LOG_START
from shelfpulse.sources.tables import Tables

# Cap daily views at this multiple of the weekday median to limit crawler and campaign spikes.
SPIKE_FACTOR = 1.5
# Half-life of the exponential decay weights used to estimate a section's level.
HALF_LIFE_DAYS = 28


def forecast_daily_views(
    spark: SparkSession,
    data_dir: str,
    *,
    train_from: date = LOG_START,
    train_before: date | None = None,
    horizon_days: int = 28,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` daily views for each site section.

    The forecast starts on ``train_before`` (default: today) and is the section's recent level times
    the site-wide weekly seasonality. After aggregation, there is one row per section and day.
    """
    train_before = train_before or current_day()
    date_range = DateRange(train_from, train_before + (horizon_days - 1) * DAY)
    events_df = traffic.filter_date_range(
        Tables(spark, data_dir).read("page_views"), date_range
    )
    enriched_df = events_df.withColumns(
        {"section": routes.section("url"), "day": utc_day("ts")}
    )
    counts_df = traffic.count_views(enriched_df, "section", "day")
    series_df = (
        create_date_spine(spark, date_range)
        .withColumn("section", explode(lit(list(routes.SECTIONS))))
        .join(counts_df, ["section", "day"], "left")
        .withColumns({"actual": coalesce("views", lit(0)), "weekday": weekday("day")})
    )
    is_training = col("day") < train_before
    training_views = when(is_training, col("actual"))
    weekday_median = median(training_views).over(
        Window.partitionBy("section", "weekday")
    )
    # Add one so that low-traffic sections with a median of zero are not capped to zero.
    capped_views = when(is_training, least("actual", SPIKE_FACTOR * weekday_median + 1))
    decay = when(
        is_training, 0.5 ** (datediff(lit(train_before), "day") / HALF_LIFE_DAYS)
    )
    section_window = Window.partitionBy("section")
    level = try_divide(
        F.sum(decay * col("calm")).over(section_window),
        F.sum(decay * col("rhythm")).over(section_window),
    )
    return (
        series_df.withColumn("calm", capped_views)
        .withColumn("rhythm", avg("calm").over(Window.partitionBy("weekday")))
        .withColumn("forecast", coalesce(level * col("rhythm"), lit(0.0)))
        .filter(~is_training)
        .select("section", "day", "actual", "forecast")
    )
