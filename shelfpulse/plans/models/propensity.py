"""Download propensity model for signed-in visitors who view a learning object."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    date_add,
    explode,
    lit,
    when,
)

from shelfpulse.functions import routes
from shelfpulse.functions.dates import current_day, start_of_day, utc_day
from shelfpulse.functions.text import null_if_empty
from shelfpulse.operators import traffic
from shelfpulse.operators.joins import join_dimension
from shelfpulse.operators.sessions import DOWNLOAD_WINDOW, SESSION_GAP, flag_downloaded
from shelfpulse.operators.timelines import join_latest
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import materialize, collect_scalar

FEATURES = ["device", "referred", "came_from", "user_id_rate", "cuid_rate"]
# Pseudo-count of detail views used to smooth user and object rates toward the overall rate.
PRIOR_OPENS = 10
# Lookback window of views to score when ``train_before`` is not given.
SCORING_WINDOW = timedelta(days=7)


def download_propensity(
    spark: SparkSession, data_dir: str, *, train_before: date | None = None
) -> DataFrame:
    """Predict the download ``probability`` of each signed-in detail view from ``train_before`` on.

    A logistic regression is trained on earlier views. Features cover the device, the previous page
    and the user and object download rates. The rates use only earlier days to avoid target leakage.
    """
    is_training = col("ts") < start_of_day(
        train_before or current_day() - SCORING_WINDOW
    )
    label = col("downloaded").cast("double")
    examples_df = materialize(_build_examples(Tables(spark, data_dir)))
    overall_rate = collect_scalar(examples_df.filter(is_training), avg(label))
    if 0 < overall_rate < 1:
        features_df = examples_df.withColumns({"day": utc_day("ts"), "label": label})
        for key in ("user_id", "cuid"):
            features_df = join_dimension(
                features_df,
                _smoothed_download_rates(examples_df, key, overall_rate),
                [key, "day"],
            )
        features_df = materialize(features_df)
        stages = [
            FeatureHasher(
                inputCols=FEATURES, outputCol="features", numFeatures=1 << 12
            ),
            LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4),
        ]
        model = Pipeline(stages=stages).fit(features_df.filter(is_training))
        scored_df = model.transform(features_df.filter(~is_training))
        probability = vector_to_array(col("probability"))[1]
    else:
        # The training data has only one class, so fall back to a constant prediction.
        scored_df = examples_df.filter(~is_training)
        probability = lit(float(overall_rate))
    return scored_df.select(
        "event_id", "cuid", "downloaded", probability.alias("probability")
    )


def _build_examples(tables: Tables) -> DataFrame:
    """Return each signed-in detail view with its point-in-time features and download label."""
    views_df = materialize(
        traffic.deduplicate_views(
            tables.read("page_views").filter(col("user_id").isNotNull()),
            "user_id",
            "ts",
            "device",
            null_if_empty("referrer").isNotNull().alias("referred"),
            routes.section("url").alias("section"),
            routes.opened_cuid("url").alias("cuid"),
        )
    )
    detail_views_df = views_df.filter(col("cuid").isNotNull()).drop("section")
    valid_from = col("ts") + timedelta(microseconds=1)
    history_df = views_df.select(
        "user_id", "event_id", "section", valid_from.alias("past_from")
    )
    in_session = col("latest.past_from") > col("ts") - SESSION_GAP
    enriched_df = (
        join_latest(
            detail_views_df, history_df, "user_id", "ts", "past_from", "event_id"
        )
        .withColumn(
            "came_from", when(in_session, col("latest.section")).otherwise("outside")
        )
        .drop("latest")
    )
    return flag_downloaded(enriched_df, tables.read("downloads"))


def _smoothed_download_rates(
    examples_df: DataFrame, key: str, overall_rate: float
) -> DataFrame:
    """Return the smoothed download rate per key and day, using labels finalized before that day."""
    finalized_day = date_add(utc_day(col("ts") + DOWNLOAD_WINDOW), 1)
    is_finalized = col("day") == finalized_day
    cumulative_window = Window.partitionBy(key).orderBy("day")
    rate = (F.sum("taken").over(cumulative_window) + PRIOR_OPENS * overall_rate) / (
        F.sum("opens").over(cumulative_window) + PRIOR_OPENS
    )
    return (
        examples_df.withColumn("day", explode(array(utc_day("ts"), finalized_day)))
        .groupBy(key, "day")
        .agg(
            count_if(is_finalized).alias("opens"),
            count_if(is_finalized & col("downloaded")).alias("taken"),
        )
        .select(key, "day", rate.alias(f"{key}_rate"))
    )
