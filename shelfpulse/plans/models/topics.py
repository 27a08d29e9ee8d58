"""Topic classification of learning objects from their text."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    col,
    collect_list,
    concat_ws,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    log1p,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from shelfpulse.functions.dates import start_of_day
from shelfpulse.functions.object_ids import creation_time
from shelfpulse.functions.text import words
from shelfpulse.operators.catalog import get_latest_versions
from shelfpulse.operators.joins import join_dimension
from shelfpulse.operators.names import TOPIC
from shelfpulse.operators.ranking import argmax_label
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import materialize


def suggest_topics(
    spark: SparkSession, data_dir: str, *, train_before: date | None = None
) -> DataFrame:
    """Return a ``predicted`` topic and its ``confidence`` for unlabelled and held-out objects.

    A Naive Bayes model is trained on all name, description and tag tokens of labelled objects. An
    object's ``label`` is its first known topic. Objects whose current version was created on or
    after ``train_before`` are held out and scored instead. If the training set is empty, every
    prediction is null.
    """
    is_training = col("label").isNotNull()
    if train_before:
        is_training &= creation_time("_id") < start_of_day(train_before)
    objects_df = materialize(_labelled_tokens(Tables(spark, data_dir)))
    train_df = objects_df.filter(is_training)
    inference_df = objects_df.filter(~is_training.eqNullSafe(True))
    if train_df.isEmpty():
        defaults = [
            lit(None).cast("string").alias("predicted"),
            lit(0.0).alias("confidence"),
        ]
        return inference_df.select("cuid", "label", *defaults)
    max_score = array_max("scores")
    normalizer = aggregate("scores", lit(0.0), lambda acc, x: acc + exp(x - max_score))
    return (
        _log_posteriors(train_df, inference_df)
        .groupBy("cuid", "label")
        .agg(
            argmax_label(F.round("score", 9), "topic").alias("predicted"),
            sort_array(collect_list("score")).alias("scores"),
        )
        .select("cuid", "label", "predicted", (1 / normalizer).alias("confidence"))
    )


def _log_posteriors(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Return the unnormalized log posterior (``score``) for each object and ``topic``.

    The model is a table of counts, so the vocabulary size is unbounded. Add-one smoothing gives all
    known tokens the same baseline weight within a topic, so only non-zero counts need to be joined.
    """
    token = explode("tokens").alias("token")
    topic = col("label").alias("topic")
    counts_df = materialize(
        train_df.select(topic, token).groupBy("token", "topic").count()
    )
    vocabulary_df = materialize(counts_df.select("token").distinct())
    unseen_log_prob = -log(F.sum(size("tokens")) + max(vocabulary_df.count(), 1))
    topics_df = train_df.groupBy(topic).agg(
        log(count("*")).alias("prior"), unseen_log_prob.alias("unseen")
    )
    all_topics = topics_df.agg(collect_list(struct(*topics_df.columns))).scalar()

    tokens_df = inference_df.select("cuid", token)
    known_counts_df = (
        tokens_df.join(vocabulary_df, "token")
        .groupBy("cuid")
        .agg(count("*").alias("known"))
    )
    token_scores_df = tokens_df.join(counts_df, "token").groupBy("cuid", "topic")
    token_scores_df = token_scores_df.agg(F.sum(log1p("count")).alias("gain"))
    return (
        inference_df.select("cuid", "label", all_topics.alias("topics"))
        .join(known_counts_df, "cuid", "left")
        .select("cuid", "label", "known", inline("topics"))
        .join(token_scores_df, ["cuid", "topic"], "left")
        .fillna(0, ["known", "gain"])
        .withColumn("score", col("prior") + col("known") * col("unseen") + col("gain"))
    )


def _labelled_tokens(tables: Tables) -> DataFrame:
    """Return the current ``_id``, distinct ``tokens`` and ``label`` for each cuid."""
    objects_df = tables.read("learning_objects")
    object_topics_df = get_latest_versions(objects_df, "topics").select(
        "cuid", posexplode("topics").alias("place", "_id")
    )
    labels_df = (
        join_dimension(object_topics_df, tables.lookups(TOPIC.kind), "_id", "left_semi")
        .groupBy("cuid")
        .agg(min_by("_id", "place").alias("label"))
    )
    tokens = array_distinct(words(concat_ws(" ", "name", "description", "tags")))
    return get_latest_versions(objects_df, "_id", tokens.alias("tokens")).join(
        labels_df, "cuid", "left"
    )
