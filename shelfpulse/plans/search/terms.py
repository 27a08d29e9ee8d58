"""Search term analysis: frequency, content gaps, outcomes and misspellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    spark_partition_id,
    when,
)

from shelfpulse.functions import routes
from shelfpulse.functions.columns import zero_if_null
from shelfpulse.functions.dates import utc_month
from shelfpulse.functions.text import words
from shelfpulse.operators import catalog, traffic
from shelfpulse.operators.joins import filter_by_key
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.operators.sessions import steps
from shelfpulse.operators.spelling import suggest_spelling_corrections
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.workspace import materialize

# Pre-merge sketches in this many groups so that no single task has to merge all of them.
SKETCH_GROUPS = 256


def top_search_terms(spark: SparkSession, data_dir: str, *, top: int = 50) -> DataFrame:
    """Return each month's top search terms with visitor counts and share of monthly searches."""
    search_views = traffic.get_search_views(Tables(spark, data_dir).read("page_views"))
    views_with_month = search_views.withColumn("month", utc_month("ts"))
    counts = traffic.count_views_and_visitors(views_with_month, "month", "term")
    counts = materialize(counts.withColumnRenamed("views", "searches"))
    monthly_totals = counts.groupBy("month").agg(
        F.sum("searches").alias("all_searches")
    )
    share = col("searches") / col("all_searches")
    return (
        top_n_per_group(counts, ["month"], "searches", "term", top)
        .join(monthly_totals, "month")
        .select(*counts.columns, share.alias("share"), "rank")
    )


def approx_frequent_searches(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Estimate frequent search terms using sketches whose size is independent of term cardinality.

    Reports every term with at least ``min_share`` of all searches, and none with less than half
    that share. The estimation error is less than ``min_share * total_searches / 4``.
    """
    # The error bound of a frequent-items sketch is 3.5 * N / (number of tracked items).
    max_tracked = lit(int(20 / min_share))
    top_k = lit(int(2 / min_share))
    search_views = traffic.get_search_views(Tables(spark, data_dir).read("page_views"))
    merged = (
        traffic.deduplicate_views(search_views, "term")
        .withColumn("group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", col("term"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("searches"),
        )
        # Group by a constant so that empty input returns no rows instead of an empty sketch.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("searches").alias("total_searches"),
        )
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return merged.select(
        inline(estimates).alias("term", "searches"), "total_searches"
    ).filter(col("searches") >= 0.75 * min_share * col("total_searches"))


def search_word_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the released objects that mention each searched word to identify content gaps."""
    tables = Tables(spark, data_dir)
    searched_words = materialize(
        traffic.count_searches_by_term(tables.read("page_views"))
        .select(explode(array_distinct(words("term"))).alias("word"), "searches")
        .groupBy("word")
        .agg(F.sum("searches").alias("searches"))
    )
    object_words = array_distinct(words(concat_ws(" ", "name", "description")))
    mentions = catalog.filter_released(tables.read("learning_objects")).select(
        "cuid", explode(object_words).alias("word")
    )
    object_counts = (
        filter_by_key(mentions, searched_words, "word")
        .groupBy("word")
        .agg(count_distinct("cuid").alias("released_objects"))
    )
    return (
        searched_words.join(object_counts, "word", "left")
        .select("word", "searches", *zero_if_null("released_objects"))
        .withColumn("is_gap", col("released_objects") == 0)
    )


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count next actions per term: click-through, pagination, reformulation, other page or exit."""
    log = Tables(spark, data_dir).read("page_views")
    views = log.withColumns(
        {"term": routes.search_term("url"), "opens": routes.is_detail_page("url")}
    )
    outcome = (
        when(col("next").isNull(), "abandoned")
        .when(col("next.opens"), "opened")
        .when(col("next.term") == col("term"), "paged")
        .when(col("next.term") != "", "reworded")
        .otherwise("elsewhere")
    )
    outcomes = ("opened", "paged", "reworded", "elsewhere", "abandoned")
    return (
        steps(views, "term", "opens")
        .filter(col("term") != "")
        .withColumn("outcome", outcome)
        .groupBy("term")
        .agg(
            count("*").alias("searches"),
            *(count_if(col("outcome") == name).alias(name) for name in outcomes),
        )
        .withColumn("open_rate", col("opened") / col("searches"))
    )


def search_spelling_variants(
    spark: SparkSession, data_dir: str, *, factor: int = 3
) -> DataFrame:
    """Match likely misspelled search terms to a much more frequent term at edit distance 1."""
    term_counts = traffic.count_searches_by_term(
        Tables(spark, data_dir).read("page_views")
    )
    return suggest_spelling_corrections(materialize(term_counts), factor)
