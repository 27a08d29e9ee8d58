"""Batch evaluation of browse page requests against the search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfpulse.functions.text import words
from shelfpulse.operators.joins import join_dimension
from shelfpulse.sources.workspace import materialize

CONDITIONS = ("words", "topics", "tags")
# Sentinel term id for a requested value that is not in the index.
_UNKNOWN = -1


def count_results(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Count the distinct matching cuids per ``request`` as ``results``.

    ``requests`` should be materialized. Requests with no matches are omitted.

    A row matches if its name contains all the request's ``words``, and it has any of its ``topics``
    and any of its ``tags``. An empty list applies no filter. Each request is joined only to the
    rows that pass its most selective condition, then all conditions are checked on those rows.
    """
    tokenized = index.dropna(subset=["cuid"]).withColumn("words", words("name"))
    array_columns = [
        array_distinct(coalesce(array_compact(c), array())).alias(c) for c in CONDITIONS
    ]
    unique_id = monotonically_increasing_id()
    documents = materialize(
        tokenized.select(
            unique_id.alias("row"), "cuid", struct(*array_columns).alias("has")
        )
    )
    # A row's arrays are shuffled once per element, so encode each value as a compact term id.
    keys = documents.select("row", _explode_index_keys("has").alias("key"))
    terms = materialize(keys.groupBy("key").count().withColumn("term", unique_id))
    postings = (
        join_dimension(keys, terms, "key")
        .groupBy("row")
        .agg(collect_list("term").alias("has"))
        .join(_find_duplicate_cuids(documents), "row", "left")
        .select(explode("has").alias("term"), "has", "repeated_cuid")
    )

    def matches_any(condition: str) -> Column:
        return (size(condition) == 0) | arrays_overlap(condition, "has")

    has_all_words = size(array_except("words", "has")) == 0
    already_matched = arrays_overlap("earlier_terms", "has")
    # A row matches a request at most once, so only duplicate cuids need a distinct count.
    result_count = count_if(col("repeated_cuid").isNull()) + count_distinct(
        "repeated_cuid"
    )
    return (
        postings.join(_build_probes(requests, terms), "term")
        .filter(
            matches_any("topics")
            & matches_any("tags")
            & ~already_matched
            & has_all_words
        )
        .groupBy("request")
        .agg(result_count.alias("results"))
    )


def _find_duplicate_cuids(documents: DataFrame) -> DataFrame:
    """Return each ``row`` whose cuid is not unique, with that cuid as ``repeated_cuid``."""
    duplicate_cuids = documents.groupBy("cuid").count().filter(col("count") > 1)
    duplicate_rows = join_dimension(documents, duplicate_cuids, "cuid", "left_semi")
    return duplicate_rows.select("row", col("cuid").alias("repeated_cuid"))


def _build_probes(requests: DataFrame, terms: DataFrame) -> DataFrame:
    """Encode each request as term ids, with one row per ``term`` of its most selective condition.

    ``earlier_terms`` holds that condition's preceding terms and is used to deduplicate matches:
    an index row that contains one of them has already been joined on that term.
    """
    request_filters = requests.select("request", struct(*CONDITIONS).alias("wants"))
    keys = request_filters.select("request", _explode_index_keys("wants").alias("key"))
    term_counts = join_dimension(keys, terms, "key", "left").fillna(
        {"term": _UNKNOWN, "count": 0}
    )
    condition = col("key.condition")

    def collect_terms(name: str) -> Column:
        return sort_array(collect_list(when(condition == name, col("term"))))

    def facet_probe(name: str) -> Column:
        count = F.sum(when(condition == name, col("count")))
        return when(
            count.isNotNull(),
            struct(count.alias("count"), collect_terms(name).alias("way")),
        )

    # Words are ANDed, so probing one is enough. Topics and tags are ORed, so each needs all its terms.
    word_probe = when(
        condition.isin("words", "none"), struct("count", array("term").alias("way"))
    )
    most_selective = least(
        F.min(word_probe), facet_probe("topics"), facet_probe("tags")
    )["way"]
    return (
        term_counts.groupBy("request")
        .agg(
            most_selective.alias("way"),
            *(collect_terms(name).alias(name) for name in CONDITIONS),
        )
        .select("*", posexplode("way").alias("place", "term"))
        .filter(col("term") != _UNKNOWN)
        .select(
            "request",
            "term",
            *CONDITIONS,
            F.slice("way", 1, "place").alias("earlier_terms"),
        )
    )


def _explode_index_keys(struct_col: str) -> Column:
    """Explode the arrays into (condition, value) keys, plus a match-all key for empty requests."""

    def build_keys(condition: str, values: Column) -> Column:
        label = lit(condition).alias("condition")
        return transform(values, lambda value: struct(label, value.alias("value")))

    condition_keys = (
        build_keys(condition, col(struct_col)[condition]) for condition in CONDITIONS
    )
    return explode(concat(build_keys("none", lit([""])), *condition_keys))
