"""Spelling suggestions based on the most frequent term at edit distance 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    left,
    length,
    lit,
    md5,
    octet_length,
    sequence,
    substr,
    unhex,
    when,
)

from shelfpulse.operators.joins import join_dimension
from shelfpulse.operators.ranking import with_ordered_id
from shelfpulse.sources.workspace import collect_scalar

# Approximate limit on the total length of the terms that one task generates patterns for.
CHARACTERS_PER_TASK = 250_000


def suggest_spelling_corrections(terms: DataFrame, min_ratio: int) -> DataFrame:
    """Return each distinct ``term`` with a ``suggestion`` at least ``min_ratio`` times as frequent.

    To avoid pairwise comparison, each term is indexed by its exact text and by every pattern with
    one character replaced by a wildcard, keeping only the most searched term per pattern. Each
    term then looks up the patterns produced by one substitution, insertion or deletion.

    Spark estimates the patterns to be as small as the terms, though there are three per character.
    The terms are therefore repartitioned explicitly, and merge hints prevent broadcast joins.
    """
    if min_ratio <= 1:
        raise ValueError("factor must exceed 1, or a term would be its own suggestion")
    ranked = with_ordered_id(terms, "_number", desc("searches"), "term")
    num_partitions = (
        collect_scalar(ranked, F.sum(length("term"))) // CHARACTERS_PER_TASK + 1
    )
    num_partitions = max(
        num_partitions, terms.sparkSession.sparkContext.defaultParallelism
    )
    position = col("place")
    splits = (
        ranked.repartition(num_partitions, "_number")
        .withColumn("place", explode(sequence(lit(0), length("term"))))
        .select(
            "_number",
            "searches",
            "place",
            left("term", position).alias("head"),
            substr("term", position + 1).alias("tail"),
            substr("term", position + 2).alias("tail_less_one"),
        )
    )
    has_suffix = octet_length("tail") > 0

    index_pattern = when(has_suffix, _wildcard_pattern("tail_less_one")).otherwise(
        _exact_pattern(col("head"))
    )
    pattern_index = (
        splits.filter(col("searches") >= min_ratio)
        .groupBy(index_pattern.alias("pattern"))
        .agg(
            F.min("_number").alias("_best"),
            F.max("searches").alias("suggestion_searches"),
        )
    )
    edit_patterns = array(
        _wildcard_pattern("tail"),
        when(has_suffix, _wildcard_pattern("tail_less_one")),
        when(has_suffix, _exact_pattern(concat("head", "tail_less_one"))),
    )
    lookups = splits.select(
        "_number", "searches", explode(edit_patterns).alias("pattern")
    )
    best_matches = (
        join_dimension(lookups.hint("merge"), pattern_index, "pattern")
        .filter(col("suggestion_searches") >= min_ratio * col("searches"))
        .groupBy("_number")
        .agg(F.min("_best").alias("_best"))
    )
    suggestions = ranked.select("_number", "term", "searches")
    suggestions = suggestions.toDF("_best", "suggestion", "suggestion_searches")
    corrections = join_dimension(best_matches.hint("merge"), suggestions, "_best")
    return ranked.join(corrections.hint("merge"), "_number").drop("_number", "_best")


def _wildcard_pattern(suffix_col: str) -> Column:
    """Return the pattern hash for ``head``, a wildcard at ``place``, and ``suffix_col``."""
    return _digest(col("place").cast("string"), col("head"), col(suffix_col))


def _exact_pattern(text: Column) -> Column:
    """Return the pattern hash for an exact match on ``text``."""
    return _digest(lit("exact"), text)


def _digest(*parts: Column) -> Column:
    return unhex(md5(concat_ws(":", *parts)))
