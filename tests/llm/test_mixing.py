"""Test source mixing: per-source targets, epoch limits and weighted sampling."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from shelfpulse.llm import jobs
from shelfpulse.llm.mixing import Recipe, mix_sources, plan_mix, prose_ratio
from tests.comparing import sorted_rows
from tests.llm.samples import (
    make_corpus,
    edge_case_rows,
    random_text,
    read_table_rows,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def make_source_rows(**doc_counts):
    """Build the given number of ten-word documents per source. Source ``none`` maps to null."""
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    return [
        (n, "w " * 10, None if name == "none" else name)
        for n, name in enumerate(sources)
    ]


def summarize_plan(plan):
    totals = plan.groupBy("source", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    return {
        source: (round(target, 6), *stats)
        for source, target, *stats in sorted_rows(totals)
    }


def test_capped_source_shortfall_is_redistributed_by_weight(spark):
    # Sources sort by code point as B, a, c, d and null, so their weights are 5, 2, 1, 5 and 2.
    # B hits the epoch cap immediately, and a only after B's excess is redistributed. That leaves
    # 6,400 words for a remaining total weight of 8.
    rows = make_source_rows(a=40, B=10, c=490, d=150, none=100)
    assert summarize_plan(
        plan_mix(make_corpus(spark, rows, SCHEMA), Recipe((5, 2, 1)))
    ) == {
        "B": (300, 300, 3, 3),
        "a": (1200, 1200, 3, 3),
        "c": (800, 800, 0, 1),
        "d": (4000, 4000, 2, 3),
        None: (1600, 1600, 1, 2),
    }


def test_named_weights_exclude_unlisted_sources(spark):
    docs = make_corpus(spark, make_source_rows(a=10, b=10, none=10), SCHEMA)
    plan = plan_mix(
        docs, Recipe({"a": 1, None: 3, "absent": 9}, volume=2, max_epochs=4)
    )
    assert summarize_plan(plan) == {
        "a": (200, 200, 2, 2),
        "b": (0, 0, 0, 0),
        None: (400, 400, 4, 4),
    }


def test_higher_quality_documents_are_sampled_more_often(spark):
    docs = make_corpus(spark, make_source_rows(a=8000), SCHEMA)
    quality = get(lit([4.0, 1.0, float("nan"), None]), (col("doc_id") % 4).cast("int"))
    sampled_df = mix_sources(docs, Recipe([1], volume=0.05), quality)
    counts = Counter(
        doc_id % 4 for (doc_id,) in sorted_rows(sampled_df.select("doc_id"))
    )
    assert counts.total() == 400 == counts[0] + counts[1]
    assert 2.8 < counts[0] / counts[1] < 5


def test_edge_case_mix_matches_plan_regardless_of_partitioning(spark):
    rng = Random(1)
    rows = [*edge_case_rows(), *((n, random_text(rng, n)) for n in range(60))]
    rows = [(n, text, [None, "", "a"][len(text or "") % 3]) for n, text in rows] + [
        (9, " ", "void")
    ]
    docs = make_corpus(spark, rows, SCHEMA)
    config = Recipe((5, 2, 1))
    plan = sorted_rows(
        plan_mix(docs, config, prose_ratio()).select("doc_id", "size", "copies")
    )
    assert Counter(row[:2] for row in plan) == Counter(
        (n, len(split_words(text))) for n, text, _ in rows
    )
    mixed_df = mix_sources(docs.coalesce(1), config, prose_ratio())
    assert mixed_df.dtypes == docs.dtypes
    copy_counts = Counter(
        (n, len(split_words(text)))
        for n, text in sorted_rows(mixed_df.select("doc_id", "text"))
    )
    assert copy_counts == Counter(row[:2] for row in plan for _ in range(row[2]))


def test_shuffled_mix_separates_copies_and_order_is_independent_of_partitioning(spark):
    rows = [
        *make_source_rows(a=200, none=200),
        *((n, text, "a") for n, text in edge_case_rows()),
    ]
    docs = make_corpus(spark, rows, SCHEMA)
    config = Recipe([1], volume=3)
    mixed_rows = mix_sources(docs, config, shuffled=True).collect()
    assert Counter(row[:3] for row in mixed_rows) == Counter(rows * 3)
    assert sum(a == b for a, b in pairwise(mixed_rows)) < 10
    assert mixed_rows == mix_sources(docs.coalesce(1), config, shuffled=True).collect()


def test_job_meets_each_source_target_within_tolerance(spark, sample_dir):
    sizes = {
        doc_id: len(split_words(text)) for doc_id, text in read_table_rows(sample_dir)
    }
    rows_by_source = defaultdict(list)
    for row in jobs.source_mix(spark, sample_dir).collect():
        assert row.size == sizes.pop(row.doc_id) and row.taken == row.copies * row.size
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(r.size for r in rows) / 2
        )
    shortfall = sum(
        rows[0].target - rows[0].source_size for rows in rows_by_source.values()
    )
    assert not sizes and abs(shortfall) < 1e-6


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_config_rejects_empty_or_negative_weights(weights):
    with pytest.raises(ValueError):
        Recipe(weights)
