"""Test operators that avoid all-pairs comparisons against brute-force implementations."""

from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfpulse.operators import cooccurrence
from shelfpulse.operators.cooccurrence import get_top_cooccurring_items
from shelfpulse.operators.prefix_sums import with_exclusive_prefix_sum
from shelfpulse.operators.ranking import top_n_rows
from shelfpulse.operators.spelling import suggest_spelling_corrections
from shelfpulse.sources.workspace import materialize
from tests.building import make_df
from tests.comparing import sorted_rows


@pytest.mark.parametrize(
    ("small_basket", "giants"), [(2, 1024), (8, 1024), (8, 2), (1000, 1024)]
)
def test_top_cooccurring_items_are_exact_for_any_size_threshold(
    spark, small_basket, giants
):
    rng = Random(5)
    sizes = [90, 70, 40, 12, 12, *rng.choices(range(1, 7), k=120)]
    baskets = [rng.sample(range(100 if size > 6 else 40), size) for size in sizes]
    pair_counts = Counter(pair for items in baskets for pair in permutations(items, 2))
    expected = []
    for item in range(100):
        ranked = sorted(
            (-n, other)
            for (first, other), n in pair_counts.items()
            if first == item and n > 1
        )
        expected += [
            (item, other, -n, rank) for rank, (n, other) in enumerate(ranked[:3], 1)
        ]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    top_items_df = get_top_cooccurring_items(
        make_df(spark, "basket int, item int", rows), 3, small_basket, giants
    )
    assert sorted_rows(top_items_df) == sorted(expected)


def test_identical_large_baskets_are_not_expanded_into_pairs(spark):
    baskets_df = spark.range(300_000).selectExpr("id % 3 AS basket", "id DIV 3 AS item")
    summary_df = get_top_cooccurring_items(baskets_df, 2).selectExpr(
        "count(*)", "min(shared)", "max(other)"
    )
    assert sorted_rows(summary_df) == [(200_000, 3, 2)]


def test_independent_large_baskets_give_exact_counts_without_materializing_pairs(
    spark, monkeypatch
):
    materialized = []
    original = cooccurrence.materialize
    monkeypatch.setattr(
        cooccurrence,
        "materialize",
        lambda df: materialized.append(original(df)) or materialized[-1],
    )
    membership = np.random.default_rng(1).random((20, 20_000)) < 0.5
    bitmasks = (membership.T @ (1 << np.arange(20))).astype(np.int32)
    expected = []
    for item, bitmask in enumerate(bitmasks):
        pair_counts = np.bitwise_count(bitmasks & bitmask)
        for rank in (1, 2, 3):
            pair_counts[item] = 0
            expected.append(
                (
                    item,
                    other := int(pair_counts.argmax()),
                    int(pair_counts[other]),
                    rank,
                )
            )
            pair_counts[other] = 0
    top_items_df = get_top_cooccurring_items(
        make_df(spark, "basket int, item int", np.argwhere(membership).tolist()), 3
    )
    assert sorted_rows(top_items_df) == sorted(row for row in expected if row[2] > 1)
    assert sum(df.count() for df in materialized) <= 2 * 20_000 + 20


def test_spelling_variants_are_one_edit_away(spark):
    def is_one_edit_away(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = Random(2)
    terms = ["".join(rng.choices("a1:😀", k=rng.randint(1, 5))) for _ in range(400)]
    counts = {term: rng.choice([1, 1, 2, 3, 6, 9]) for term in terms}
    counts |= {"x" * 1500: 1, "x" * 700 + "y" + "x" * 800: 3}
    expected = {}
    for term, n in counts.items():
        candidates = [
            (-m, other)
            for other, m in counts.items()
            if m >= 3 * n and is_one_edit_away(term, other)
        ]
        if candidates:
            expected[term] = min(candidates)[1]
    variants_df = suggest_spelling_corrections(
        make_df(spark, "term string, searches int", list(counts.items())), 3
    )
    assert dict(sorted_rows(variants_df.select("term", "suggestion"))) == expected


def test_spelling_patterns_of_small_materialized_table_are_not_broadcast(spark, capsys):
    long_term = "é" * 300
    counts = [
        ("cipher", 9),
        ("cypher", 2),
        ("ciphers", 4),
        (long_term, 3),
        (long_term + "s", 1),
        (None, 1),
    ]
    variants_df = suggest_spelling_corrections(
        materialize(make_df(spark, "term string, searches int", counts)), 3
    )
    assert sorted_rows(variants_df) == [
        ("cypher", 2, "cipher", 9),
        (long_term + "s", 1, long_term, 3),
    ]
    variants_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_prefix_sums_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).selectExpr("id", "IF(id < 700, NULL, id % 2) AS cell")
    totals_df = with_exclusive_prefix_sum(df, "before", col("id"), ["cell"], ["id"])
    expected = [
        sum(range(n) if n < 700 else range(700 + n % 2, n, 2)) for n in range(900)
    ]
    assert sorted_rows(totals_df.select("id", "before")) == list(enumerate(expected))


def test_prefix_sum_accepts_any_plain_output_column_name(spark):
    for name in ("lead", "cell"):
        totals_df = with_exclusive_prefix_sum(
            spark.range(4), name, col("id"), [], ["id"]
        )
        assert sorted_rows(totals_df.select("id", name)) == [
            (0, 0),
            (1, 0),
            (2, 1),
            (3, 3),
        ]


def test_top_n_rows_breaks_ties_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).selectExpr("id", "IF(id < 50, id + 2, 1) AS tally")
    ranked_df = top_n_rows(df, "tally", "id", 4000).select("rank", "id")
    assert sorted_rows(ranked_df) == list(
        enumerate([*range(49, -1, -1), *range(50, 4000)], 1)
    )
