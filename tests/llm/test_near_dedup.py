"""Test near-duplicate detection against brute-force pairwise comparison of shingle sets."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from shelfpulse.llm import jobs, near_dedup
from shelfpulse.llm.minhash import (
    UNIVERSE_SIZE,
    CirculantMinHash,
    Likeness,
    cluster_by_jaccard,
)
from shelfpulse.llm.near_dedup import (
    TILE_SHINGLES,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparing import assert_results_equal, sorted_rows
from tests.llm.samples import (
    make_corpus,
    edge_case_rows,
    random_text,
    run_job_sql,
    split_words,
)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Build documents whose similarities fall on both sides of the threshold.

    Includes variants of one page, a chain of successive edits, and pages sharing only boilerplate.
    """
    rng = Random(4)
    page = random_text(rng, 100)
    boilerplate = random_text(rng, 60)
    chain = [random_text(rng, 80)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], rng.choice([1, 1, 1, 2, 3])))
    variants = [apply_random_edits(rng, page, rng.randrange(5)) for _ in range(70)]
    boilerplate_texts = [
        f"{boilerplate} {random_text(rng, rng.randrange(30))}" for _ in range(50)
    ]
    texts = [
        *chain,
        *variants,
        *boilerplate_texts,
        "a b",
        "A  b",
        "b a",
        "a b c",
        "x " * 9,
        "x " * 7,
    ]
    return [*zip(rng.sample(range(900), len(texts)), texts), *edge_case_rows()]


def cluster_by_similarity(sets, threshold_pct):
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def brute_force(rows, shingle_size, threshold_pct):
    shingle_sets = []
    for words in (split_words(text) for _, text in rows):
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = cluster_by_similarity(shingle_sets, threshold_pct)
    result = []
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            id_
            for (id_, _), other in zip(rows, labels)
            if other == label and id_ is not None
        ]
        result.append(
            (
                doc_id,
                len(shingles),
                min(ids, default=None),
                doc_id == min(ids, default=None),
            )
        )
    return result


@pytest.mark.parametrize(
    ("width", "percent", "tile"), [(3, 85, TILE_SHINGLES), (3, 85, 900), (5, 80, 150)]
)
def test_components_match_brute_force_for_any_tile_size(spark, width, percent, tile):
    rows = make_near_duplicate_rows()
    result_df = find_near_duplicates(
        make_corpus(spark, rows), Likeness(width, percent), tile
    )
    assert Counter(sorted_rows(result_df)) == Counter(brute_force(rows, width, percent))


def test_dedup_keeps_one_document_per_component(spark):
    rows = make_near_duplicate_rows()
    expected = {
        row
        for row, (*_, is_canonical) in zip(rows, brute_force(rows, 5, 80))
        if is_canonical
    }
    docs = make_corpus(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(sorted_rows(deduped_df.select("doc_id", "text"))) == Counter(
        expected
    )


@pytest.mark.parametrize(
    ("starts", "most"), [((), 3000), ((0, 30, 60), 3000 + 3 * 1500)]
)
def test_large_duplicate_and_boilerplate_groups_scale_linearly(
    spark, monkeypatch, starts, most
):
    rng = Random(2)
    page = random_text(rng, 200)
    boilerplate = random_text(rng, 100)
    variants = [f"{page} {n}" for n in range(1500)]
    boilerplate_texts = [
        f"{boilerplate} {n} {random_text(rng, 30)}" for n in range(1500)
    ]
    # Excerpts become the leaders of some of the page's LSH buckets without being near duplicates.
    excerpts = [" ".join(page.split()[start : start + 140]) for start in starts]
    rows = list(enumerate(variants + boilerplate_texts + excerpts))
    row_counts = []
    original_links = near_dedup._links
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda df, config: row_counts.append(df.count()) or original_links(df, config),
    )
    result_df = find_near_duplicates(make_corpus(spark, rows), tile_shingles=5000)
    assert sorted_rows(result_df.filter("kept").select("doc_id")) == [
        (n,) for n in (0, *range(1500, len(rows)))
    ]
    assert row_counts[0] < most


def test_similarity_threshold_is_inclusive():
    sets = [np.arange(17), np.arange(20), np.arange(100, 116), np.arange(100, 119)]
    assert cluster_by_jaccard(sets, 85).tolist() == [0, 0, 2, 3]


def test_random_set_clusters_match_brute_force():
    rng = Random(3)
    for num_sets in [1, 2, 3, 5, 20, 60] * 10:
        sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(num_sets)]
        labels = cluster_by_jaccard(
            [np.array(sorted(shingles)) for shingles in sets], 70
        )
        assert labels.tolist() == cluster_by_similarity(sets, 70)


def test_signature_uses_circular_shifts_of_one_permutation_and_estimates_jaccard():
    hasher = CirculantMinHash(Likeness())
    shingles = np.random.default_rng(1).integers(0, 2**63, 1800).astype(np.uint64)
    permuted_indices = hasher.first[shingles % UNIVERSE_SIZE]
    expected = [
        np.roll(hasher.second, -k)[permuted_indices].min() for k in range(hasher.size)
    ]
    assert hasher.signature(shingles).tolist() == expected
    matches = hasher.signature(shingles[:1350]) == hasher.signature(shingles[450:])
    assert abs(matches.mean() - 0.5) < 0.1


def test_job_matches_reference_sql(spark, sample_dir):
    assert_results_equal(
        jobs.near_duplicates(spark, sample_dir),
        run_job_sql("near_duplicates", sample_dir),
    )
