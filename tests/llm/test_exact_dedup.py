"""Test exact deduplication against Python and SQL reference implementations."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import create_map, length, lit

from shelfpulse.llm import jobs
from shelfpulse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.comparing import assert_results_equal, sorted_rows
from tests.llm.samples import make_corpus, ascii_lower, edge_case_rows, run_job_sql

ROWS = [
    *edge_case_rows(),
    (1, "ab"),
    (2, "AB"),
    (3, "ba"),
    (4, "ab"),
    (5, "É"),
    (6, "é"),
    (7, None),
]


def colliding(content):
    return (length(content) % 2).cast("string").cast("binary")


@pytest.mark.parametrize("fingerprint", [md5_bytes, colliding])
@pytest.mark.parametrize(
    ("keep", "pick", "fold"), [("smallest", min, False), ("largest", max, True)]
)
def test_groups_are_exact_even_if_hashes_collide(spark, fingerprint, keep, pick, fold):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[ascii_lower(text) if fold else text or ""].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        canonical_id = pick((id_ for id_ in ids if id_ is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        expected.update(
            (id_, canonical_id, len(ids), id_ == canonical_id, digest) for id_ in ids
        )
    result_df = find_exact_duplicates(make_corpus(spark, ROWS), keep, fold, fingerprint)
    assert Counter(sorted_rows(result_df)) == expected


@pytest.mark.parametrize("options", [("smallest", False), ("largest", True)])
def test_dedup_returns_rows_flagged_as_kept(spark, options):
    rows = [(n, text) for n, (_, text) in enumerate(ROWS)]
    report_df = find_exact_duplicates(make_corpus(spark, rows), *options).filter("kept")
    deduped_df = drop_exact_duplicates(make_corpus(spark, rows * 2), *options).select(
        "doc_id", "text"
    )
    assert sorted_rows(deduped_df) == [
        rows[doc_id] for doc_id, *_ in sorted_rows(report_df)
    ]


def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = make_corpus(spark, ROWS).withColumn("notes", create_map(lit(1), lit(2)))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    rows = sorted_rows(deduped_df.select("doc_id", "text"))
    assert sorted(text or "" for _, text in rows) == sorted(
        {text or "" for _, text in ROWS}
    )
    assert {(-5, None), (1, "ab"), (2, "AB")} <= set(rows)


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError, match="newest"):
        find_exact_duplicates(make_corpus(spark, []), "newest")


def test_job_matches_reference_sql(spark, sample_dir):
    assert_results_equal(
        jobs.exact_duplicates(spark, sample_dir),
        run_job_sql("exact_duplicates", sample_dir),
    )
