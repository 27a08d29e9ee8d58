"""Test suffix arrays and substring deduplication against brute-force implementations."""

import os
import re
from collections import Counter
from hashlib import sha256
from itertools import compress
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm import jobs, substring_dedup
from shelfpulse.llm.substring_dedup import SHARD_BYTES, remove_repeated_passages
from shelfpulse.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.comparing import sorted_rows
from tests.llm.samples import make_corpus, edge_case_rows, random_text, read_table_rows

REPETITIVE = st.lists(
    st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abaab" * 4]), max_size=60
)


def brute_force(rows, length):
    encoded = [(n, (text or "").encode()) for n, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            min_id_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded:
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - length + 1) if doc_id is not None else ():
            if min_id_by_window[data[start : start + length]] < doc_id:
                keep_mask[start : start + length] = bytes(length)
        removed_spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        yield doc_id, len(data), removed_spans, bytes(compress(data, keep_mask))


def collect_results(df):
    return Counter(
        (*row[:2], tuple(map(tuple, row.removed)), row.kept) for row in df.collect()
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.one_of(st.binary(max_size=200), REPETITIVE.map(b"".join)))
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, SHARD_BYTES), (50, 9000), (7, 20_000), (2, 50_000)]
)
def test_dedup_matches_brute_force_regardless_of_sharding(spark, length, shard_bytes):
    rng = Random(length)
    passages = [random_text(rng, 30) for _ in range(12)]

    def sample_excerpt():
        start = rng.randrange(100)
        return rng.choice(passages)[start : start + rng.randrange(30, 110)]

    texts = [
        "".join(sample_excerpt() + random_text(rng, n % 4) for _ in range(n % 5))
        for n in range(400)
    ]
    rows = [*zip(rng.sample(range(-400, 400), 400), texts), *edge_case_rows()]
    deduped_df = remove_repeated_passages(make_corpus(spark, rows), length, shard_bytes)
    assert collect_results(deduped_df) == Counter(brute_force(rows, length))


def test_removal_requires_full_length_match_in_single_earlier_document(spark):
    rows = [
        (1, "abcde"),
        (2, "fghij"),
        (3, "cdefgh"),
        (4, "xabcx"),
        (5, "ababababab"),
        (6, "defg-bcde"),
    ]
    deduped_df = remove_repeated_passages(
        make_corpus(spark, rows).coalesce(1).sort("doc_id"), 4
    )
    assert sorted_rows(
        deduped_df.filter("size(removed) > 0").select("doc_id", "kept")
    ) == [(6, b"-")]


def test_common_phrase_does_not_cause_shard_skew(spark, monkeypatch):
    def enforce_size_limit(data, *args, original=substring_dedup._earliest_holders):
        if len(data) > 100_000:
            raise MemoryError(len(data))
        return original(data, *args)

    monkeypatch.setattr(substring_dedup, "_earliest_holders", enforce_size_limit)
    rng = Random(1)
    rows = [
        (
            n,
            f"{random_text(rng, 4)} all rights reserved by the owner {random_text(rng, 4)}",
        )
        for n in range(4000)
    ]
    deduped_df = remove_repeated_passages(
        make_corpus(spark, rows), 50, shard_bytes=50_000
    )
    assert collect_results(deduped_df) == Counter(brute_force(rows, 50))


def test_repeated_passages_job_hashes_retained_bytes(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(removed_spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, size, removed_spans, retained in brute_force(
            read_table_rows(sample_dir), 50
        )
    ]
    assert sorted_rows(jobs.repeated_passages(spark, sample_dir)) == sorted(expected)
