"""Test tokenization against the reference tokenizer and packing against the optimal count."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfpulse.llm import jobs, tokenizing
from shelfpulse.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from shelfpulse.llm.patterns import (
    pack_best_fit_decreasing,
    fit_patterns,
    plan_sequences,
)
from shelfpulse.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.building import make_df
from tests.llm.samples import make_corpus, edge_case_rows, random_text, read_table_rows


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER_FILE))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, ids[start : start + capacity].tobytes()


def count_sequences(rows, capacity):
    """Assert that sequences are contiguous and within capacity, then return their count."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_cached_encoding_matches_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 300)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    rng = Random(1)
    fragments = [*" \n\t\x0b\x1c\x85 　́‍'stΣİ1.😀", "'re", "<|endoftext|>", "ab", " "]
    assert encoder.by_word == by_word
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(100)
        ]
        ids, offsets = encoder.encode(pa.array(texts), 7)
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            [*tokenizer.encode(t, add_special_tokens=False).ids, 7] for t in texts
        ]


@pytest.mark.parametrize("capacity", [1, 2, 7, 64, 300])
def test_plan_assigns_each_chunk_exactly_once(capacity):
    rng = np.random.default_rng(capacity)
    for max_count in (0, 1, 3, 1000, 10**10):
        histogram = rng.integers(0, max_count + 1, capacity + 1) * (
            rng.random(capacity + 1) < 0.6
        )
        histogram[0], assigned = 0, np.zeros_like(histogram)
        for layout, repeats in plan_sequences(histogram):
            assert (
                repeats > 0
                and 0 < sum(length * count for length, count in layout) <= capacity
            )
            for length, count in layout:
                assigned[length] += count * repeats
        assert assigned.tolist() == histogram.tolist()


def test_duplicate_chunks_are_packed_into_different_sequences(spark):
    chunks = [(n, 0, 25) for n in range(40)] * 3
    rows = pack_chunks(
        make_df(spark, "doc_id long, piece int, length long", chunks), 100
    ).collect()
    assert count_sequences(rows, 100) == 30
    assert len({(row.doc_id, row.sequence_id) for row in rows}) == len(chunks)


def test_fitted_patterns_use_fewer_sequences_than_best_fit_decreasing():
    histogram = (
        np.bincount([50, 30, 20, 45, 35, 20, 40, 33, 27, 100], minlength=101) * 600
    )
    patterns, repeats = fit_patterns(histogram)
    assert (patterns.sum(axis=1) == 100).all() and (repeats > 0).all()
    assert (
        sum(n for _, n in plan_sequences(histogram))
        == 2400
        < sum(n for _, n in pack_best_fit_decreasing(histogram))
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    rng = Random(2)
    rows = [*edge_case_rows(), *((n, random_text(rng, n % 40)) for n in range(300))]
    chunks_df = tokenize_and_chunk(
        make_corpus(spark, rows),
        resolve_tokenizer_path(jobs.TOKENIZER_FILE),
        capacity=100,
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "1 AS rank", "2 AS slot", "3 AS cell"), 100
    )
    actual = packed_df.collect()
    expected = list(expected_pieces(rows, 100))
    assert Counter((r.doc_id, r.piece, r.start, r.ids) for r in actual) == Counter(
        expected
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(actual, 100)
    assert all(
        sequences[r.sequence_id][4 * r.offset :].startswith(r.ids) for r in actual
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_chunks(
            make_df(spark, "doc_id long, piece int, length int", [(1, 0, length)]), 10
        )


def test_packed_sequences_job_is_near_optimal(spark, sample_dir):
    actual = jobs.packed_sequences(spark, sample_dir).collect()
    chunks = expected_pieces(read_table_rows(sample_dir), 2048)
    expected = [
        (*chunk_key, len(ids) // 4, zlib.crc32(ids)) for *chunk_key, ids in chunks
    ]
    assert sorted(
        (r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in actual
    ) == sorted(expected)
    assert count_sequences(actual, 2048) <= sum(row.length for row in actual) / 2048 + 2
