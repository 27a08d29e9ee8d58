"""Test that tokens round-trip losslessly through training shards."""

import zlib
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfpulse.llm import jobs, training_order
from shelfpulse.llm.records import RankCodec
from shelfpulse.llm.tokenizing import resolve_tokenizer_path
from shelfpulse.llm.training_order import (
    feistel_permute,
    read_sequences,
    write_training_shards,
)
from tests.building import make_df
from tests.llm.samples import make_corpus, edge_case_rows, random_text, read_table_rows

EOS_TOKEN_ID = 49407
SMALL_SHARD_OPTIONS = {"sequence_length": 100, "sequences_per_shard": 300}


def encode_token_stream(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER_FILE))
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [token for encoding in encoded for token in (*encoding.ids, EOS_TOKEN_ID)]


def read_token_stream(index, shard_dir):
    """Validate the index against the shards and return the token stream in its original order."""
    rows = sorted(index.collect())
    sequences = list(read_sequences(shard_dir))
    assert [row.slot for row in rows] == list(range(len(sequences)))
    assert [row.crc32 for row in rows] == [zlib.crc32(ids) for ids in sequences]
    assert all(
        (sequences[row.slot][row.n_tokens :] == EOS_TOKEN_ID).all() for row in rows
    )
    rows.sort(key=lambda row: row.sequence)
    return [
        token for row in rows for token in sequences[row.slot][: row.n_tokens].tolist()
    ]


def write(docs, shard_dir, **options):
    return write_training_shards(
        docs,
        str(shard_dir),
        resolve_tokenizer_path(jobs.TOKENIZER_FILE),
        **SMALL_SHARD_OPTIONS,
        **options,
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_feistel_permute_returns_valid_permutation(size):
    assert sorted(feistel_permute(np.arange(size), size, "key")) == list(range(size))


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(20_000)
    first, second = (feistel_permute(indices, len(indices), key) for key in "ab")
    correlations = np.corrcoef([indices, first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.03
    assert feistel_permute(indices[77:78], len(indices), "a") == first[77]
    assert feistel_permute(indices, 10**15, "a").max() < 10**15


@pytest.mark.parametrize(("dtype", "vocabulary"), [("<u2", 1 << 16), ("<u4", 200_000)])
def test_rank_codec_round_trips_and_compresses_ids(dtype, vocabulary):
    rng = np.random.default_rng(0)
    codec = RankCodec(ids_by_rank := rng.permutation(vocabulary).astype(dtype))
    zipf_ids = ids_by_rank[rng.zipf(1.5, 5000) % vocabulary]
    for ids in (ids_by_rank, ids_by_rank[-1:], ids_by_rank[:0], zipf_ids):
        assert codec.decode(codec.encode(ids)).tobytes() == ids.tobytes()
    assert len(codec.encode(zipf_ids)) < len(zipf_ids)


def test_edge_case_rows_round_trip_and_reads_resume_from_any_slot(spark, tmp_path):
    shard_dir = str(tmp_path / "a folder")
    docs = make_corpus(spark, edge_case_rows()).orderBy("doc_id", "text")
    index = write(docs, shard_dir)
    assert read_token_stream(index, shard_dir) == encode_token_stream(
        row.text for row in docs.collect()
    )
    sequences = np.array(list(read_sequences(shard_dir)))
    for slot in (1, 299, 300, len(sequences) - 1, len(sequences)):
        assert np.array_equal(
            np.reshape(list(read_sequences(shard_dir, slot)), (-1, 100)),
            sequences[slot:],
        )
    row = index.filter("slot = 450").first()
    shard = sorted(Path(shard_dir).glob("*.bin"))[row.shard].read_bytes()
    assert len(shard) == 300 * 200 and shard[row.byte_offset :].startswith(
        sequences[450].tobytes()
    )


def test_shards_are_identical_across_partitioning_and_task_retries(
    spark, tmp_path, monkeypatch
):
    rng = Random(1)
    docs = make_corpus(spark, [(n, random_text(rng, 50)) for n in range(400)])
    write(docs.coalesce(1).sortWithinPartitions("doc_id"), tmp_path / "one")

    def write_twice(*args, original=training_order._write_shards):
        original(*args).collect()
        return original(*args)

    monkeypatch.setattr(training_order, "_write_shards", write_twice)
    write(
        docs.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id"),
        tmp_path / "five",
    )
    expected, actual = (
        {f.name: f.read_bytes() for f in (tmp_path / d).glob("*.bin")}
        for d in ("one", "five")
    )
    assert len(expected) > 1 and expected == actual


def test_preserves_row_order_of_local_dataframe(spark, output_dir):
    rows = [(n, f"row {n}") for n in range(200)]
    index = write(make_df(spark, "doc_id long, text string", rows), output_dir)
    assert read_token_stream(index, output_dir) == encode_token_stream(
        text for _, text in rows
    )


def test_falls_back_to_shuffle_join_above_broadcast_limit(
    spark, output_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(training_order, "_BROADCAST_PARTS", 2)
    docs = spark.range(200, numPartitions=7).selectExpr(
        "id AS doc_id", "'row ' || id AS text"
    )
    expected = encode_token_stream(f"row {n}" for n in range(200))
    assert read_token_stream(write(docs, output_dir), output_dir) == expected


def test_empty_corpus_writes_output_that_cannot_be_overwritten(spark, output_dir):
    assert (
        read_token_stream(write(make_corpus(spark, []), output_dir), output_dir) == []
    )
    with pytest.raises(FileExistsError):
        write(make_corpus(spark, []), output_dir)


def test_training_shards_job_writes_all_documents(spark, sample_dir, output_dir):
    index = jobs.training_shards(spark, sample_dir, output_dir)
    stream = read_token_stream(index, output_dir)
    texts = dict(read_table_rows(sample_dir))
    assert stream == encode_token_stream(texts.values())
    for doc_id, start, n_tokens in read_table_rows(
        output_dir, "documents", "doc_id", "start", "n_tokens"
    ):
        text = texts.pop(doc_id)
        assert doc_id % 200 or stream[start : start + n_tokens] == encode_token_stream(
            [text]
        )
    assert not texts
