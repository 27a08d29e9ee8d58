"""Test top-k BM25 search against a brute-force reference implementation."""

import math
import tracemalloc
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfpulse.llm import jobs
from shelfpulse.llm.arrays import lower_words
from shelfpulse.llm.search import build_index, search
from shelfpulse.llm.wand import Bm25, Searcher, build_shard
from tests.building import make_df
from tests.comparing import sorted_rows
from tests.llm.samples import (
    make_corpus,
    edge_case_rows,
    random_text,
    read_table_rows,
    split_words,
)

QUERY_SCHEMA = "query_id long, text string"


def brute_force(rows, queries, k):
    docs = [
        (doc_id, Counter(split_words(text)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    lengths = [counts.total() for _, counts in docs]
    postings = defaultdict(list)
    query_terms = defaultdict(set)
    for doc_index, (_, counts) in enumerate(docs):
        for term, tf in counts.items():
            postings[term].append((doc_index, tf))
    for query_id, text in queries:
        query_terms[query_id].update(split_words(text))
    avg_length, result = sum(lengths) / len(docs), []
    for query_id in sorted(query_terms.keys() - {None}):
        term_scores = defaultdict(list)
        for term in query_terms[query_id]:
            idf = math.log(
                1
                + (len(docs) - len(postings[term]) + 0.5) / (len(postings[term]) + 0.5)
            )
            for n, tf in postings[term]:
                term_scores[n].append(
                    idf
                    * tf
                    * 2.2
                    / (tf + 1.2 * (0.25 + 0.75 * lengths[n] / avg_length))
                )
        top_k = sorted(
            (-math.fsum(scores), docs[n][0]) for n, scores in term_scores.items()
        )[:k]
        result += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return result


def assert_hits(actual, expected):
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_hits_match_brute_force_regardless_of_sharding_and_batching(spark):
    rng = Random(1)
    texts = [random_text(rng, rng.randrange(60)) for _ in range(700)]
    rows = [*enumerate(rng.sample(texts + [texts[0]] * 200, 900)), *edge_case_rows()]
    queries = [
        *rows[:900:30],
        *edge_case_rows(),
        (-1, "KA"),
        (-2, "unheard"),
        (-3, texts[0]),
    ]
    docs = make_corpus(spark, rows)
    queries_df = make_df(spark, QUERY_SCHEMA, queries)
    baseline = sorted_rows(search(build_index(docs.coalesce(1)), queries_df, k=7))
    assert_hits(baseline, brute_force(rows, queries, 7))
    sharded_df = search(
        build_index(docs.repartition(11)), queries_df, k=7, query_block_bytes=30_000
    )
    assert sorted_rows(sharded_df) == baseline


def test_null_and_blank_documents_produce_no_hits(spark):
    index = build_index(make_corpus(spark, [(1, None), (2, " ")]))
    assert search(index, make_df(spark, QUERY_SCHEMA, [(1, "a"), (2, "")])).isEmpty()


def test_prunes_documents_that_cannot_reach_score_threshold():
    texts = ["usual " + "wanted " * (n < 3) + "filler " * (n % 50) for n in range(3000)]
    shard = pa.record_batch(build_shard(pa.array(range(3000)), pa.array(texts)))
    query = lower_words(pa.array(["usual wanted"]))
    searcher = Searcher(
        shard, query.vocabulary, np.array([3000, 3]), Bm25(1.2, 0.75, 3000, 25.0)
    )
    ((_, doc_ids, _),) = searcher.search(query, np.array([1.0]), 3)
    assert doc_ids.tolist() == [0, 1, 2] and searcher.scored == 3


def test_each_shard_is_written_to_its_own_row_group(spark):
    docs = spark.range(20_000, numPartitions=1).selectExpr(
        "id AS doc_id", "'word ' || id AS text"
    )
    index = build_index(docs)
    (metadata,) = map(pq.read_metadata, index.shards.inputFiles())
    assert metadata.num_row_groups == metadata.num_rows > 4
    assert (index.documents, index.words, index.terms.count()) == (
        20_000,
        40_000,
        20_001,
    )


def test_peak_memory_is_bounded_for_query_batches():
    texts = pa.array([" ".join(map(str, range(3000)))] * 64)
    shard = pa.record_batch(build_shard(pa.array(range(64)), texts))
    queries = lower_words(texts[:16])
    searcher = Searcher(
        shard, queries.vocabulary, np.full(3000, 64), Bm25(1.2, 0.75, 64, 3000.0)
    )
    tracemalloc.start()
    hits = list(searcher.search(queries, np.zeros(16), 2))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.concatenate([doc_ids for _, doc_ids, _ in hits]).tolist() == [0, 1] * 16
    assert peak < 16 << 20


def test_similar_documents_job_uses_every_fiftieth_document_as_query(spark, sample_dir):
    rows = read_table_rows(sample_dir)
    expected = brute_force(rows, [row for row in rows if row[0] % 50 == 0], 10)
    assert_hits(sorted_rows(jobs.similar_documents(spark, sample_dir)), expected)
