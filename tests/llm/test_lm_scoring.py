"""Test language model scores against a recursive context-tree weighting reference."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfpulse.llm import context_tree, jobs
from shelfpulse.llm.frequencies import MAX_FREQUENT_ITEMS
from shelfpulse.llm.lm_scoring import score_texts
from tests.comparing import sorted_rows
from tests.llm.samples import (
    make_corpus,
    ascii_lower,
    edge_case_rows,
    random_text,
    read_table_rows,
    split_words,
)


def count_context_bits(text, depth):
    """Yield ``(prefix, context, bit, count)`` for each bit in the last byte of each n-gram.

    ``prefix`` is the earlier bits of that byte; ``context`` is the preceding bytes, newest first.
    """
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    ngrams = Counter(
        data[start : start + depth + 1] for start in range(len(data) - depth)
    )
    for ngram, count in ngrams.items():
        bits = f"{ngram[-1]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], ngram[-2::-1], int(bits[bit_index]), count


def context_tree_scorer(texts, depth):
    """Train a reference context tree and return a function giving a text's log10 probability.

    A bit's probability is the factor by which it would change the root's weighted probability.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for prefix, context, bit, count in (
        entry for text in texts for entry in count_context_bits(text, depth)
    ):
        for length in range(depth + 1):
            counts[prefix, context[:length]][bit] += count
            children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def sum_child_log_probs(prefix, node):
        return sum(weighted_log_prob(prefix, child) for child in children[prefix, node])

    @cache
    def weighted_log_prob(prefix, node, context=None, bit=None):
        zeros, ones = (
            n + (bit == value) for value, n in enumerate(counts[prefix, node])
        )
        kt_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        kt_log_prob -= math.log(math.pi)
        if len(node) == depth:
            return kt_log_prob
        split_log_prob = sum_child_log_probs(prefix, node)
        if context:
            child = context[: len(node) + 1]
            split_log_prob += weighted_log_prob(
                prefix, child, context, bit
            ) - weighted_log_prob(prefix, child)
        return np.logaddexp(kt_log_prob, split_log_prob) - math.log(2)

    return lambda text: sum(
        count
        * (
            weighted_log_prob(prefix, b"", context, bit)
            - weighted_log_prob(prefix, b"")
        )
        / math.log(10)
        for prefix, context, bit, count in count_context_bits(text, depth)
    )


def unigram_scorer(texts):
    counts = Counter(token for text in texts for token in (*split_words(text), None))
    total = counts.total()

    def score(text):
        token_counts = [counts[token] for token in (*split_words(text), None)]
        log_prob = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), total, log_prob

    return score


@pytest.mark.parametrize(
    ("depth", "head_items"), [(4, MAX_FREQUENT_ITEMS), (2, 50), (3, 0)]
)
def test_scores_match_reference_for_any_broadcast_size(
    spark, monkeypatch, depth, head_items
):
    monkeypatch.setattr(context_tree, "_GRAMS_AT_ONCE", 20)
    rng = Random(1)
    rows = [*edge_case_rows(), *((n, random_text(rng, n)) for n in range(40))]
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    score_ctw = context_tree_scorer(train_texts, depth)
    score_unigram = unigram_scorer(train_texts)
    expected = [
        (n, n is not None and n % 3 == 0, *score_unigram(text), score_ctw(text))
        for n, text in rows
    ]
    scored_df = score_texts(
        make_corpus(spark, rows), col("doc_id") % 3 == 0, depth, head_items
    )
    actual = sorted_rows(scored_df.drop("bits_per_byte"))
    sorted_results = (
        sorted(result, key=lambda row: (str(row[0]), row[-1]))
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-6
        )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scored_df = score_texts(
        make_corpus(spark, [(1, "é b"), (2, None)]), lit(True)
    ).drop("score")
    assert sorted_rows(scored_df) == [
        pytest.approx((doc_id, True, num_tokens, 0, 0, 0, 8))
        for doc_id, num_tokens in ((1, 3), (2, 1))
    ]


def test_held_out_text_has_far_fewer_bits_per_byte_than_shuffled_text(spark):
    rng = Random(2)
    texts = [random_text(rng, 100) for _ in range(100)]
    rows = [(-1, "".join(rng.sample(texts[0], len(texts[0])))), *enumerate(texts)]
    scored_df = score_texts(make_corpus(spark, rows), col("doc_id") <= 0)
    (_, shuffled_bpb), (_, original_bpb) = sorted_rows(
        scored_df.filter("held_out").select("doc_id", "bits_per_byte")
    )
    assert original_bpb < 2 and shuffled_bpb > 6


def test_job_holds_out_one_seventh_of_documents(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir))
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    score_unigram = unigram_scorer(
        texts[doc_id] for doc_id in texts.keys() - held_out_ids
    )
    for doc_id, *baseline, score, bits_per_byte in sorted_rows(
        jobs.language_model_scores(spark, sample_dir)
    ):
        text = texts.pop(doc_id)
        assert baseline == pytest.approx(
            [doc_id in held_out_ids, *score_unigram(text)], rel=1e-9
        )
        assert score == pytest.approx(
            -bits_per_byte * (len(text.encode()) + 1) * math.log10(2)
        )
    assert not texts
