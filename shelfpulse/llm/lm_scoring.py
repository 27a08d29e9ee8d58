"""Likelihood scoring of texts with language models trained on the corpus itself.

Junk, tables and out-of-domain text have high bits per byte, while boilerplate has very low values.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from shelfpulse.llm.arrays import lower_words
from shelfpulse.llm.context_tree import byte_grams, compute_code_lengths
from shelfpulse.llm.corpus import select_texts
from shelfpulse.llm.frequencies import (
    MAX_FREQUENT_ITEMS,
    Lookup,
    count_items,
    sum_lookups,
)
from shelfpulse.sources.workspace import materialize


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    max_frequent_items: int = MAX_FREQUENT_ITEMS,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score every row. Texts are ASCII-lowercased.

    ``score`` is the log10 probability of the text's bytes and end symbol under context-tree
    weighting with ``depth`` bytes of context. ``bits_per_byte`` is the corresponding code length,
    counting the end symbol as a byte. ``base_score`` is a baseline: the log10 probability of the
    ``n_tokens`` tokens (the words plus the end symbol) under a unigram model with add-one
    smoothing. ``n_known`` counts how many of them occur among the ``train_tokens``.

    A null or empty text consists of just the end symbol. Rows with a null ``held_out`` are used
    for training. Duplicate rows are each counted and scored, as are rows with null ids. With no
    training data, every byte costs 8 bits. ``max_frequent_items`` limits the broadcast size and
    does not affect the result.
    """
    texts_df = select_texts(docs, (~held_out.eqNullSafe(True)).alias("train"))
    split_ngrams = partial(byte_grams, depth=depth)
    ngrams_df = materialize(
        compute_code_lengths(
            materialize(count_items(texts_df, split_ngrams, "long")), depth
        )
    )

    words_df = materialize(count_items(texts_df, lower_words, "string"))
    count = col("count")
    num_end_tokens = texts_df.filter("train").count()
    total_words, distinct_words = words_df.agg(
        coalesce(F.sum(count), lit(0)), count_if(count > 0)
    ).first()
    train_tokens = total_words + num_end_tokens
    vocab_size = distinct_words + bool(num_end_tokens)
    words_df = words_df.withColumns(
        {"n_known": (count > 0).cast("byte"), "log_counts": log10(count + 1)}
    )

    lookups = [
        Lookup(split_ngrams, ngrams_df, "n_bytes", ["bits"]),
        Lookup(lower_words, words_df, "n_words", ["n_known", "log_counts"]),
    ]
    n_tokens = col("n_words") + 1
    log_counts = col("log_counts") + math.log10(num_end_tokens + 1)
    return sum_lookups(texts_df, lookups, max_frequent_items).select(
        "doc_id",
        (~col("train")).alias("held_out"),
        n_tokens.alias("n_tokens"),
        (col("n_known").cast("long") + int(num_end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        (-col("bits") * math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )
