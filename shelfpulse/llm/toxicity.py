"""Toxicity scoring with averaged subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented as a bag of its words' character n-grams. Their embeddings are averaged
and fed to a linear softmax classifier, which is trained jointly with them. An unseen misspelling
still shares most of its n-grams, and therefore its embeddings, with the intended word.

Feature extraction runs on the executors. Only the features of a bounded sample are collected for
training in NumPy, and scoring is a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    log,
    when,
    xxhash64,
)

from shelfpulse.llm.arrays import (
    sizes_to_offsets,
    flatten_to_numpy,
    to_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64,
    split_words,
    sum_segments,
    slice_text_batches,
)
from shelfpulse.llm.corpus import select_texts
from shelfpulse.sources.workspace import materialize

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
BUCKET_BITS = 22

# Pad every bag with this many neutral subwords so a single word cannot dominate a very short text.
PADDING = 200

# Scale averages to this many subwords (about one document) to keep gradients near 1.
_SCALE = 1000
# A subword gets an embedding if its G statistic against the label exceeds this (p = 0.001).
_MIN_G_STATISTIC = 10.83
_TERM_FREQUENCY_CAP = 2.5
_STEPS = 600
_BATCH = 128
_RATE = 0.02
_DECAY = 1e-3
_BAG_BYTES = 1 << 19


@dataclass(frozen=True)
class ToxicityModel:
    """The ``embeddings`` of the hashed ``subwords`` and a softmax classifier over their average.

    If there are more subwords than embeddings, the embeddings are shared round-robin. Any other
    subword maps to the zero vector.
    """

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 5_000,
    vectors: int = 4_096,
    dimensions: int = 16,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label in ``labels``.

    Samples up to ``examples_per_class`` full texts per class by a hash of the id, and weights both
    classes equally. Each subword significantly associated with toxic texts is assigned one of
    ``vectors`` embeddings, shared if necessary. These two parameters bound training memory.

    Null ids and labels are ignored. An id or text with conflicting labels is treated as toxic, and
    identical texts are deduplicated. If either class has no examples, every text scores 0.5.
    """
    if min(examples_per_class, vectors, dimensions) < 1:
        raise ValueError("a model needs examples, vectors and dimensions")
    examples_df = materialize(_sample_examples(docs, labels, examples_per_class, seed))
    clean_count, toxic_count = examples_df.agg(
        count_if(~col("toxic")), count_if("toxic")
    ).first()
    if not clean_count or not toxic_count:
        empty_embeddings = np.zeros((0, dimensions))
        return ToxicityModel(
            np.zeros(0, np.int64),
            empty_embeddings,
            np.zeros((dimensions, 2)),
            np.zeros(2),
        )
    subwords = _select_toxic_subwords(examples_df)
    bags = (
        _build_embedding_bags(examples_df, subwords, vectors)
        .toArrow()
        .sort_by("doc_id")
    )
    return ToxicityModel(
        subwords, *_fit(bags, min(len(subwords), vectors), dimensions, seed)
    )


def toxicity_score(model: ToxicityModel) -> Column:
    """Return a column with the predicted probability (0 to 1) that the row's ``text`` is toxic.

    The score depends only on the text. Null or empty text gets the same score as neutral text.
    """
    # Logits are linear in the average, so each embedding reduces to a scalar log-odds contribution.
    contributions = model.embeddings @ (model.weights[:, 1] - model.weights[:, 0])
    subwords = model.subwords
    bias = model.bias[1] - model.bias[0]

    @arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup_table = np.zeros(1 << BUCKET_BITS, np.float32)
        lookup_table[subwords] = np.resize(contributions, len(subwords))
        for texts in text_batches:
            batch = pa.record_batch({"text": texts.fill_null("")})
            margins = [
                _mean_contribution(chunk["text"], lookup_table)
                for chunk in slice_text_batches([batch], 2 << 20)
            ]
            yield pa.array(
                np.exp(-np.logaddexp(0, -np.concatenate([[], *margins]) - bias))
            )

    return score(col("text").cast("string"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep rows that score below ``threshold``. Duplicates and null ids get no special handling."""
    return docs.filter(toxicity_score(model) < threshold)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each ``<word>`` and return the buckets and per-word offsets."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.cast(pa.string())), punctuation)
    delimited = pc.binary_join_element_wise("<", normalized, ">", "")
    offsets = sizes_to_offsets(pc.utf8_length(delimited).to_numpy())
    joined = "".join(delimited.to_pylist()) + " " * LONGEST_GRAM
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
    lengths = np.arange(SHORTEST_GRAM, LONGEST_GRAM + 1)
    hashes = np.zeros(len(remaining_chars), np.uint64)
    buckets = np.empty((len(remaining_chars), len(lengths)), np.int32)
    for length in range(1, LONGEST_GRAM + 1):
        hashes = splitmix64(hashes + code_points[length - 1 :][: len(remaining_chars)])
        if length >= SHORTEST_GRAM:
            buckets[:, length - SHORTEST_GRAM] = hashes >> (64 - BUCKET_BITS)
    ngram_counts = np.clip(remaining_chars - SHORTEST_GRAM + 1, 0, len(lengths))
    return (
        buckets[remaining_chars[:, None] >= lengths],
        sizes_to_offsets(ngram_counts)[offsets],
    )


def _mean_contribution(texts: pa.Array, lookup_table: np.ndarray) -> np.ndarray:
    words = split_words(texts)
    buckets, offsets = _hash_subwords(words.vocabulary)
    contributions = sum_segments(lookup_table[buckets].astype(np.float64), offsets)
    subword_counts = sum_segments(np.diff(offsets)[words.codes], words.bounds)
    return (
        sum_segments(contributions[words.codes], words.bounds)
        * _SCALE
        / (subword_counts + PADDING)
    )


def _count_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed subwords per text, as parallel arrays of text index, bucket and count."""
    words = split_words(texts)
    buckets, offsets = _hash_subwords(words.vocabulary)
    sizes = np.diff(offsets)[words.codes]
    keys = np.repeat(offsets_to_segment_ids(words.bounds) << BUCKET_BITS, sizes)
    keys |= buckets[concat_ranges(offsets[words.codes], sizes)]
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1), counts


def _sample_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int, seed: int
) -> DataFrame:
    texts_df = select_texts(docs)
    labeled_df = (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(texts_df, "doc_id", "left_semi")
    )
    sort_keys = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    clean_df, toxic_df = (
        labeled_df.filter(col("toxic") == label)
        .orderBy(*sort_keys)
        .limit(examples_per_class)
        for label in (False, True)
    )
    return (
        texts_df.join(broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )


def _select_toxic_subwords(examples_df: DataFrame) -> np.ndarray:
    """Use a G-test to select the buckets (of ``2 ** BUCKET_BITS``) overrepresented in toxic texts.

    Term frequency saturates within each text, so a single text cannot make a subword significant.
    """

    def compute_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _BAG_BYTES):
            text_indices, buckets, counts = _count_subwords(batch["text"])
            # Round to multiples of 1/64 so floating-point sums do not depend on aggregation order.
            saturated_tf = (
                np.round(
                    64
                    * _TERM_FREQUENCY_CAP
                    * counts
                    / (counts + _TERM_FREQUENCY_CAP - 1)
                )
                / 64
            )
            buckets, inverse = np.unique(buckets, return_inverse=True)
            toxic_freq = np.bincount(
                inverse, saturated_tf * np.asarray(batch["toxic"])[text_indices]
            ).astype(float)
            freq = np.bincount(inverse, saturated_tf).astype(float)
            yield pa.record_batch({"bucket": buckets, "uses": freq, "hits": toxic_freq})

    def log_likelihood(toxic_freq: Column, freq: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / freq)).otherwise(0.0)
            for n in (toxic_freq, freq - toxic_freq)
        )

    frequencies_df = examples_df.mapInArrow(
        compute_frequencies, "bucket long, uses double, hits double"
    )
    agg_exprs = F.sum("hits").alias("hits"), F.sum("uses").alias("uses")
    buckets_df = materialize(frequencies_df.groupBy("bucket").agg(*agg_exprs))
    toxic_freq, freq = col("hits"), col("uses")
    total_toxic_freq, total_freq = (
        lit(total or 0.0) for total in buckets_df.agg(*agg_exprs).first()
    )
    alt_log_likelihood = log_likelihood(toxic_freq, freq) + log_likelihood(
        total_toxic_freq - toxic_freq, total_freq - freq
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(total_toxic_freq, total_freq)
    )
    significant_df = buckets_df.filter(
        (g_statistic > _MIN_G_STATISTIC)
        & (toxic_freq * total_freq > total_toxic_freq * freq)
    )
    return np.sort(significant_df.select("bucket").toArrow()["bucket"])


def _build_embedding_bags(
    examples_df: DataFrame, subwords: np.ndarray, vectors: int
) -> DataFrame:
    """Convert each example to embedding indices (``rows``) and their weights (``shares``)."""

    def build_bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_to_row = np.full(1 << BUCKET_BITS, -1, np.int32)
        bucket_to_row[subwords] = np.arange(len(subwords)) % vectors
        for batch in slice_text_batches(batches, _BAG_BYTES):
            text_indices, buckets, counts = _count_subwords(batch["text"])
            bag_weights = (
                counts
                * _SCALE
                / (np.bincount(text_indices, counts)[text_indices] + PADDING)
            )
            has_embedding = bucket_to_row[buckets] >= 0
            keys = (
                text_indices[has_embedding] * vectors
                + bucket_to_row[buckets[has_embedding]]
            )
            keys, inverse = np.unique(keys, return_inverse=True)
            offsets = np.searchsorted(keys // vectors, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "toxic": batch["toxic"],
                    "rows": to_list_array((keys % vectors).astype(np.int32), offsets),
                    "shares": to_list_array(
                        np.bincount(inverse, bag_weights[has_embedding]).astype(
                            np.float32
                        ),
                        offsets,
                    ),
                }
            )

    schema = "doc_id long, toxic boolean, rows array<int>, shares array<float>"
    return examples_df.mapInArrow(build_bags, schema)


def _fit(
    bags: pa.Table, num_embeddings: int, dimensions: int, seed: int
) -> list[np.ndarray]:
    """Jointly train the embeddings, softmax weights and bias with Adam on class-balanced batches."""
    rng = np.random.default_rng(seed)
    embedding_indices = flatten_to_numpy(bags["rows"])
    bag_weights = flatten_to_numpy(bags["shares"])
    lengths = np.asarray(pc.list_value_length(bags["rows"]))
    starts = sizes_to_offsets(lengths)
    class_indices = [
        np.flatnonzero(np.asarray(bags["toxic"]) == label) for label in (False, True)
    ]
    targets = np.repeat(np.eye(2), _BATCH // 2, axis=0)

    embeddings = np.zeros((num_embeddings, dimensions))
    bias = np.zeros(2)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, 2))
    parameters = [embeddings, weights, bias]
    first_moments = [np.zeros_like(p) for p in parameters]
    second_moments = np.zeros(len(parameters))
    for step in range(1, _STEPS + 1):
        sampled = np.concatenate(
            [rng.choice(indices, _BATCH // 2) for indices in class_indices]
        )
        entries = concat_ranges(starts[sampled], lengths[sampled])
        batch = np.zeros((_BATCH, num_embeddings))
        batch[
            np.repeat(np.arange(_BATCH), lengths[sampled]), embedding_indices[entries]
        ] = bag_weights[entries]

        hidden = batch @ embeddings
        logits = hidden @ weights + bias
        grad_logits = (
            np.exp(logits - np.logaddexp(*logits.T)[:, None]) - targets
        ) / _BATCH
        gradients = [
            batch.T @ grad_logits @ weights.T + _DECAY * embeddings,
            hidden.T @ grad_logits + _DECAY * weights,
            grad_logits.sum(axis=0),
        ]
        # Use one step size per array; per-element steps would update rare subwords as fast as
        # common ones.
        for i, gradient in enumerate(gradients):
            first_moments[i] += 0.1 * (gradient - first_moments[i])
            second_moments[i] += 0.01 * (
                np.square(gradient).max(initial=0) - second_moments[i]
            )
            denominator = np.sqrt(second_moments[i] / (1 - 0.99**step)) + 1e-12
            parameters[i] -= (
                _RATE
                * (1 - step / _STEPS)
                * first_moments[i]
                / (1 - 0.9**step)
                / denominator
            )
    return parameters
