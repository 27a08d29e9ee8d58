"""Source mixing to target weights by weighted sampling (Efraimidis and Spirakis, 2006).

A source whose target is 2.4 times its size contributes every document twice. The remaining 0.4 is
sampled without replacement: each document gets an exponential key divided by its quality, and
documents are selected in key order until their sizes fill the budget. This reduces to one cutoff
key per source, so texts are never sorted. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    nanvl,
    posexplode,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from shelfpulse.functions.columns import get_temp_column_name
from shelfpulse.llm.corpus import WORD_PATTERN, row_key, text_or_empty
from shelfpulse.operators.prefix_sums import with_exclusive_prefix_sum
from shelfpulse.sources.workspace import materialize, collect_scalar

MIN_QUALITY = 1e-6


@dataclass(frozen=True)
class Recipe:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a
    sequence cycled over the sources in code point order, with the null source last. The mix has
    ``volume`` times as many words as the corpus, but no source is repeated more than ``max_epochs``
    times. A capped source's shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a volume of 0 or more, and an epoch"
            )


def prose_ratio() -> Column:
    """Return the fraction of characters that are letters or whitespace, a simple quality score."""
    text = text_or_empty()
    return 1 - try_divide(length(regexp_replace(text, r"[\p{L}\s]+", "")), length(text))


def plan_mix(
    docs: DataFrame, config: Recipe, quality: Column | None = None
) -> DataFrame:
    """Compute how many times each row appears in the mix, given its ``source`` and ``quality``.

    The columns are ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the
    words ``taken``, ``copies`` and ``source``. A source misses its target by at most half the size
    of the document at the cutoff. The result depends on the seed, not on row order or partitioning.

    Null is treated as a regular source. A source with no words contributes nothing. If ``quality``
    is omitted, all documents are weighted equally; null, NaN and non-positive values count as
    ``MIN_QUALITY``. Rows with the same source, id and text, including null ids, are sampled
    together as one document.
    """
    sizes_df = _compute_doc_sizes(docs, config, quality)
    copies = _num_copies(col("quota"), col("key"))
    return sizes_df.join(_compute_quotas(sizes_df, config), "origin").select(
        "doc_id",
        "size",
        "quota.source_size",
        "quota.target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "origin.source",
    )


def mix_sources(
    docs: DataFrame,
    config: Recipe,
    quality: Column | None = None,
    shuffled: bool = False,
) -> DataFrame:
    """Return the documents, each repeated the number of times given by ``plan_mix``.

    Copies of a document are adjacent unless ``shuffled`` is set. In that case the mix is sorted
    into a random order that depends only on the rows and the seed, suitable for a training stream.
    """
    source_key_col, quota_col, copy_index_col, dummy_col = (
        get_temp_column_name(docs, n) for n in ("origin", "quota", "copy", "mark")
    )
    quotas_df = _compute_quotas(_compute_doc_sizes(docs, config, quality), config).toDF(
        source_key_col, quota_col
    )
    copies = _num_copies(col(quota_col), _sampling_key(config, quality))
    mixed_df = (
        docs.withColumn(source_key_col, _null_safe_source_key())
        .join(quotas_df, source_key_col)
        .select(
            "*",
            posexplode(array_repeat(lit(True), copies)).alias(
                copy_index_col, dummy_col
            ),
        )
    )
    if shuffled:
        mixed_df = mixed_df.orderBy(
            xxhash64(lit(config.seed), row_key(), source_key_col, copy_index_col),
            "doc_id",
        )
    return mixed_df.drop(source_key_col, quota_col, copy_index_col, dummy_col)


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _sampling_key(config: Recipe, quality: Column | None) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(config.seed), row_key()), 12) + 0.5
    ) / 2**52
    weight = lit(1.0) if quality is None else nanvl(quality.cast("double"), lit(0.0))
    return -log(uniform) / greatest(weight, lit(MIN_QUALITY))


def _num_copies(quota: Column, key: Column) -> Column:
    return quota["epochs"] + when(key <= quota["cut"], 1).otherwise(0)


def _compute_doc_sizes(
    docs: DataFrame, config: Recipe, quality: Column | None
) -> DataFrame:
    return materialize(
        docs.select(
            col("doc_id").cast("long"),
            _null_safe_source_key().alias("origin"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
            _sampling_key(config, quality).alias("key"),
        )
    )


def _compute_quotas(sizes_df: DataFrame, config: Recipe) -> DataFrame:
    """Compute the ``quota`` for each ``origin``: its size, target, full epochs and cutoff key."""
    sources_df = materialize(
        sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    sources_df = _with_targets(_with_weights(sources_df, config.weights), config)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    sources_df = sources_df.withColumn("epochs", epochs)
    budget = col("target") - col("epochs") * col("source_size")

    candidates_df = sizes_df.groupBy("origin", "key").agg(F.sum("size").alias("size"))
    cutoffs_df = (
        with_exclusive_prefix_sum(
            candidates_df, "before", col("size"), ["origin"], ["key"]
        )
        .join(sources_df, "origin")
        .filter(col("before") + col("size") / 2 < budget)
        # Group by a new struct instead of the join key so Spark can split skewed join partitions.
        .groupBy(struct("origin.source").alias("origin"))
        .agg(F.max("key").alias("cut"))
    )
    quota = struct("source_size", "target", "epochs", "cut").alias("quota")
    return materialize(
        sources_df.join(cutoffs_df, "origin", "left").select("origin", quota)
    )


def _with_weights(sources_df: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)), lit(list(named_weights.values()))
        )
        weight = try_element_at(weight_map.cast("map<string,double>"), source)
        default_weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(
            0.0
        )
        return sources_df.withColumn("weight", coalesce(weight, default_weight))
    ranked_df = with_exclusive_prefix_sum(
        sources_df, "rank", lit(1), [], [source.asc_nulls_last()]
    )
    weight = get(
        lit(list(map(float, weights))), (col("rank") % len(weights)).cast("int")
    )
    return materialize(ranked_df.withColumn("weight", weight))


def _with_targets(sources_df: DataFrame, config: Recipe) -> DataFrame:
    """Add word targets by water-filling, reallocating capped sources' shortfall by weight."""
    target_words = config.volume * collect_scalar(sources_df, F.sum("source_size"))
    weight = col("weight")
    max_words = (col("source_size") * config.max_epochs).cast("double")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > max_words
        num_capped, capped_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, max_words)
            )
        words_per_weight = (target_words - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped
