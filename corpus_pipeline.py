"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last return rows of ``docs`` with their columns unchanged. See the underlying
operators for how nulls, empty texts, ties and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.llm.corpus import read_table
from shelfpulse.llm.exact_dedup import drop_exact_duplicates
from shelfpulse.llm.jobs import (
    MIX_CONFIG,
    TOXICITY_THRESHOLD,
    pack_documents,
    build_toxicity_model,
)
from shelfpulse.llm.mixing import mix_sources, prose_ratio
from shelfpulse.llm.near_dedup import drop_near_duplicates
from shelfpulse.llm.toxicity import drop_toxic
from shelfpulse.sources.workspace import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the source mix."""
    return mix_sources(docs, MIX_CONFIG, prose_ratio())


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a 2,048-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
