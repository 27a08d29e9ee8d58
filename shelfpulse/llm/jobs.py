"""Jobs that run each operator on a full ``documents`` table, called as ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from shelfpulse.llm.corpus import in_fold, read_table, select_texts
from shelfpulse.llm.exact_dedup import find_exact_duplicates
from shelfpulse.llm.lm_scoring import score_texts
from shelfpulse.llm.minhash import Likeness
from shelfpulse.llm.mixing import Recipe, plan_mix, prose_ratio
from shelfpulse.llm.near_dedup import find_near_duplicates
from shelfpulse.llm.packing import tokenize_and_chunk, pack_chunks
from shelfpulse.llm.search import build_index, search
from shelfpulse.llm.secret_scan import BASE_RULES, scan_secrets
from shelfpulse.llm.substring_dedup import remove_repeated_passages
from shelfpulse.llm.tokenizing import resolve_tokenizer_path
from shelfpulse.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity
from shelfpulse.llm.training_order import write_training_shards
from shelfpulse.sources.workspace import new_scratch_path

MIX_CONFIG = Recipe(weights=(5, 2, 1), volume=1.0, max_epochs=3)
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus.

    Sources are weighted 5, 2, 1, 5, ... in name order and capped at three epochs.
    Documents that are mostly prose are the most likely to be sampled for the final, partial epoch.
    """
    return plan_mix(_read_documents(spark, data_dir), MIX_CONFIG, prose_ratio())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's connected component at 0.85 Jaccard similarity on three-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), Likeness(shingle_words=3, percent=85)
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on two thirds of ``labels``, holding out the rest for evaluation."""
    labels_df = read_table(spark, data_dir, "labels").filter(~in_fold(3, 1))
    return train_toxicity(_read_documents(spark, data_dir), labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, predicted class and ``held_out`` flag."""
    score = toxicity_score(build_toxicity_model(spark, data_dir))
    return (
        select_texts(_read_documents(spark, data_dir))
        .select("doc_id", in_fold(3, 1).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled sequences of 2,048 token ids and return their locations.

    Shards are written to a new directory, by default under the session's shared scratch directory.
    """
    return write_training_shards(
        _read_documents(spark, data_dir),
        output_dir or new_scratch_path(spark, "training-shards"),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's exact-duplicate group, ignoring ASCII case and keeping the largest id."""
    return find_exact_duplicates(
        _read_documents(spark, data_dir), keep="largest", fold_case=True
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on six sevenths of the corpus."""
    return score_texts(_read_documents(spark, data_dir), held_out=in_fold(7, 2))


def similar_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Run a BM25 search, querying with the full text of each document whose id is divisible by 50."""
    docs = _read_documents(spark, data_dir)
    queries_df = docs.filter("doc_id % 50 = 0").selectExpr("doc_id AS query_id", "text")
    return search(build_index(docs), queries_df, k)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return each chunk's position, with a checksum replacing its token ids."""
    chunks_df = tokenize_and_chunk(
        docs, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into sequences of 2,048 tokens, returning one row per chunk."""
    return pack_documents(_read_documents(spark, data_dir), tokenizer_dir)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages seen in earlier documents; return counts and a digest of the rest."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


JOBS = {
    job.__name__: job
    for job in (
        source_mix,
        near_duplicates,
        toxicity_scores,
        secret_findings,
        training_shards,
        exact_duplicates,
        language_model_scores,
        similar_documents,
        packed_sequences,
        repeated_passages,
    )
}
