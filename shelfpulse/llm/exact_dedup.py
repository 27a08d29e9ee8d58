"""Exact deduplication: group by a 128-bit content hash, then verify matches byte by byte.

Only DataFrame functions are used. Each task reduces its copies of a text to one row before the
shuffle, so even a text that makes up a third of the corpus causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    md5,
    row_number,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from shelfpulse.functions.columns import get_temp_column_name, verbatim
from shelfpulse.llm.corpus import deterministic_tiebreaker, row_key, text_or_empty
from shelfpulse.sources.workspace import materialize

KeepStrategy = Literal["smallest", "largest"]


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit binary MD5 digest used to group texts."""
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    fold_case: bool = False,
    hash_fn: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    If ``fold_case`` is set, texts are ASCII-lowercased before comparison and hashing.
    Null and empty texts are equal. Each duplicate group keeps the document with the smallest or
    largest id; a null id is kept only if the group has no other. Duplicate rows each count toward
    ``group_size`` and all get the same result. Different texts stay in separate groups even if
    ``hash_fn`` collides.
    """
    hashed_df = _hash_documents(docs, fold_case, hash_fn).withColumn(
        "text_sha256", sha2("content", 256)
    )
    groups_df = materialize(_group_identical_texts(hashed_df, keep).drop("content"))
    collisions_df = (
        groups_df.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    if collisions_df.isEmpty():
        assigned_df = hashed_df.join(groups_df, "hash")
    else:
        colliding_docs = hashed_df.join(collisions_df, "hash", "left_semi")
        assigned_df = hashed_df.join(
            groups_df.join(collisions_df, "hash", "left_anti"), "hash"
        ).unionByName(
            colliding_docs.join(
                _group_identical_texts(colliding_docs, keep), ["hash", "content"]
            )
        )
    return assigned_df.select(
        col("key.doc_id").alias("doc_id"),
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("key") == col("keeper")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", fold_case: bool = False
) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with duplicate rows removed."""
    content_col, original_col, row_number_col = (
        get_temp_column_name(docs, n) for n in ("content", "original", "place")
    )
    # Shuffle the original text only where it differs from the normalized content.
    text_differs = ~col("text").eqNullSafe(col(content_col))
    normalized_df = docs.withColumn(content_col, _normalize_content(fold_case))
    normalized_df = normalized_df.withColumn(
        original_col, when(text_differs, struct("text"))
    ).drop("text")
    id_order = (
        desc_nulls_last("doc_id") if _keeps_largest(keep) else asc_nulls_last("doc_id")
    )
    window = Window.partitionBy(md5_bytes(col(content_col)), content_col)
    text = when(col(original_col).isNull(), col(content_col)).otherwise(
        col(original_col)["text"]
    )
    return (
        normalized_df.withColumn(
            row_number_col,
            row_number().over(
                window.orderBy(
                    id_order, deterministic_tiebreaker(normalized_df, content_col)
                )
            ),
        )
        .filter(col(row_number_col) == 1)
        .withColumn("text", text)
        .select(*map(verbatim, docs.columns))
    )


def _normalize_content(fold_case: bool) -> Column:
    text = text_or_empty()
    return translate(text, ascii_uppercase, ascii_lowercase) if fold_case else text


def _keeps_largest(keep: KeepStrategy) -> bool:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    return keep == "largest"


def _hash_documents(
    docs: DataFrame, fold_case: bool, hash_fn: Callable[[Column], Column]
) -> DataFrame:
    content = _normalize_content(fold_case).cast("binary")
    keyed_df = docs.select(row_key().alias("key"), content.alias("content"))
    # Make the hash non-nullable, or a join would recompute it for its not-null filter.
    return keyed_df.withColumn("hash", coalesce(hash_fn(col("content")), lit(b"")))


def _group_identical_texts(hashed_df: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Return one row per distinct text. Grouping by hash first limits byte comparison to matches."""
    nulls_last = struct(col("key.doc_id").isNull(), "key")
    canonical_key = F.max("key") if _keeps_largest(keep) else F.min(nulls_last)["key"]
    return hashed_df.groupBy("hash", "content").agg(
        canonical_key.alias("keeper"), count("*").alias("group_size")
    )
