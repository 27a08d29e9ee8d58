"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfpulse.llm import jobs
from tests.building import make_df

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sto", "ve", "än", "ço", "Qui"]

# Possible input column names that collide with columns the operators use internally.
CONFLICTING_COLUMNS = (
    "key hash content size count node leader tile rank slot cell lead quota origin copy part block "
    "row_key Repeat score kept keeper train item length weight term _row _range a.b"
).split()


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case ``(doc_id, text)`` rows.

    Covers null, empty, blank, very short, non-ASCII and very long texts, duplicate rows, and null
    or duplicate IDs.
    """
    rng = Random(0)
    duplicate_text = random_text(rng, 40)
    other_text = random_text(rng, 40)
    return [
        (-5, None),
        (1001, ""),
        (1002, " \t\n\x0b\x0c\r"),
        (1003, "One"),
        (1004, " one\n"),
        (1005, "ÄÖÜ İ ΣΑΣ 😀 x y\x1cz \x00 é ́ it's 12,5 <|endoftext|>!"),
        (1006, "äöü İ ΣΑΣ 😀 X Y\x1cZ \x00 É ́ IT'S 12,5 <|ENDOFTEXT|>!"),
        (1007, random_text(rng, 30_000)),
        (1008, "a" * 3000),
        (1009, "a" * 70 + " b"),
        (1010, duplicate_text),
        (1010, duplicate_text),
        (1010, other_text),
        (None, duplicate_text),
        (None, random_text(rng, 20)),
        (2**62, other_text),
    ]


def make_corpus(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    return (
        make_df(spark, schema, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("x")))
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def read_table_rows(
    data_dir: str, table: str = "documents", *columns: str
) -> list[tuple]:
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return list(
        zip(*(arrow_table[name].to_pylist() for name in columns or ("doc_id", "text")))
    )


def run_job_sql(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(
            connection.sql(Path(jobs.__file__).with_name(f"{job_name}.sql").read_text())
        )
