"""Helpers for building small input tables. All rows built by the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfpulse.sources.schemas import SCHEMAS

NOON = datetime(2024, 10, 1, 12, tzinfo=UTC)
_id_counter = count(1)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def after(minutes: float = 0, micros: int = 0) -> datetime:
    """Return a timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, microseconds=micros)


def oid(serial: int, created_at: datetime = NOON) -> str:
    """Build an ObjectId hex string from a creation time and a serial number."""
    return f"{int(created_at.timestamp()):08x}{serial:016x}"


def view(url: str | None, ts: datetime = NOON, **fields: object) -> dict:
    """Build a page view row with a unique event ID and no ingestion delay."""
    return {
        "event_id": next(_id_counter),
        "ts": ts,
        "url": url,
        "received_at": ts,
        **fields,
    }


def download(
    cuid: str | None, user_id: str | None, timestamp: datetime | None = NOON
) -> dict:
    """Build a download row with a unique ID."""
    return {
        "_id": oid(next(_id_counter)),
        "timestamp": timestamp,
        "learningObject": {"cuid": cuid},
        "downloadedBy": user_id and bytes.fromhex(user_id),
    }


def version(cuid: str | None, username: str | None = "ann", **fields: object) -> dict:
    """Build a released version row with a unique ID, valid for both the catalogue and its index."""
    author = {"username": username, "name": None}
    row = {
        "_id": oid(next(_id_counter)),
        "cuid": cuid,
        "status": "released",
        "author": author,
    }
    return row | fields


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts; missing fields become null."""
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression over the ``value`` column and return the results in input order."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(SCHEMAS[name], rows), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
