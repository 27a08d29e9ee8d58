"""Log-structured Parquet tables that jobs update incrementally.

Plain Parquet has no ``MERGE``, and overwriting in place loses data if the job fails mid-write. Each
batch therefore appends a segment, a new directory holding only its changes, and a small commit file
lists the active segments. Rows with the same key are merged on read.

Once ``FOLD`` segments accumulate at one level, they are compacted into one at the next level.
This keeps both the segment count and the number of rewrites per row logarithmic.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from shelfpulse.functions.dates import utc_day
from shelfpulse.sources.folders import Location
from shelfpulse.sources.workspace import empty_dataframe

FOLD = 8

# Inclusive (start, end) ranges in epoch microseconds, each within a single UTC day.
TimeRanges = list[tuple[int, int]]


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``combine`` reduces rows to one per key and must give the same result however they are batched.
    If ``time`` names a timestamp column, compacted segments are partitioned by its UTC date.
    """

    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    time: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def combined(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(*self.columns)
        return self.combine(rows).select(*self.columns) if self.combine else rows


class Store:
    """A single-writer store for one job's tables.

    Changes across all tables become visible to other readers atomically on ``commit``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Location(spark, path)
        commits = [
            name for name in (self._root / "commits").names() if name.endswith(".json")
        ]
        self._state = {"number": 0, "progress": None, "segments": {}}
        if commits:
            self._state = json.loads(
                (self._root / f"commits/{commits[-1]}").read_text()
            )

    @property
    def progress(self) -> str | None:
        """The job's most recently committed progress marker."""
        return self._state["progress"]

    def commit(self, progress: str | None = None) -> None:
        """Atomically publish all pending changes."""
        self._state.update(
            number=self._state["number"] + 1, progress=progress or self.progress
        )
        commit_file = self._root / f"commits/{self._state['number']:012d}.json"
        commit_file.create_text(json.dumps(self._state))

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, merged across segments."""
        segments = self._segments(table)
        rows = self._scan(table, segments)
        return table.combined(rows) if len(segments) > 1 else rows

    def spans(self, table: Table, rows: DataFrame) -> TimeRanges:
        """Return the daily min and max ``time`` of ``rows``, or ``[]`` if the table has no segments.

        This scans ``rows``. The result can be reused across lookups for the same rows.
        """
        if not self._segments(table):
            return []
        micros = unix_micros(table.time)
        grouped_by_day = rows.dropna(subset=[table.time]).groupBy(utc_day(table.time))
        daily_bounds = grouped_by_day.agg(F.min(micros), F.max(micros)).collect()
        return [(start, end) for _, start, end in daily_bounds]

    def read_near(
        self,
        table: Table,
        rows: DataFrame,
        tolerance: timedelta = timedelta(),
        spans: TimeRanges | None = None,
    ) -> DataFrame:
        """Return a superset of the stored rows within ``tolerance`` of the ``time`` of ``rows``.

        ``tolerance`` must be under 12 hours. Only uncompacted segments and the matching day
        partitions are scanned.
        """
        if spans is None:
            spans = self.spans(table, rows)
        if not spans:
            return self._scan(table, [])
        margin = tolerance // timedelta(microseconds=1)
        timestamps = [
            ts for start, end in spans for ts in (start - margin, start, end + margin)
        ]
        days = sorted(
            {date(1970, 1, 1) + timedelta(microseconds=ts) for ts in timestamps}
        )
        start, end = (
            timestamp_micros(lit(bound)) for bound in (min(timestamps), max(timestamps))
        )
        return self._scan(table, self._segments(table), days).filter(
            col(table.time).between(start, end)
        )

    def add(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows, or upsert them if the table defines ``combine``. Return the rows written."""
        segments = self._segments(table)
        segments.append(new_segment := self._write(table, rows, level=0))
        while len(segments) >= FOLD and (
            level := _segment_level(segments[-FOLD])
        ) == _segment_level(segments[-1]):
            segments[-FOLD:] = [
                self._write(table, self._scan(table, segments[-FOLD:]), level + 1)
            ]
        return self._scan(table, [new_segment])

    def add_new(
        self, table: Table, rows: DataFrame, key: str, spans: TimeRanges | None = None
    ) -> DataFrame:
        """Deduplicate ``rows``, insert those with new keys and return only the inserted rows.

        Rows sharing a key must be exact duplicates, since only their own time range is checked.
        """
        deduplicated_df = rows.select(*table.columns).distinct()
        existing_df = self.read_near(table, rows, spans=spans)
        return self.add(table, deduplicated_df.join(existing_df, key, "left_anti"))

    def unused_folders(self) -> list[str]:
        """List unreferenced segment directories. They are safe to delete while no job is running."""
        return [
            f"{self._root.path}/{table_name}/{dir_name}"
            for table_name, segments in self._state["segments"].items()
            for dir_name in (self._root / table_name).names()
            if dir_name not in segments
        ]

    def _segments(self, table: Table) -> list[str]:
        return self._state["segments"].setdefault(table.name, [])

    def _write(self, table: Table, rows: DataFrame, level: int) -> str:
        segment = f"{level}-{uuid4().hex}"
        rows = table.combined(rows)
        partition_cols = []
        if level and table.time:
            rows = rows.withColumn("_day", utc_day(table.time))
            partition_cols = ["_day"]
            rows = rows.hint("rebalance", "_day").sortWithinPartitions(
                "_day", table.time
            )
        rows.write.parquet(
            f"{self._root.path}/{table.name}/{segment}", partitionBy=partition_cols
        )
        return segment

    def _scan(
        self, table: Table, segments: list[str], days: Collection[date] | None = None
    ) -> DataFrame:
        paths = []
        for segment in segments:
            segment_dir = f"{self._root.path}/{table.name}/{segment}"
            if days is not None and _segment_level(segment):
                partitions = set(Location(self.spark, segment_dir).names())
                paths += [
                    f"{segment_dir}/_day={day}"
                    for day in days
                    if f"_day={day}" in partitions
                ]
            else:
                paths.append(segment_dir)
        if not paths:
            return empty_dataframe(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *paths, recursiveFileLookup=True
        )


def _segment_level(segment: str) -> int:
    return int(segment.partition("-")[0])
