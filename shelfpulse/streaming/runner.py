"""Stream input tables from files and apply each micro-batch to a store."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.sources.documents import decode_documents
from shelfpulse.sources.folders import Location
from shelfpulse.sources.schemas import SCHEMAS
from shelfpulse.sources.store import Store, Table
from shelfpulse.sources.tables import Tables, read_parquet_with_schema
from shelfpulse.sources.workspace import new_scratch_path

# Target number of micro-batches per backlog, and maximum number of files per micro-batch.
BATCHES = 3
MAX_FILES = 10_000
# Spark skips files that are this much older than the newest file; the default is one week.
MAX_FILE_AGE = "3650000d"

ApplyBatch = Callable[[Store, DataFrame], None]


@dataclass(frozen=True)
class LiveTable:
    """A source stream, a function that merges micro-batches into a store, and the result table."""

    stream: DataFrame
    apply_batch: ApplyBatch
    result: Table

    def start(self, output_dir: str, **trigger: str | bool) -> StreamingQuery:
        """Start the query that updates the table in ``output_dir``, resuming from any checkpoint.

        ``trigger`` is passed to Spark. By default the query processes all available data and stops.
        """
        store = self._store(output_dir)

        def apply_and_commit(batch_df: DataFrame, _batch_id: int) -> None:
            batch_df.persist()
            try:
                self.apply_batch(store, batch_df)
                store.commit()
            finally:
                batch_df.unpersist()

        return (
            self.stream.writeStream.foreachBatch(apply_and_commit)
            .option("checkpointLocation", f"{output_dir}/progress")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def read(self, output_dir: str) -> DataFrame:
        """Read the result table as of the last committed micro-batch."""
        return self._store(output_dir).read(self.result)

    def _store(self, output_dir: str) -> Store:
        return Store(self.stream.sparkSession, f"{output_dir}/tables")


def file_stream(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream a directory of ``parquet`` or ``json`` files using an input table's schema.

    Every new file is read, regardless of its modification time.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    if file_format == "json":
        return decode_documents(reader.text(path).toDF("line"), SCHEMAS[table])
    return read_parquet_with_schema(spark, reader, path, SCHEMAS[table])


class Backlog:
    """Runs a streaming job over all data currently available in the input tables."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> None:
        self.tables = Tables(spark, data_dir)
        self._output_dir = output_dir or new_scratch_path(spark, "stream")

    def stream(self, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame.

        A directory is read in place, and later runs pick up newly added files. For a single file
        or a catalog table, each run first copies the new rows into a staging directory.
        """
        spark = self.tables.spark
        source_format, path = self.tables.locate(table)
        if source_format == "catalog" or not Location(spark, path).is_folder():
            source_format = "parquet"
            path = self._stage(table)
        num_files = len(spark.read.text(path).inputFiles())
        return file_stream(
            spark, path, table, min(num_files // BATCHES, MAX_FILES) or 1, source_format
        )

    def work_off(self, live_table: LiveTable) -> DataFrame:
        """Run a streaming job until all available data is processed and return its result table."""
        live_table.start(self._output_dir).awaitTermination()
        return live_table.read(self._output_dir)

    def _stage(self, table: str) -> str:
        """Append rows whose ID (first column) is not yet staged, and return the staging path."""
        staging_dir = Location(self.tables.spark, f"{self._output_dir}/inbox/{table}")
        df = self.tables.read(table)
        if staging_dir.exists():
            staged_df = df.sparkSession.read.schema(df.schema).parquet(staging_dir.path)
            df = df.join(staged_df, df.columns[0], "left_anti")
        if (row_count := df.count()) or not staging_dir.exists():
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(row_count / BATCHES)
            )
            writer.parquet(staging_dir.path, mode="append")
        return staging_dir.path
