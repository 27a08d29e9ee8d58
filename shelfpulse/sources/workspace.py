"""Intermediate tables in the shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_ONE_ROW_PER_GROUP = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfpulse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark).rstrip('/')}/shelfpulse-{app_id}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, compression: str | None = None, *, large_rows: bool = False
) -> DataFrame:
    """Compute ``rows`` once, write them to the checkpoint directory and read them back.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    Parquet I/O batches thousands of rows; set ``large_rows`` to write one row per row group.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    writer_options = _ONE_ROW_PER_GROUP if large_rows else {}
    rows.write.options(**writer_options).parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def collect_scalar(rows: DataFrame, agg_expr: Column) -> int | float:
    """Collect a single aggregate value to the driver, or zero if it is null (e.g. on empty input)."""
    return rows.agg(agg_expr).collect()[0][0] or 0


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame known to be empty at planning time, so joins with it are optimized away."""
    null_struct = lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)
