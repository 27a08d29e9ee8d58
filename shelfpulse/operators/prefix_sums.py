"""Distributed prefix sums (running totals) over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from shelfpulse.functions.columns import get_temp_column_name
from shelfpulse.sources.workspace import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add ``output_col``: the sum of ``amount`` over the preceding rows in each group.

    Rows are range-partitioned by the sort order, so a large group spans many tasks. Each partition
    is summed independently, and only one subtotal per partition and group is combined across them.
    Range partitioning scans ``df`` twice, so it should be materialized or cheap to recompute.
    """
    chunk_col = get_temp_column_name(df, f"{output_col}_cell")
    offset_col = get_temp_column_name(df, f"{output_col}_lead")
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            chunk_col, struct(*group_cols, spark_partition_id().alias("_range"))
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(
        *(col(chunk_col)[group_col] for group_col in group_cols)
    )
    group_window = group_window.orderBy(col(chunk_col)["_range"]).rowsBetween(
        *preceding_frame
    )
    chunk_window = (
        Window.partitionBy(chunk_col).orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    subtotals = partitioned.groupBy(chunk_col).agg(F.sum(amount).alias(offset_col))
    offsets = subtotals.withColumn(offset_col, F.sum(offset_col).over(group_window))
    prefix_sum = coalesce(offset_col, lit(0)) + coalesce(
        F.sum(amount).over(chunk_window), lit(0)
    )
    return (
        partitioned.join(offsets, chunk_col)
        .withColumn(output_col, prefix_sum)
        .drop(chunk_col, offset_col)
    )
