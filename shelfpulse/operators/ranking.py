"""Rank, top-N and median operators that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    monotonically_increasing_id,
    negative,
    row_number,
    struct,
    when,
)

from shelfpulse.operators.joins import join_dimension
from shelfpulse.operators.prefix_sums import with_exclusive_prefix_sum
from shelfpulse.sources.workspace import materialize


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, tiebreak_col: str, n: int
) -> DataFrame:
    """Return the ``n`` highest-scoring rows per group, with a unique 1-based ``rank``.

    Spark also applies a ``row_number`` limit of up to 1,000 before the shuffle, so even a huge
    group shuffles at most ``n`` rows per input partition.
    """
    window = Window.partitionBy(*group_cols).orderBy(desc(score_col), tiebreak_col)
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= n)


def top_n_rows(df: DataFrame, count_col: str, tiebreak_col: str, n: int) -> DataFrame:
    """Return the global top ``n`` rows by ``count_col``, with a unique 1-based ``rank``.

    A plain limit sends ``n`` rows from every partition to one task. Instead, this finds the cutoff
    count first, then ranks the candidates across range partitions, however many of them tie.
    """
    cutoff = (
        _count_higher_ranked_rows(df, count_col)
        .filter(col("_above") < n)
        .agg(F.min(count_col))
        .scalar()
    )
    candidates = materialize(df.filter(col(count_col) >= cutoff))
    ranked = with_exclusive_prefix_sum(
        candidates, "rank", lit(1), [], [desc(count_col), tiebreak_col]
    )
    return ranked.filter(col("rank") < n).withColumn(
        "rank", (col("rank") + 1).cast("int")
    )


def with_global_rank(df: DataFrame, count_col: str) -> DataFrame:
    """Add ``rank``: one plus the number of rows with a higher ``count_col``."""
    ranks = _count_higher_ranked_rows(df, count_col).select(
        count_col, (col("_above") + 1).alias("rank")
    )
    return join_dimension(df, ranks, count_col).select(*df.columns, "rank")


def with_ordered_id(df: DataFrame, id_col: str, *order_by: Column | str) -> DataFrame:
    """Add a non-consecutive id that increases in the given order, and materialize the result.

    The id can serve as a surrogate for long keys in joins and comparisons.
    """
    return materialize(
        df.orderBy(*order_by).withColumn(id_col, monotonically_increasing_id())
    )


def argmax_label(count_col: Column | str, label_col: Column | str) -> Column:
    """Aggregate to the label of the row with the highest count, breaking ties by lowest label."""
    return min_by(label_col, struct(negative(count_col), label_col))


def with_median(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add each group's exact ``median`` to a histogram of row counts per distinct value.

    Null values are ignored. With an even count, the median is the mean of the two middle values.
    """
    group_window = Window.partitionBy(*group_cols)
    valid_weight = when(col(value_col).isNotNull(), col(weight_col))
    cumulative = histogram.withColumns(
        {
            "_so_far": F.sum(valid_weight).over(group_window.orderBy(value_col)),
            "_total": F.sum(valid_weight).over(group_window),
        }
    )
    midpoint_offset = 2 * col("_so_far") - col("_total")
    lower_median = F.min(when(midpoint_offset >= 0, col(value_col))).over(group_window)
    upper_median = F.min(when(midpoint_offset > 0, col(value_col))).over(group_window)
    return cumulative.select(
        *histogram.columns, ((lower_median + upper_median) / 2).alias("median")
    )


def _count_higher_ranked_rows(df: DataFrame, count_col: str) -> DataFrame:
    """For each distinct count, return the number of rows with a higher count as ``_above``.

    Counts that sum to N have at most sqrt(2N) + 1 distinct values, so one task can sort them.
    """
    preceding_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    num_higher = coalesce(F.sum("_rows").over(preceding_window), lit(0))
    return (
        df.groupBy(count_col)
        .agg(count("*").alias("_rows"))
        .select(count_col, num_higher.alias("_above"))
    )
