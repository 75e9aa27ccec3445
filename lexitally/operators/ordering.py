"""Ranks, row indices and running totals that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lexitally.sources.workspace import materialize

SLICE_COL = "_slice"
ROW_COL = "_row"


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so a group receives at most ``k``
    rows from each task regardless of its size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def frequency_order(item_col: str = "word") -> list[Column]:
    """Return the sort order for all frequency lists: count descending, then byte order."""
    return [F.desc("cnt"), F.asc(item_col)]


def add_row_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 0-based row index per group. Requires non-null group keys and no ordering ties."""
    return add_index_from_slices(
        sort_into_slices(df, [*group_cols, *order_by]), group_cols, output_col
    )


def sort_into_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, then apply :func:`materialize_slices`."""
    return materialize_slices(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )


def materialize_slices(sorted_df: DataFrame) -> DataFrame:
    """Add the partition id as ``SLICE_COL`` and a per-partition sequential id as ``ROW_COL``.

    The result is materialized because range boundaries are sampled, and all downstream readers
    must see the same ones.
    """
    position_cols = {
        SLICE_COL: F.spark_partition_id(),
        ROW_COL: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def add_index_from_slices(
    sliced: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Convert ``SLICE_COL`` and ``ROW_COL`` into a 0-based row index within each group.

    The window runs over one aggregated row per group and slice rather than the full data.
    """
    keys = [*group_cols, SLICE_COL]
    slice_stats = sliced.groupBy(*keys).agg(
        F.min(ROW_COL).alias("_first"), F.count("*").alias("_size")
    )
    offset = exclusive_running_total("_size", group_cols, [SLICE_COL]) - F.col("_first")
    joined = sliced.join(slice_stats.select(*keys, offset.alias("_shift")), keys)
    return joined.withColumn(output_col, F.col(ROW_COL) + F.col("_shift")).drop(
        SLICE_COL, ROW_COL, "_shift"
    )


def add_cumulative_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col``, for non-null groups of any size."""
    sliced = sort_into_slices(df, [*group_cols, *order_by])
    keys = [*group_cols, SLICE_COL]
    slice_sums = sliced.groupBy(*keys).agg(F.sum(value_col).alias("_sum"))
    offsets = slice_sums.select(
        *keys,
        exclusive_running_total("_sum", group_cols, [SLICE_COL]).alias("_carried"),
    )
    total = F.col("_carried") + running_total(value_col, keys, [ROW_COL])
    return (
        sliced.join(offsets, keys)
        .withColumn(output_col, total)
        .drop(SLICE_COL, ROW_COL, "_carried")
    )


def preceding_rows_window(
    group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all rows before the current one. For groups of bounded size only."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def running_total(
    value_col: Column | str, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``value_col`` up to and including the current row. For groups of bounded size only."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window)


def exclusive_running_total(
    value_col: str, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``value_col`` over the rows before the current one. For groups of bounded size only."""
    return running_total(value_col, group_cols, order_by) - F.col(value_col)
