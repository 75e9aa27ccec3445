"""``lag`` and ``lead`` over a globally ordered table, without a single-partition window."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators.ordering import add_row_index


def add_lag_lead_columns(
    df: DataFrame,
    keys: DataFrame,
    lead_specs: Mapping[str, tuple[str, int]],
    n_slices: int,
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Add ``lead(column, offset)``, ordered by ``key``, for each ``name: (column, offset)`` spec.

    ``keys`` has a single ``key`` column with the same non-null values as ``df``. It is passed
    separately because it is cheaper to read. The data is range-partitioned into ``n_slices`` equal
    slices, and the few rows near a boundary are replicated to both sides, so ``df`` is computed
    once and shuffled once.
    """
    max_offset = max(abs(offset) for _, offset in lead_specs.values())
    lower, bounds, upper = _compute_slice_bounds(keys, n_slices, max_offset)

    @F.arrow_udf("array<int>")
    def assign_slices(values: pa.Array) -> pa.Array:
        slices = [
            [bisect_right(b, key) for b in (upper, bounds, lower)]
            for key in values.to_pylist()
        ]
        return pa.array(slices, pa.list_(pa.int32()))

    slices = F.col("_slices")
    slice_window = Window.partitionBy("_slice").orderBy("key", *ties)
    return (
        df.withColumn("_slices", assign_slices("key"))
        .withColumn("_slice", F.explode(F.sequence(slices[0], slices[2])))
        .repartitionById(len(lower) + 1, "_slice")
        .withColumns(
            {
                name: F.lead(*spec).over(slice_window)
                for name, spec in lead_specs.items()
            }
        )
        .filter(F.col("_slice") == slices[1])
        .drop("_slices", "_slice")
    )


def _compute_slice_bounds(
    keys: DataFrame, n_slices: int, max_offset: int
) -> list[list]:
    """Return three lists: the keys ``max_offset`` before, at, and after each slice boundary."""
    indexed_keys = add_row_index(keys.distinct(), [], ["key"], "position")
    n_keys = indexed_keys.count()
    step = max(max_offset, n_keys // n_slices) + 1
    shifts = (-max_offset, 0, max_offset)
    boundary_keys = indexed_keys.filter(
        (F.col("position") % step).isin([shift % step for shift in shifts])
    )
    key_by_position = dict(boundary_keys.select("position", "key").collect())
    starts = range(step, n_keys, step)
    return [
        [key_by_position[s + shift] for s in starts if s + shift < n_keys]
        for shift in shifts
    ]
