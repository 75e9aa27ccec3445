"""Overflow-safe numeric expressions for counts that reach the trillions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_decimal(count: Column | str) -> Column:
    """Cast a count to an exact decimal so that sums and products of counts cannot overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19, 0)")


def to_long_checked(value: Column) -> Column:
    """Cast an exact decimal to a 64-bit integer, failing on overflow even outside ANSI mode."""
    message = F.concat(F.lit("A count does not fit in 64 bits: "), value.cast("string"))
    return F.coalesce(value.try_cast("long"), F.raise_error(message))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def rounded_sort_key(score: Column | str) -> Column:
    """Return a sort key that compares scores rounded to six decimal places.

    Floating-point sums depend on summation order, so rounding keeps rankings deterministic.
    """
    return F.rint((F.col(score) if isinstance(score, str) else score) * 1e6)


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery for use in another DataFrame."""
    return df.agg(agg_expr).scalar()


def most_frequent(item_col: str, count_col: str = "cnt") -> Column:
    """Aggregate to the item with the highest count, breaking ties by ascending byte order."""
    return F.min(F.struct((-F.col(count_col)).alias("rarity"), item_col))[item_col]
