"""Column expressions for arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def size_or_zero(array_col: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(array_col), F.lit(0))


def prevent_inlining(array_col: Column) -> Column:
    """Wrap an expensive array expression so that downstream steps do not re-evaluate it.

    Catalyst inlines a projected expression into every filter that it pushes down or infers. It
    cannot inline through a generator, so the array is wrapped in one that yields a single row.
    """
    return F.explode(F.array(array_col))
