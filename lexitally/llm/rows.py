"""Pass the caller's columns through an operator without colliding with its internal columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = " \t\n\v\f\r"


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(col_name, F.lit(""))


def document_key() -> Column:
    """Return a document join key that handles null or duplicate ids. Sorts by id, nulls last."""
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    # Match the type of a materialized key. Otherwise joins would add a cast and an extra shuffle.
    return key.cast("struct<no_id: boolean, doc_id: bigint, hash: bigint>")


def pack_rows(df: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Pack all columns of ``df`` into a ``row`` struct and select it with ``extra_columns``."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unpack_rows(packed: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct back into columns, adding or overwriting ``result_columns``."""
    row = F.col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return packed.select(row.alias("row")).select("row.*")


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack ``docs`` and left join them with ``results`` on ``key``.

    Results are much smaller than the texts, so they are the build side of a shuffle hash join and
    the texts are never sorted. Adaptive query execution splits partitions skewed by duplicate rows.
    """
    return pack_rows(docs, key=document_key()).join(
        results.hint("shuffle_hash"), "key", "left"
    )
