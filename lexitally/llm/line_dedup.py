"""Remove lines duplicated across many documents, using only built-in Spark functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.arrays import size_or_zero
from lexitally.llm.rows import (
    ASCII_SPACE,
    join_document_results,
    document_key,
    text_or_empty,
    unpack_rows,
)
from lexitally.llm.tables import read_texts
from lexitally.operators.joins import join_lookup
from lexitally.sources.workspace import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove common lines from ``text``, adding ``n_lines`` (original count) and ``n_dropped``.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z. A line of at least ``min_length`` code points that appears under at least ``min_documents``
    distinct ids is removed from every document except the one with the largest of those ids.

    Lines are counted by a 128-bit hash, so the text is shuffled only once, to join with the line
    positions to drop. All rows are returned, including duplicates and rows left empty. A null text
    counts as one empty line and stays null. All null ids count as a single document, which is never
    treated as the largest.
    """
    lines = materialize(_hash_lines(docs, min_length))
    doc_line_counts = lines.groupBy("hash", "key.doc_id").agg(
        F.count("*").alias("n_lines")
    )
    common_lines = (
        doc_line_counts.groupBy("hash")
        .agg(
            F.count("*").alias("n_documents"),
            F.sum("n_lines").alias("n_lines"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(F.col("n_documents") >= min_documents)
    )
    dropped_positions = (
        join_lookup(lines, common_lines, "hash", rows_per_key="n_lines")
        .filter(~F.col("key.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("key")
        .agg(F.collect_set("position").alias("dropped"))
    )
    return _rebuild_documents(join_document_results(docs, dropped_positions))


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return (key, position, hash) for each trimmed line of at least ``min_length`` code points."""
    keyed = docs.select(document_key().alias("key"), "text")
    lines = keyed.select(
        "key", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    # The first argument salts the hash, giving two different 64-bit halves.
    hash_halves = (
        F.xxhash64(F.lit(half), "line").alias(half) for half in ("high", "low")
    )
    return (
        lines.withColumn("line", F.btrim("line", F.lit(ASCII_SPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", _lower_ascii(F.col("line")))
        .select("key", "position", F.struct(*hash_halves).alias("hash"))
    )


def _lower_ascii(text: Column) -> Column:
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _rebuild_documents(packed: DataFrame) -> DataFrame:
    packed = packed.withColumn("lines", F.split(text_or_empty("row.text"), "\n"))
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    cleaned_text = F.array_join(
        F.transform(positions, lambda position: F.get("lines", position)), "\n"
    )
    return unpack_rows(
        packed,
        text=F.when(F.isnull("dropped"), F.col("row.text")).otherwise(cleaned_text),
        n_lines=F.size("lines").cast("long"),
        n_dropped=size_or_zero("dropped").cast("long"),
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and dropped line counts and the SHA-256 of its cleaned text."""
    cleaned = drop_common_lines(read_texts(spark, data_dir))
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)
