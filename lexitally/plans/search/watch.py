"""Occurrence counts and keyword-in-context search for watchlist words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.operators.joins import join_lookup
from lexitally.operators.tokens import tokenize, explode_tokens_with_context
from lexitally.plans.corpus import read_corpus_lines, word_list


def count_watchlist_hits(lines: DataFrame, watched: DataFrame) -> DataFrame:
    """Return (entry, cnt, n_lines, n_files) per watchlist ``word``, with zeros if it is absent."""
    # Duplicate rows count as separate lines, so assign each row a unique ID.
    lines_with_id = lines.select(
        "file_id", F.monotonically_increasing_id().alias("row_id"), "line"
    )
    hit_counts = (
        join_lookup(tokenize(lines_with_id, "line"), watched, "word", "semi")
        .groupBy("word", "file_id")
        .agg(F.count("*").alias("cnt"), F.count_distinct("row_id").alias("n_lines"))
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_files"),
        )
    )
    return (
        watched.join(hit_counts, "word", "left")
        .fillna(0)
        .withColumnRenamed("word", "entry")
    )


def watch_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus-wide occurrence, line and file counts for each watchlist word."""
    return count_watchlist_hits(
        read_corpus_lines(spark, data_dir), word_list(spark, data_dir, "watch")
    )


def find_keywords_in_context(
    lines: DataFrame, watched: DataFrame, width: int = 5
) -> DataFrame:
    """Return each occurrence of a watchlist ``word`` with up to ``width`` tokens on each side."""
    pos = F.col("pos")
    n_left = F.least(pos, F.lit(width))
    # Whole-stage codegen defers evaluating the context columns until a token matches the join.
    occurrences = explode_tokens_with_context(
        lines, text.tokens("line"), ["file_id", "byte_offset"]
    ).select(
        "file_id",
        "byte_offset",
        "pos",
        "token",
        F.array_join(F.slice("tokens", pos - n_left + 1, n_left), " ").alias(
            "left_context"
        ),
        F.array_join(F.slice("tokens", pos + 2, width), " ").alias("right_context"),
    )
    # Lines may be loaded twice. Deduplicate after the join to avoid shuffling the whole corpus.
    return join_lookup(occurrences, watched.toDF("token"), "token", "semi").distinct()


def concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occurrence of a watchlist word in the corpus with its surrounding context."""
    return find_keywords_in_context(
        read_corpus_lines(spark, data_dir), word_list(spark, data_dir, "watch")
    )
