"""Exact phrase matching over the token sequence of each file, across line breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import arrays, text
from lexitally.functions.numbers import scalar_aggregate
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import exclusive_running_total
from lexitally.operators.tokens import explode_tokens_with_context
from lexitally.plans.corpus import read_corpus_lines
from lexitally.sources.tables import read_table
from lexitally.sources.workspace import materialize

_LINE_KEY = ["file_id", "byte_offset"]


def find_phrases(
    lines: DataFrame, searches: DataFrame, block_bits: int = 20
) -> DataFrame:
    """Return (search_id, file_id, n_matches, first_offset) for each (search_id, terms) row.

    Each line is searched within its partition, both for full matches and for partial matches cut
    off by a line boundary. Partial matches that imply the same start position in a file and add up
    to the phrase length form a multi-line match. The text itself is never shuffled.
    """
    line_matches = materialize(_match_within_lines(lines, searches).distinct())
    is_full_match = F.col("n_found") == F.col("phrase_length")
    phrase_start = F.col("tokens_before") + F.col("pos") - F.col("nth")
    multiline_matches = (
        line_matches.filter(~is_full_match)
        .join(_compute_token_offsets(lines, block_bits), _LINE_KEY)
        .groupBy("search_id", "file_id", "phrase_length", phrase_start.alias("start"))
        .agg(
            F.sum("n_found").alias("n_found"), F.min("byte_offset").alias("byte_offset")
        )
    )
    return (
        line_matches.unionByName(multiline_matches, allowMissingColumns=True)
        .filter(is_full_match)
        .groupBy("search_id", "file_id")
        .agg(
            F.count("*").alias("n_matches"), F.min("byte_offset").alias("first_offset")
        )
    )


def _match_within_lines(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Find where a line from token ``pos`` matches a phrase from token ``nth`` until either ends."""
    n_tokens, pos = F.size("tokens"), F.col("pos")
    phrase_suffixes = explode_tokens_with_context(
        searches, text.tokens("terms"), ["search_id"]
    ).select(
        "search_id",
        "token",
        pos.alias("nth"),
        n_tokens.alias("phrase_length"),
        F.slice("tokens", pos + 1, n_tokens).alias("expected"),
    )
    max_phrase_length = scalar_aggregate(phrase_suffixes, F.max("phrase_length"))
    token_windows = explode_tokens_with_context(
        lines, text.tokens("line"), _LINE_KEY
    ).select(
        *_LINE_KEY,
        "pos",
        "token",
        F.slice("tokens", pos + 1, max_phrase_length).alias("upcoming"),
    )
    n_found = F.least(F.size("upcoming"), F.size("expected"))
    return (
        join_lookup(token_windows, phrase_suffixes, "token")
        .filter((F.col("nth") == 0) | (pos == 0))
        .filter(F.slice("upcoming", 1, n_found) == F.slice("expected", 1, n_found))
        .select(
            "search_id",
            *_LINE_KEY,
            "pos",
            "nth",
            "phrase_length",
            n_found.alias("n_found"),
        )
    )


def _compute_token_offsets(lines: DataFrame, block_bits: int) -> DataFrame:
    """Return (file_id, byte_offset, tokens_before), the token offset of each line in its file.

    The prefix sum is computed within blocks of ``2 ** block_bits`` bytes and then across blocks, so
    a very large file is spread over many tasks.
    """
    lengths = lines.select(
        *_LINE_KEY, arrays.size_or_zero(text.tokens("line")).alias("length")
    ).distinct()
    lengths = materialize(lengths).withColumn(
        "block", F.shiftright("byte_offset", block_bits)
    )
    block_key = ["file_id", "block"]
    block_sizes = lengths.groupBy(*block_key).agg(F.sum("length").alias("length"))
    block_starts = block_sizes.select(
        *block_key,
        exclusive_running_total("length", ["file_id"], ["block"]).alias("start"),
    )
    token_offset = F.col("start") + exclusive_running_total(
        "length", block_key, ["byte_offset"]
    )
    return lengths.join(block_starts, block_key).select(
        *_LINE_KEY, token_offset.alias("tokens_before")
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact matches of each saved search in each file of the corpus."""
    searches = read_table(spark, data_dir, "saved_searches")
    return find_phrases(read_corpus_lines(spark, data_dir), searches)
