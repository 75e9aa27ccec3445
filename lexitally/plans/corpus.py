"""Shared views of the input tables, used by multiple reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.functions.numbers import scalar_aggregate
from lexitally.functions.times import utc_day
from lexitally.operators.counts import count_words, tally_per_shard, word_counts
from lexitally.operators.joins import join_lookup
from lexitally.operators.tokens import extract_words, tokenize
from lexitally.sources.sizes import fits_broadcast
from lexitally.sources.tables import read_table


def read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus as (file_id, byte_offset, line), including duplicates from repeated loads."""
    return read_table(spark, data_dir, "text_lines")


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (word, cnt) for the whole corpus."""
    return word_counts(read_corpus_lines(spark, data_dir), "line")


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (word, cnt) for every token in the corpus, without filtering by initial."""
    return count_words(tokenize(read_corpus_lines(spark, data_dir), "line"))


def read_file_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (file_id, source) from the ``text_files`` table."""
    return read_table(spark, data_dir, "text_files").select("file_id", "source")


def corpus_words_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (file_id, source, word) per occurrence; source is null for files not in ``text_files``."""
    return explode_words_with_attributes(
        read_corpus_lines(spark, data_dir), read_file_sources(spark, data_dir), "left"
    )


def corpus_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (source, word, cnt) for the whole corpus."""
    return count_words(corpus_words_by_source(spark, data_dir), ["source"])


def explode_words_with_attributes(
    lines: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one row per ``word`` occurrence, joined to ``attributes`` on ``file_id``."""
    lines = lines.select("file_id", "line")
    if not fits_broadcast(attributes):
        # The join will shuffle the lines, so keep only their words to reduce the shuffle size.
        lines = lines.withColumn("line", F.array_join(text.words("line"), " "))
    return extract_words(join_lookup(lines, attributes, "file_id", how), "line")


def count_words_per_file(lines: DataFrame) -> DataFrame:
    """Return per-file word counts as (file_id, word, cnt)."""
    return tally_per_shard(lines, "line", ["file_id"])


def compute_document_frequencies(file_counts: DataFrame) -> DataFrame:
    """Return (word, n_files), the number of files containing each word, from per-file counts."""
    return file_counts.groupBy("word").agg(F.count("*").alias("n_files"))


def count_distinct_files(lines: DataFrame) -> Column:
    """Count the distinct files in ``lines``, including files that contain no words."""
    return scalar_aggregate(lines, F.count_distinct("file_id"))


def get_load_dates(files: DataFrame) -> DataFrame:
    """Return (file_id, day) with the UTC load date of each file."""
    return files.select("file_id", utc_day("loaded_at").alias("day"))


def word_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Return the distinct entries of a manually maintained list as ``word``, without normalization."""
    word_lists = read_table(spark, data_dir, "word_lists")
    entries = word_lists.filter(
        (F.col("list_name") == list_name) & F.col("entry").isNotNull()
    )
    return entries.select(F.col("entry").alias("word")).distinct()
