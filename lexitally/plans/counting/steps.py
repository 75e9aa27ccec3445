"""Intermediate results of each step of the count job, for inspection or reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.functions.numbers import scalar_aggregate
from lexitally.operators import counts, layout, tokens
from lexitally.operators.ordering import add_index_from_slices, materialize_slices
from lexitally.plans.corpus import (
    read_corpus_lines,
    corpus_token_counts,
    corpus_word_counts,
)
from lexitally.sources.tables import read_documents


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (doc_id, word) for every token in every document."""
    return tokens.tokenize(
        read_documents(spark, data_dir).select("doc_id", "text"), "text"
    )


def filter_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (doc_id, word) for the document tokens that start with a letter from m to q."""
    return tokens.filter_by_initial(tokenize(spark, data_dir))


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (word, cnt) across all documents."""
    return counts.word_counts(read_documents(spark, data_dir), "text")


def word_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token in the corpus with its lowercase initial."""
    vocabulary = corpus_token_counts(spark, data_dir)
    return vocabulary.select("word", text.initial("word").alias("initial"))


def bucket_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct word in the corpus with its bucket (output file number)."""
    return tokens.with_bucket(corpus_word_counts(spark, data_dir).select("word"))


def partition_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (partition, bucket, word, cnt) after partitioning the words by initial."""
    partitioned = layout.partition_by_initial(corpus_word_counts(spark, data_dir))
    return partitioned.select(
        F.spark_partition_id().alias("partition"), "bucket", "word", "cnt"
    )


def sort_within_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (bucket, word, cnt, pos) with each word's 1-based position in its sorted bucket."""
    partitioned = layout.partition_by_initial(corpus_word_counts(spark, data_dir))
    indexed = add_index_from_slices(
        materialize_slices(layout.sort_within_buckets(partitioned)), ["bucket"], "pos"
    )
    return indexed.select("bucket", "word", "cnt", (F.col("pos") + 1).alias("pos"))


def explode_tokens_with_positions(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and explode them into (file_id, byte_offset, pos, token, bucket)."""
    # Deduplicate before exploding, while each line is still a single row.
    exploded = lines.distinct().select(
        "file_id",
        "byte_offset",
        F.posexplode(text.tokens("line")).alias("pos", "token"),
    )
    return exploded.withColumn("bucket", text.letter_bucket("token"))


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in the corpus with its position and bucket, for filtering and joining."""
    return explode_tokens_with_positions(read_corpus_lines(spark, data_dir))


def summarize_initials(token_counts: DataFrame) -> DataFrame:
    """Return the total, distinct and top token counts and the share of all tokens per initial."""
    by_initial = token_counts.groupBy(text.initial("word").alias("initial")).agg(
        F.sum("cnt").alias("n_tokens"),
        F.count("*").alias("n_distinct"),
        F.max("cnt").alias("top_cnt"),
    )
    return by_initial.select(
        "initial",
        text.letter_bucket("initial").alias("bucket"),
        "n_tokens",
        "n_distinct",
        "top_cnt",
        (F.col("n_tokens") / scalar_aggregate(token_counts, F.sum("cnt"))).alias(
            "share"
        ),
    )


def initial_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus token distribution by initial, which shows skew across per-letter files."""
    return summarize_initials(corpus_token_counts(spark, data_dir))
