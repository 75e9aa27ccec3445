"""Reports built from per-file word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import most_frequent, coalesce_zero, scalar_aggregate
from lexitally.operators.counts import count_words, count_shards_with_sizes
from lexitally.operators.joins import join_lookup
from lexitally.plans.corpus import (
    read_corpus_lines,
    count_words_per_file,
    explode_words_with_attributes,
)
from lexitally.sources.tables import read_table
from lexitally.sources.workspace import materialize


def profile_files(lines: DataFrame) -> DataFrame:
    """Return each file's line, token, word, distinct-word and singleton counts, and its entropy."""
    occurrences = F.when(F.col("word").isNotNull(), F.col("cnt"))
    total = F.sum(occurrences)
    n_words = F.count("word")
    # The sum of p * log2(1/p), rearranged so that the file's total is not needed beforehand.
    entropy = F.log2(total) - F.sum(occurrences * F.log2(occurrences)) / total
    return (
        count_shards_with_sizes(lines, "line", ["file_id"])
        .groupBy("file_id")
        .agg(
            F.sum(F.when(F.col("word").isNull(), F.col("cnt"))).alias("n_lines"),
            F.sum("n_tokens").alias("n_tokens"),
            coalesce_zero(total).alias("cnt"),
            n_words.alias("n_words"),
            F.count_if(occurrences == 1).alias("n_once"),
            F.when(n_words == 1, 0.0).otherwise(entropy).alias("entropy"),
        )
    )


def file_vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size and lexical diversity statistics for each file in the corpus."""
    return profile_files(read_corpus_lines(spark, data_dir))


def compute_dispersion(word_counts: DataFrame) -> DataFrame:
    """Compute each word's dispersion across files as Gries's deviation of proportions (DP).

    DP is half the sum of absolute differences between each file's share of the word and its share
    of all words. Positive and negative differences balance, so it equals the sum of the positive
    ones, and files that do not contain the word can be skipped.
    """
    word_counts = materialize(word_counts)
    file_totals = word_counts.groupBy("file_id").agg(
        F.sum("cnt").alias("file_cnt"), F.count("*").alias("n_words")
    )
    word_totals = word_counts.groupBy("word").agg(
        F.sum("cnt").alias("word_cnt"), F.count("*").alias("n_files")
    )
    joined = join_lookup(word_counts, file_totals, "file_id", rows_per_key="n_words")
    joined = join_lookup(joined, word_totals, "word", rows_per_key="n_files")
    deviation = F.col("cnt") / F.col("word_cnt") - F.col("file_cnt") / scalar_aggregate(
        word_counts, F.sum("cnt")
    )
    return (
        joined.withColumn("surplus", F.greatest(deviation, F.lit(0.0)))
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.count("*").alias("n_files"),
            F.max("cnt").alias("top_file_cnt"),
            F.sum("surplus").alias("unevenness"),
        )
    )


def word_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how unevenly each word is distributed across the files in the corpus."""
    return compute_dispersion(count_words_per_file(read_corpus_lines(spark, data_dir)))


def roll_up_folders(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return file, word and distinct-word counts and the top word for each folder's subtree."""
    file_folders = files.filter(F.col("path").contains("/")).select(
        "file_id",
        F.regexp_extract("path", r"(?s)\A.*/", 0).alias("home"),
        F.regexp_count("path", F.lit("/")).alias("depth"),
    )
    file_counts = (
        _explode_ancestors(file_folders)
        .groupBy("folder")
        .agg(F.count("*").alias("n_files"))
    )
    # Pre-aggregate by parent folder so that only the counts are replicated to each ancestor.
    word_counts = count_words(
        explode_words_with_attributes(lines, file_folders), ["home", "depth"]
    )
    word_stats = (
        _explode_ancestors(word_counts)
        .groupBy("folder", "word")
        .agg(F.sum("cnt").alias("cnt"))
        .groupBy("folder")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.count("*").alias("n_words"),
            most_frequent("word").alias("top_word"),
        )
    )
    return file_counts.join(word_stats, "folder", "left").fillna(0, ["cnt", "n_words"])


def _explode_ancestors(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``folder`` from the root down to ``home``."""
    levels = df.withColumn("level", F.explode(F.sequence(F.lit(1), "depth")))
    return levels.withColumn(
        "folder", F.expr("concat(substring_index(home, '/', level), '/')")
    )


def folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the corpus word counts along the folder hierarchy."""
    return roll_up_folders(
        read_corpus_lines(spark, data_dir), read_table(spark, data_dir, "text_files")
    )
