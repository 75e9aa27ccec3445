"""Estimate distinct word counts with HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.times import utc_day
from lexitally.operators.tokens import extract_words, with_bucket
from lexitally.plans.corpus import corpus_words_by_source
from lexitally.sources.tables import read_table
from lexitally.sources.workspace import new_scratch_path, write_table

# 2**15 registers: at most 32 KiB per sketch, for a standard error of 0.6%.
_REGISTER_BITS = 15


def _word_sketch() -> Column:
    return F.hll_sketch_agg(F.xxhash64("word"), _REGISTER_BITS)


def estimate_vocabularies(words: DataFrame) -> DataFrame:
    """Count occurrences and estimate distinct words by source and letter, shuffling only sketches."""
    return (
        with_bucket(words)
        .groupBy("source", "bucket")
        .agg(
            F.count("*").alias("cnt"),
            F.hll_sketch_estimate(_word_sketch()).alias("est_words"),
        )
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct words (output lines) per letter for each source in the corpus."""
    return estimate_vocabularies(corpus_words_by_source(spark, data_dir))


def build_daily_sketches(feed: DataFrame) -> DataFrame:
    """Return (day, sketch) for the words written each day. Redelivered messages have no effect."""
    timestamped = feed.filter(F.col("written_at").isNotNull())
    words = extract_words(
        timestamped.select(utc_day("written_at").alias("day"), "line"), "line"
    )
    return words.groupBy("day").agg(_word_sketch().alias("sketch"))


def estimate_rolling_distinct_words(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct word counts from daily sketches."""
    day_window = Window.orderBy(F.unix_date("day"))

    def estimate_since(start_offset: int) -> Column:
        merged = F.hll_union_agg("sketch").over(
            day_window.rangeBetween(start_offset, Window.currentRow)
        )
        return F.hll_sketch_estimate(merged)

    return sketches.select(
        "day",
        F.hll_sketch_estimate("sketch").alias("est_day"),
        estimate_since(-6).alias("est_week"),
        estimate_since(Window.unboundedPreceding).alias("est_total"),
    )


def approx_rolling_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of the feed and estimate its rolling vocabulary size from them alone."""
    sketches = build_daily_sketches(read_table(spark, data_dir, "line_feed"))
    return estimate_rolling_distinct_words(
        write_table(sketches, new_scratch_path(spark, "daily-sketches"))
    )
