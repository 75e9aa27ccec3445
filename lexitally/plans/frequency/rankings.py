"""Rank words by frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.functions.numbers import scalar_aggregate
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import (
    ROW_COL,
    SLICE_COL,
    frequency_order,
    running_total,
    sort_into_slices,
    top_per_group,
    exclusive_running_total,
)
from lexitally.operators.tokens import with_bucket
from lexitally.plans.corpus import corpus_source_counts, corpus_word_counts, word_list


def leading_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` words per letter, with their share of that letter's occurrences."""
    bucketed = with_bucket(counts)
    totals = bucketed.groupBy("bucket").agg(F.sum("cnt").alias("total"))
    totals_by_bucket = scalar_aggregate(
        totals, F.map_from_entries(F.collect_list(F.struct("bucket", "total")))
    )
    share = F.col("cnt") / F.element_at(totals_by_bucket, F.col("bucket"))
    top_words = top_per_group(bucketed, ["bucket"], frequency_order(), k)
    return top_words.select("bucket", "word", "rank", "cnt", share.alias("share"))


def top_words_per_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per letter in the corpus."""
    return leading_words(corpus_word_counts(spark, data_dir))


def rank_words(counts: DataFrame) -> DataFrame:
    """Return each word's frequency rank, cumulative count and cumulative share of all occurrences.

    After a parallel sort, words with the same count in a slice form a contiguous tie group, whose
    ranks and running totals are derived from its starting offsets. The window processes only one
    row per tie group, and T occurrences yield at most sqrt(2T) distinct counts.
    """
    sliced = sort_into_slices(counts, frequency_order())
    sort_order = [F.asc(SLICE_COL), F.desc("cnt")]
    tie_groups = sliced.groupBy(SLICE_COL, "cnt").agg(
        F.min(ROW_COL).alias("first_row"),
        F.count("*").alias("n_words"),
        F.sum("cnt").alias("mass"),
    )
    group_offsets = tie_groups.withColumns(
        {
            "words_before": exclusive_running_total("n_words", [], sort_order),
            "mass_before": exclusive_running_total("mass", [], sort_order),
        }
    )
    position_in_group = F.col(ROW_COL) - F.col("first_row") + 1
    running_cnt = F.col("mass_before") + position_in_group * F.col("cnt")
    return sliced.join(group_offsets, [SLICE_COL, "cnt"]).select(
        "word",
        "cnt",
        (F.col("words_before") + position_in_group).alias("rank"),
        running_cnt.alias("running_cnt"),
        (running_cnt / scalar_aggregate(sliced, F.sum("cnt"))).alias("coverage"),
    )


def rank_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete ranked frequency list of the corpus."""
    return rank_words(corpus_word_counts(spark, data_dir))


def compute_frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Return the number of words per letter and count, plus totals at or above that count."""
    histogram = (
        with_bucket(counts).groupBy("bucket", "cnt").agg(F.count("*").alias("n_words"))
    )
    # A letter with T occurrences has at most sqrt(2T) rows here.
    window_args = (["bucket"], [F.desc("cnt")])
    return histogram.withColumns(
        {
            "words_kept": running_total("n_words", *window_args),
            "occurrences_kept": running_total(
                F.col("n_words") * F.col("cnt"), *window_args
            ),
        }
    )


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many words in the corpus occur once, twice and so on."""
    return compute_frequency_spectrum(corpus_word_counts(spark, data_dir))


def remove_stop_words(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``word`` is a stop word, using a case-insensitive match."""
    join_key = text.lower_case("word").alias("folded")
    filtered = join_lookup(
        counts.select("*", join_key), stop_words.select(join_key), "folded", "anti"
    )
    return filtered.drop("folded")


def top_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent words per source, excluding stop words."""
    source_counts = corpus_source_counts(spark, data_dir)
    content_counts = remove_stop_words(
        source_counts, word_list(spark, data_dir, "stop")
    )
    top_words = top_per_group(content_counts, ["source"], frequency_order(), 25)
    return top_words.select("source", "word", "rank", "cnt")


def build_prefix_completions(
    counts: DataFrame, max_length: int = 4, k: int = 5
) -> DataFrame:
    """Return totals and the top ``k`` words for each prefix of up to ``max_length`` characters."""
    lengths = F.explode(
        F.sequence(F.lit(1), F.least(F.length("word"), F.lit(max_length)))
    )
    prefixed = counts.withColumn("length", lengths).select(
        F.left("word", "length").alias("prefix"), "word", "cnt"
    )
    prefix_totals = prefixed.groupBy("prefix").agg(
        F.count("*").alias("n_words"), F.sum("cnt").alias("cnt")
    )
    completions = (
        top_per_group(prefixed, ["prefix"], frequency_order(), k)
        .groupBy("prefix")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias(
                "completions"
            )
        )
    )
    return prefix_totals.join(completions, "prefix")


def prefix_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return autocomplete suggestions for prefixes of one to four characters."""
    return build_prefix_completions(corpus_word_counts(spark, data_dir))
