"""N-gram counts and windowed word co-occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.operators.cooccurrence import count_word_cooccurrences
from lexitally.operators.tokens import explode_ngrams
from lexitally.plans.corpus import read_corpus_lines


def count_ngrams(
    lines: DataFrame, max_tokens: int = 3, min_count: int = 2
) -> DataFrame:
    """Count the n-grams of 2 to ``max_tokens`` tokens that start with a word.

    N-grams that occur fewer than ``min_count`` times are dropped.
    """
    token_cols = [f"token_{n}" for n in range(max_tokens)]
    concat_args = [part for name in token_cols for part in (F.lit(" "), F.col(name))][
        1:
    ]
    # An n-gram that would run past the end of its line concatenates to null.
    ngrams = F.array(
        *(F.concat(*concat_args[: 2 * n - 1]) for n in range(2, max_tokens + 1))
    )
    counts = (
        explode_ngrams(lines, text.tokens("line"), token_cols)
        .filter(text.is_word(token_cols[0]))
        .select(F.posexplode(ngrams).alias("nth", "phrase"))
        .filter(F.col("phrase").isNotNull())
        .groupBy("phrase", (F.col("nth") + 2).alias("n_tokens"))
        .agg(F.count("*").alias("cnt"))
    )
    frequent_ngrams = counts.filter(F.col("cnt") >= min_count)
    return frequent_ngrams.select(
        "phrase", "n_tokens", text.letter_bucket("phrase").alias("bucket"), "cnt"
    )


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams and trigrams that occur more than once in the corpus."""
    return count_ngrams(read_corpus_lines(spark, data_dir))


def compute_word_associations(
    lines: DataFrame, window_size: int = 5, min_count: int = 3
) -> DataFrame:
    """Return word pairs within ``window_size`` tokens and their ``lift`` (observed / expected)."""
    pairs = count_word_cooccurrences(lines, text.tokens("line"), window_size, min_count)
    return pairs.select(
        F.col("a").alias("word_a"),
        F.col("b").alias("word_b"),
        "cnt",
        (F.col("cnt") / F.col("chance")).alias("lift"),
    )


def word_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurring word pairs in the corpus with their counts and lift."""
    return compute_word_associations(read_corpus_lines(spark, data_dir))
