"""A bigram language model with interpolated Kneser-Ney smoothing, for typing suggestions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.functions.numbers import scalar_aggregate, to_decimal
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import top_per_group
from lexitally.operators.tokens import explode_ngrams
from lexitally.plans.corpus import read_corpus_lines
from lexitally.sources.workspace import materialize

DISCOUNT = Fraction(3, 4)


def predict_next_tokens(
    lines: DataFrame, k: int = 3, discount: Fraction = DISCOUNT
) -> DataFrame:
    """Return (word, next_token, rank, probability) for each word's top ``k`` observed next tokens.

    ``discount`` is subtracted from every bigram count and redistributed over all tokens in
    proportion to their continuation count, the number of distinct tokens that precede them.
    """
    bigram_counts = materialize(
        explode_ngrams(lines, text.tokens("line"), ["word", "next_token"])
        .filter(F.col("next_token").isNotNull())
        .groupBy("word", "next_token")
        .agg(F.count("*").alias("cnt"))
    )
    word_bigrams = bigram_counts.filter(text.is_word("word"))
    context_counts = word_bigrams.groupBy("word").agg(
        F.sum("cnt").alias("word_cnt"), F.count("*").alias("n_followers")
    )
    continuation_counts = bigram_counts.groupBy("next_token").agg(
        F.count("*").alias("n_predecessors")
    )
    joined = join_lookup(
        word_bigrams, continuation_counts, "next_token", rows_per_key="n_predecessors"
    )
    joined = join_lookup(joined, context_counts, "word", rows_per_key="n_followers")
    joined = joined.withColumn("n_pairs", scalar_aggregate(bigram_counts, F.count("*")))

    continuation = F.col("n_followers") * (F.col("n_predecessors") / F.col("n_pairs"))
    probability = (F.col("cnt") + float(discount) * (continuation - 1)) / F.col(
        "word_cnt"
    )
    # Rank by the probability with per-word constants factored out, so that ties compare exactly.
    bigram_term = to_decimal("n_pairs") * to_decimal(
        F.col("cnt") * discount.denominator
    )
    backoff_term = to_decimal("n_predecessors") * to_decimal(
        F.col("n_followers") * discount.numerator
    )
    top_tokens = top_per_group(
        joined, ["word"], [(bigram_term + backoff_term).desc(), "next_token"], k
    )
    return top_tokens.select(
        "word", "next_token", "rank", probability.alias("probability")
    )


def next_token_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most likely next tokens for each word in the corpus."""
    return predict_next_tokens(read_corpus_lines(spark, data_dir))
