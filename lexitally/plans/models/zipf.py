"""Fit Zipf's law by linear regression of log frequency on log rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.ordering import running_total
from lexitally.plans.corpus import corpus_source_counts


def fit_power_law(word_counts: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Return the least-squares fit for each source as (source, n_words, slope, intercept, r2).

    The fit is null when all counts in a source are equal.

    Words with the same count are interchangeable, so the vocabulary is never sorted. Each distinct
    count covers a range of ranks, and a source with T occurrences has at most sqrt(2T) distinct
    counts. The ranges are distributed across tasks in chunks of ``chunk_size`` ranks.
    """
    count_histogram = word_counts.groupBy("source", "cnt").agg(
        F.count("*").alias("n_words")
    )
    last_rank = F.col("last_rank")
    start = F.col("start")
    ranks = (
        count_histogram.withColumn(
            "last_rank", running_total("n_words", ["source"], [F.desc("cnt")])
        )
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    last_rank - F.col("n_words") + 1, last_rank, F.lit(chunk_size)
                )
            ),
        )
        .repartition(
            word_counts.sparkSession.sparkContext.defaultParallelism, "source", "start"
        )
        .withColumn(
            "rank",
            F.explode(F.sequence(start, F.least(start + (chunk_size - 1), last_rank))),
        )
    )
    y, x = F.ln("cnt"), F.ln("rank")
    moments = ranks.groupBy("source").agg(
        F.count("*").alias("n_words"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.var_pop(x).alias("var_x"),
        F.var_pop(y).alias("var_y"),
        F.when(F.min("cnt") < F.max("cnt"), F.covar_pop(x, y)).alias("covariance"),
    )
    slope = F.try_divide("covariance", "var_x")
    return moments.select(
        "source",
        "n_words",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        (slope * F.try_divide("covariance", "var_y")).alias("r2"),
    )


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to the word frequencies of each source in the corpus."""
    return fit_power_law(corpus_source_counts(spark, data_dir))
