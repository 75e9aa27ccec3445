"""Line length statistics, which indicate whether per-line pre-aggregation is worthwhile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions import arrays, text
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import running_total
from lexitally.plans.corpus import read_corpus_lines, read_file_sources


def compute_length_quantiles(
    lines: DataFrame, sources: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each source's line count and its maximum and percentile line lengths in tokens.

    Lengths are small integers, and T tokens yield at most sqrt(2T) + 1 distinct lengths. A
    histogram is therefore as compact as a quantile sketch, cheaper to build, and exact.
    """
    lengths = lines.select(
        "file_id", arrays.size_or_zero(text.tokens("line")).alias("length")
    )
    lengths_with_source = join_lookup(lengths, sources, "file_id", "left")
    histogram = lengths_with_source.groupBy("source", "length").agg(
        F.count("*").alias("n")
    )
    cumulative = histogram.withColumns(
        {
            "up_to": running_total("n", ["source"], ["length"]),
            "total": F.sum("n").over(Window.partitionBy("source")),
        }
    )
    quantiles = (
        F.min(
            F.when(F.col("up_to") * 100 >= F.col("total") * p, F.col("length"))
        ).alias(f"p{p}")
        for p in percentiles
    )
    return cumulative.groupBy("source").agg(
        F.sum("n").alias("n_lines"), F.max("length").alias("max_tokens"), *quantiles
    )


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentile and maximum line lengths for each source in the corpus."""
    lines = read_corpus_lines(spark, data_dir)
    sources = read_file_sources(spark, data_dir)
    return compute_length_quantiles(lines, sources)
