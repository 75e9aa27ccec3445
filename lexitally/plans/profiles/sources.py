"""Reports that describe and compare the sources of a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.numbers import scalar_aggregate, rounded_sort_key, to_decimal
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import top_per_group
from lexitally.operators.tokens import with_bucket
from lexitally.plans.corpus import corpus_source_counts, corpus_words_by_source
from lexitally.sources.workspace import materialize
from lexitally.tasks.matrices import column_products

# The levels of the cube, indexed by (source is rolled up) * 2 + (letter is rolled up).
_GROUPING_LEVELS = ["source_letter", "source", "letter", "total"]


def cube_by_source_and_letter(words: DataFrame) -> DataFrame:
    """Count occurrences, distinct words and distinct files by source, letter, both and overall.

    A plain cube with two distinct counts would expand every input row twelve times. Instead, the
    input is pre-aggregated by word and by file within each cell, and only those rows are rolled up.
    """
    dimensions = ["source", "bucket"]
    pre_aggregated = (
        with_bucket(words)
        .groupingSets(
            [[*dimensions, "word"], [*dimensions, "file_id"]],
            *dimensions,
            "word",
            "file_id",
        )
        .agg(F.count("*").alias("cnt"))
    )
    distinct_cols = ["word", "file_id"]
    level = F.grouping("source") * 2 + F.grouping("bucket")
    grouping_sets = [
        [*keys, *distinct_cols] for keys in (dimensions, ["source"], ["bucket"], [])
    ]
    return (
        pre_aggregated.groupingSets(grouping_sets, *dimensions, *distinct_cols)
        .agg(level.alias("level"), F.sum("cnt").alias("cnt"))
        .groupBy("level", *dimensions)
        .agg(
            F.sum(F.when(F.col("word").isNotNull(), F.col("cnt"))).alias("cnt"),
            F.count("word").alias("n_words"),
            F.count("file_id").alias("n_files"),
        )
        .withColumn("level", F.get(F.lit(_GROUPING_LEVELS), "level"))
    )


def source_letter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus counts by source and letter, with subtotals and the grand total."""
    return cube_by_source_and_letter(corpus_words_by_source(spark, data_dir))


def find_source_keywords(word_counts: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most overrepresented words in each source, by Dunning's log-likelihood."""
    word_counts = materialize(word_counts)
    source_totals = word_counts.groupBy("source").agg(
        F.sum("cnt").alias("source_cnt"), F.count("*").alias("n_words")
    )
    # Window partitions stay small because a word has at most one row per source.
    with_totals = word_counts.withColumn(
        "word_cnt", F.sum("cnt").over(Window.partitionBy("word"))
    )
    joined = join_lookup(
        with_totals, source_totals, "source", rows_per_key="n_words", match_nulls=True
    )
    joined = joined.withColumns(
        {
            "total": scalar_aggregate(word_counts, F.sum("cnt")),
            "other_cnt": F.col("word_cnt") - F.col("cnt"),
        }
    )

    def deviance(observed_col: str, subcorpus_cnt: Column) -> Column:
        expected = F.col("word_cnt") * (subcorpus_cnt / F.col("total"))
        term = 2 * F.col(observed_col) * F.ln(F.col(observed_col) / expected)
        return F.when(F.col(observed_col) > 0, term).otherwise(0.0)

    source_cnt = F.col("source_cnt")
    score = deviance("cnt", source_cnt) + deviance(
        "other_cnt", F.col("total") - source_cnt
    )
    is_overrepresented = to_decimal("cnt") * to_decimal("total") > to_decimal(
        "word_cnt"
    ) * to_decimal("source_cnt")
    scored = joined.filter(is_overrepresented).withColumn("score", score)
    top_words = top_per_group(
        scored, ["source"], [rounded_sort_key("score").desc(), "word"], k
    )
    return top_words.select("source", "word", "rank", "cnt", "other_cnt", "score")


def source_keyness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty words that best distinguish each source from the rest of the corpus."""
    return find_source_keywords(corpus_source_counts(spark, data_dir))


def compare_sources(word_counts: DataFrame) -> DataFrame:
    """Return shared and exclusive word counts, Jaccard index and cosine for each pair of sources.

    Null sources are ignored. The counts form a word-by-source matrix, and all metrics derive from
    its Gram matrix (its transpose times itself). Each task computes the product for its own words,
    so it emits only partial sums of the output rows rather than source pairs for every word.
    """
    word_counts = materialize(word_counts.filter(F.col("source").isNotNull()))
    source_stats = word_counts.groupBy("source").agg(
        F.count("*").alias("n_words"), F.sqrt(F.sum(F.pow("cnt", 2))).alias("norm")
    )
    # Real words are never empty, so a zero-count "" sentinel makes every source pair co-occur once.
    sentinel_rows = source_stats.select(
        "source", F.lit("").alias("word"), F.lit(0).alias("cnt")
    )
    shared_words = (
        word_counts.unionByName(sentinel_rows)
        .groupBy("word")
        .agg(
            F.collect_list(F.struct("source", F.col("cnt").cast("double"))).alias(
                "cells"
            )
        )
        .filter(F.size("cells") > 1)
    )
    pairs = (
        shared_words.select("cells")
        .mapInArrow(
            column_products, "a string, b string, n_rows bigint, product double"
        )
        .groupBy(F.col("a").alias("source_a"), F.col("b").alias("source_b"))
        .agg((F.sum("n_rows") - 1).alias("n_shared"), F.sum("product").alias("product"))
        .join(source_stats.toDF("source_a", "n_a", "norm_a"), "source_a")
        .join(source_stats.toDF("source_b", "n_b", "norm_b"), "source_b")
    )
    n_shared = F.col("n_shared")
    return pairs.select(
        "source_a",
        "source_b",
        "n_shared",
        (F.col("n_a") - n_shared).alias("n_only_a"),
        (F.col("n_b") - n_shared).alias("n_only_b"),
        (n_shared / (F.col("n_a") + F.col("n_b") - n_shared)).alias("jaccard"),
        (F.col("product") / (F.col("norm_a") * F.col("norm_b"))).alias("cosine"),
    )


def source_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources in the corpus by vocabulary overlap and word frequency."""
    return compare_sources(corpus_source_counts(spark, data_dir))
