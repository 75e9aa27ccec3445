"""Estimate word frequencies using sketches and sampling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import coalesce_zero, scalar_aggregate
from lexitally.letters import DEFAULT_LETTERS
from lexitally.operators.tokens import extract_words, tokenize, with_bucket
from lexitally.plans.corpus import read_corpus_lines, word_list
from lexitally.sources.workspace import materialize, new_scratch_path, write_table

# A count-min sketch with 3 rows of 2**17 cells overestimates by more than 0.01% of the total
# token count with a probability below 0.05% (Cormode and Muthukrishnan, 2005).
_SKETCH_ROWS = 3
_SKETCH_BITS = 17
# Roughly the square root of the number of tasks in the largest scans.
_MERGING_TASKS = 1024


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return (word, est_cnt, total) for words with at least ``min_share`` of all occurrences.

    Each task builds a fixed-size frequent-items sketch. To avoid merging them all in one task,
    sketches are first merged in groups, and each group's top-k counts are then summed by word.
    The estimation error is less than a quarter of ``min_share``, so there are no false negatives
    and no word below half of ``min_share`` is reported.
    """
    k, max_items_tracked = (F.lit(math.ceil(factor / min_share)) for factor in (8, 40))
    top_k = F.call_function("approx_top_k", "word", k, max_items_tracked)
    partial_top_k = materialize(
        extract_words(lines.select("line"), "line")
        .groupBy((F.spark_partition_id() % _MERGING_TASKS).alias("group"))
        .agg(top_k.alias("leaders"), F.count("*").alias("total"))
    )
    return (
        partial_top_k.select(F.inline("leaders").alias("word", "est_cnt"))
        .groupBy("word")
        .agg(F.sum("est_cnt").alias("est_cnt"))
        .withColumn("total", scalar_aggregate(partial_top_k, F.sum("total")))
        .filter(F.col("est_cnt") / F.col("total") >= 0.75 * min_share)
    )


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that each account for at least 0.1% of the corpus."""
    return find_heavy_hitters(read_corpus_lines(spark, data_dir))


def build_count_min_sketch(lines: DataFrame) -> DataFrame:
    """Build a count-min sketch of all tokens as (cell, cnt). Merge sketches by summing per cell."""
    cells = tokenize(lines.select("line"), "line").select(
        F.explode(_sketch_cells("word")).alias("cell")
    )
    return cells.groupBy("cell").agg(F.count("*").alias("cnt"))


def estimate_word_counts(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Return (word, est_cnt, total), where ``est_cnt`` never undercounts and ``total`` is exact."""
    word_cells = words.select("word", F.explode(_sketch_cells("word")).alias("cell"))
    cells_by_word = word_cells.join(sketch, "cell", "left").groupBy("word")
    # Every token increments exactly one cell in the first row.
    total = scalar_aggregate(
        sketch.filter(F.col("cell") < 2**_SKETCH_BITS), coalesce_zero(F.sum("cnt"))
    )
    return cells_by_word.agg(F.min(coalesce_zero("cnt")).alias("est_cnt")).withColumn(
        "total", total
    )


def _sketch_cells(word_col: str) -> Column:
    """Return a word's cell index in each sketch row, using disjoint bit ranges of one hash."""
    width = 2**_SKETCH_BITS
    cell_indexes = (
        F.shiftright(F.xxhash64(word_col), row * _SKETCH_BITS).bitwiseAND(width - 1)
        + row * width
        for row in range(_SKETCH_ROWS)
    )
    return F.array(*cell_indexes)


def approx_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a count-min sketch of the corpus and use it to estimate each lexicon entry's count."""
    sketch = build_count_min_sketch(read_corpus_lines(spark, data_dir))
    stored_sketch = write_table(sketch, new_scratch_path(spark, "count-sketch"))
    estimates = estimate_word_counts(
        stored_sketch, word_list(spark, data_dir, "lexicon")
    )
    return estimates.withColumnRenamed("word", "entry")


def estimate_letter_totals(
    lines: DataFrame, sample_modulus: int = 10, seed: int = 0
) -> DataFrame:
    """Return (bucket, sample_cnt, est_cnt) for every letter, sampling 1 in ``sample_modulus`` lines.

    Lines are sampled by a hash of their key, so row order and retries do not affect the sample.
    """
    is_sampled = (
        F.pmod(F.xxhash64("file_id", "byte_offset", F.lit(seed)), F.lit(sample_modulus))
        == 0
    )
    words = with_bucket(extract_words(lines.filter(is_sampled).distinct(), "line"))
    totals = words.groupBy("bucket").agg(F.count("*").alias("sample_cnt"))
    letter_ids = lines.sparkSession.range(len(DEFAULT_LETTERS), numPartitions=1)
    buckets = letter_ids.select(F.col("id").cast("int").alias("bucket"))
    filled_totals = buckets.join(totals, "bucket", "left").fillna(0)
    return filled_totals.withColumn("est_cnt", F.col("sample_cnt") * sample_modulus)


def sampled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the count job's total for each letter from a 10% sample of the corpus."""
    return estimate_letter_totals(read_corpus_lines(spark, data_dir))
