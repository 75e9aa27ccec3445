"""Level-wise frequent itemset mining over the words in each line.

Each line is first reduced to a basket of its frequent words, in ascending order of support. It is
then expanded into one *projection* per frequent itemset it contains: ``prefix`` is the itemset, and
``rest`` holds its candidate extensions, the words that also extend the prefix without its last
word. The cost of a line therefore depends on the frequent itemsets it contains rather than on all
of its subsets (Agarwal, Aggarwal and Prasad, 2001).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import arrays, text
from lexitally.operators.joins import join_lookup
from lexitally.plans.corpus import read_corpus_lines
from lexitally.sources.workspace import materialize


def find_frequent_itemsets(
    lines: DataFrame, min_support: int, max_size: int = 4
) -> DataFrame:
    """Return (words, n_words, support) for frequent itemsets of 2 to ``max_size`` words.

    An itemset is frequent if it occurs in at least ``min_support`` rows.
    """
    baskets = _build_baskets(lines, min_support)
    itemsets_by_level = [_find_frequent_pairs(baskets, min_support)]
    projections = _extend_prefixes(baskets)
    is_extendable = F.size("rest") > 1
    for _ in range(2, max_size):
        pruned = _prune_infrequent(
            projections.filter(is_extendable), itemsets_by_level[-1]
        ).filter(is_extendable)
        projections = _extend_prefixes(materialize(pruned))
        itemsets_by_level.append(_find_frequent_extensions(projections, min_support))
    items = F.sort_array(F.split(F.concat_ws(" ", "prefix", "word"), " "))
    return reduce(DataFrame.union, itemsets_by_level).select(
        F.array_join(items, " ").alias("words"),
        F.size(items).alias("n_words"),
        "support",
    )


def _build_baskets(lines: DataFrame, min_support: int) -> DataFrame:
    """Return (prefix, rest, n_rows) baskets of frequent words, rarest first, with a null prefix."""
    indexed_lines = lines.select(
        F.monotonically_increasing_id().alias("row_id"), "line"
    )
    line_words = indexed_lines.select(
        "row_id", F.explode(F.array_distinct(text.words("line"))).alias("word")
    )
    word_supports = line_words.groupBy("word").agg(F.count("*").alias("support"))
    frequent_words = word_supports.filter(F.col("support") >= min_support)
    return materialize(
        join_lookup(line_words, frequent_words, "word", rows_per_key="support")
        .groupBy("row_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("support", "word")))["word"].alias(
                "rest"
            )
        )
        .filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("prefix", F.lit(None).cast("string"))
    )


def _find_frequent_pairs(baskets: DataFrame, min_support: int) -> DataFrame:
    """Find frequent word pairs without enumerating every pair in the longest lines.

    The longest lines can contribute at most half of ``min_support``, so they only need to be
    checked for candidate pairs that get the remaining support from the shorter lines.
    """
    max_long_rows = min_support // 2
    is_long = F.size("rest") > _get_length_cutoff(baskets, max_long_rows)
    candidates = _find_frequent_extensions(
        _extend_prefixes(baskets.filter(~is_long)), min_support - max_long_rows
    )
    long_line_pairs = _prune_infrequent(
        _extend_prefixes(baskets.filter(is_long)), candidates
    )
    short_line_pairs = candidates.select("prefix", F.array("word"), "support")
    return _find_frequent_extensions(
        long_line_pairs.union(short_line_pairs), min_support
    )


def _get_length_cutoff(baskets: DataFrame, row_budget: int) -> int:
    """Return the smallest basket length that at most ``row_budget`` rows exceed.

    The histogram is safe to collect: T words yield at most sqrt(2T) distinct lengths.
    """
    histogram = baskets.groupBy(F.size("rest")).agg(F.sum("n_rows")).collect()
    for length, row_count in sorted(histogram, reverse=True):
        row_budget -= row_count
        if row_budget < 0:
            return length
    return 0


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend each prefix with each word in ``rest``, keeping the later words as the new ``rest``."""
    exploded = projections.select("*", F.posexplode("rest").alias("nth", "word"))
    return exploded.filter(F.col("nth") + 1 < F.size("rest")).select(
        F.concat_ws(" ", "prefix", "word").alias("prefix"),
        F.slice("rest", F.col("nth") + 2, F.size("rest")).alias("rest"),
        "n_rows",
    )


def _find_frequent_extensions(projections: DataFrame, min_support: int) -> DataFrame:
    """Return (prefix, word, support) for the extensions found in at least ``min_support`` rows."""
    return materialize(
        projections.select("prefix", F.explode("rest").alias("word"), "n_rows")
        .groupBy("prefix", "word")
        .agg(F.sum("n_rows").alias("support"))
        .filter(F.col("support") >= min_support)
    )


def _prune_infrequent(
    projections: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Filter ``rest`` to the words that form a frequent itemset with the row's prefix."""
    extensions = frequent_itemsets.groupBy("prefix").agg(
        F.collect_list("word").alias("extensions")
    )
    pruned_rest = arrays.prevent_inlining(
        F.array_intersect("rest", "extensions")
    ).alias("rest")
    return join_lookup(projections, extensions, "prefix").select(
        "prefix", pruned_rest, "n_rows"
    )


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of two to four words found in at least five lines and 0.02% of all lines."""
    lines = read_corpus_lines(spark, data_dir)
    return find_frequent_itemsets(
        lines, min_support=max(5, math.ceil(lines.count() / 5000))
    )
