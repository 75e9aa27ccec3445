"""Daily vocabulary growth and trending words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.numbers import coalesce_zero
from lexitally.functions.times import utc_day
from lexitally.operators.counts import count_words, tally_per_shard
from lexitally.operators.ordering import running_total, top_per_group
from lexitally.plans.corpus import (
    read_corpus_lines,
    get_load_dates,
    explode_words_with_attributes,
)
from lexitally.sources.tables import read_table


def compute_daily_growth(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return occurrences, distinct words, new words and running totals for each load date."""
    load_dates = get_load_dates(files)
    daily_counts = count_words(
        explode_words_with_attributes(lines, load_dates), ["day"]
    )
    # Both windows below have at most one row per calendar day in each partition.
    is_new = F.col("day") == F.min("day").over(Window.partitionBy("word"))
    totals = (
        daily_counts.withColumn("is_new", is_new)
        .groupBy("day")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.count("*").alias("n_words"),
            F.count_if("is_new").alias("new_words"),
        )
    )
    filled_totals = (
        load_dates.select("day").distinct().join(totals, "day", "left").fillna(0)
    )
    return filled_totals.withColumns(
        {
            "running_cnt": running_total("cnt", [], ["day"]),
            "running_words": running_total("new_words", [], ["day"]),
        }
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the growth of the corpus vocabulary by load date."""
    return compute_daily_growth(
        read_corpus_lines(spark, data_dir), read_table(spark, data_dir, "text_files")
    )


def find_trending_words(
    feed: DataFrame, k: int = 10, lookback_days: int = 7
) -> DataFrame:
    """Return each day's top ``k`` words by ratio of count to daily mean over ``lookback_days``.

    Add-one smoothing is applied to both terms, so a word seen for the first time has a finite score.
    """
    timestamped = feed.filter(F.col("written_at").isNotNull())
    messages = timestamped.select(
        "message_id", utc_day("written_at").alias("day"), "line"
    ).distinct()
    # A word has at most one row per calendar day, so frequent words do not skew the window.
    lookback_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    scored = (
        tally_per_shard(messages, "line", ["day"])
        .withColumn("prior_cnt", coalesce_zero(F.sum("cnt").over(lookback_window)))
        .withColumn(
            "score",
            lookback_days * (F.col("cnt") + 1) / (F.col("prior_cnt") + lookback_days),
        )
    )
    top_words = top_per_group(scored, ["day"], [F.desc("score"), "word"], k)
    return top_words.select("day", "word", "rank", "cnt", "prior_cnt", "score")


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top 10 trending words per day, relative to the previous 7 days."""
    return find_trending_words(read_table(spark, data_dir, "line_feed"))
