"""Partial word counts by line, shard or table, and their merged totals."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.operators import counts
from lexitally.operators.tokens import extract_words, with_bucket
from lexitally.plans.corpus import read_corpus_lines, count_words_per_file
from lexitally.sources.tables import read_documents, read_table
from lexitally.sources.workspace import new_scratch_path


def line_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts per document line as (doc_id, line_no, word, cnt)."""
    return counts.tally_per_line(read_documents(spark, data_dir), "text", ["doc_id"])


def source_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts per document source as (source, word, cnt)."""
    return counts.tally_per_shard(read_documents(spark, data_dir), "text", ["source"])


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the per-line document counts and per-file corpus counts into (word, cnt)."""
    file_counts = count_words_per_file(read_corpus_lines(spark, data_dir))
    return counts.merge_counts(line_tally(spark, data_dir), file_counts)


def merge_submitted_counts(shard_counts: DataFrame, quarantine_path: str) -> DataFrame:
    """Aggregate upstream (shard_id, word, cnt) rows into (word, cnt, n_shards, bucket).

    Rows that lack a word or a positive count are written to ``quarantine_path`` with the reason.
    A negative count usually indicates a 32-bit overflow in the producer.
    """
    rejection_reason = F.when(F.coalesce("word", F.lit("")) == "", "no word").when(
        F.coalesce("cnt", F.lit(0)) < 1, "no positive count"
    )
    flagged = shard_counts.withColumn("reason", rejection_reason)
    flagged.filter(F.col("reason").isNotNull()).write.parquet(quarantine_path)
    totals = (
        flagged.filter(F.col("reason").isNull())
        .groupBy("word")
        .agg(F.sum("cnt").alias("cnt"), F.count_distinct("shard_id").alias("n_shards"))
    )
    return with_bucket(totals)


def merge_shard_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the shard counts from upstream producers into 64-bit totals."""
    shard_counts = read_table(spark, data_dir, "shard_tallies")
    return merge_submitted_counts(shard_counts, new_scratch_path(spark, "quarantine"))


def count_words_per_input(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return (word, bucket, <name>_cnt..., cnt) for named single-column DataFrames, in one shuffle."""
    tagged_dfs = (
        df.toDF("text").withColumn("origin", F.lit(origin))
        for origin, df in enumerate(inputs.values())
    )
    count_cols = [f"{name}_cnt" for name in inputs]
    totals = (
        extract_words(reduce(DataFrame.union, tagged_dfs), "text")
        .groupBy("word")
        .agg(
            *(
                F.count_if(F.col("origin") == i).alias(col_name)
                for i, col_name in enumerate(count_cols)
            ),
            F.count("*").alias("cnt"),
        )
    )
    return totals.select(
        "word", text.letter_bucket("word").alias("bucket"), *count_cols, "cnt"
    )


def cross_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the corpus, documents and conversations, per table and in total."""
    return count_words_per_input(
        {
            "lines": read_corpus_lines(spark, data_dir).select("line"),
            "documents": read_documents(spark, data_dir).select("text"),
            "conversations": read_table(spark, data_dir, "conversations").select(
                "text"
            ),
        }
    )


def volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corpus row counts after filtering and after each level of aggregation."""
    return counts.count_stats(read_corpus_lines(spark, data_dir), "line", ["file_id"])
