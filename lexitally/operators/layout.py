"""Partition word counts by initial letter and sort them in byte order for writing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.letters import DEFAULT_LETTERS


def partition_by_initial(
    counts: DataFrame, letters: str = DEFAULT_LETTERS
) -> DataFrame:
    """Add ``bucket`` and range-partition by (bucket, word).

    Partitions are similar in size, so a common letter spans many of them and a rare one only part
    of one. A word whose initial is not in ``letters`` fails the job.
    """
    no_bucket_error = F.raise_error(
        F.concat_ws(" ", F.lit("No bucket for the word"), "word")
    )
    bucketed = counts.withColumn(
        "bucket", F.coalesce(text.letter_bucket("word", letters), no_bucket_error)
    )
    return bucketed.repartitionByRange("bucket", "word")


def sort_within_buckets(df: DataFrame) -> DataFrame:
    """Sort each partition by bucket, then by word in UTF-8 byte order (uppercase first)."""
    return df.sortWithinPartitions("bucket", "word")
