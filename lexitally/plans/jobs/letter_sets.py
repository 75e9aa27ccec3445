"""Run the count job for multiple letter sets in a single pass over the text."""

from __future__ import annotations

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.letters import bucket_table, get_letter_set_error
from lexitally.operators.joins import join_lookup
from lexitally.operators.layout import sort_within_buckets
from lexitally.plans.corpus import corpus_token_counts
from lexitally.sources.count_files import (
    get_part_file_names,
    new_output,
    read_counts,
    write_bucket_files,
)
from lexitally.sources.tables import create_literal_df, read_table
from lexitally.sources.text_files import percent_decode
from lexitally.sources.workspace import new_scratch_path

logger = logging.getLogger(__name__)

SET_PREFIX = "set-"
REJECTED_DIR = "_rejected"


def get_set_folder(set_name: str) -> str:
    """Return a letter set's output folder name, percent-encoded so that any name is path-safe."""
    return SET_PREFIX + quote(set_name, safe="")


def write_letter_sets(
    token_counts: DataFrame, letter_sets: DataFrame, path: str
) -> list[str]:
    """Write one folder of per-letter files for each valid (set_name, letters) row.

    Invalid sets are logged and written to ``_rejected`` with the reason. Returns the folder names.
    The sets are configuration, one row per output folder, so they are collected to the driver.
    """
    spark = token_counts.sparkSession
    folders, file_names, bucket_mappings, rejected_sets = [], [], [], []
    for set_name, letters in letter_sets.select("set_name", "letters").collect():
        if error := get_letter_set_error(letters):
            logger.warning("Skipping the letter set %r: it %s", set_name, error)
            rejected_sets.append((set_name, letters, error))
            continue
        bucket_mappings += [
            (char, len(file_names) + bucket)
            for char, bucket in bucket_table(letters).items()
        ]
        folders.append(get_set_folder(set_name))
        file_names += [
            f"{folders[-1]}/{name}" for name in get_part_file_names(len(letters))
        ]

    with new_output(spark, path) as output_dir:
        rejected_df = create_literal_df(
            spark, rejected_sets, "set_name string, letters string, problem string"
        )
        rejected_df.coalesce(1).write.json((output_dir / REJECTED_DIR).uri)
        bucketed = join_lookup(
            token_counts.withColumn("first", F.substring("word", 1, 1)),
            create_literal_df(spark, bucket_mappings, "first string, bucket int"),
            "first",
        )
        sorted_counts = sort_within_buckets(
            bucketed.repartitionByRange("bucket", "word")
        )
        write_bucket_files(sorted_counts, output_dir, file_names)
    return folders


def letter_set_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus words for every configured letter set and return the output files' contents."""
    output_path = new_scratch_path(spark, "letter-sets")
    letter_sets = read_table(spark, data_dir, "letter_sets")
    set_folders = write_letter_sets(
        corpus_token_counts(spark, data_dir), letter_sets, output_path
    )
    encoded_set_name = F.regexp_extract("file", f"/{SET_PREFIX}([^/]*)/[^/]+$", 1)
    return read_counts(
        spark, f"{output_path}/{SET_PREFIX}*" if set_folders else output_path
    ).select(
        # Decode twice: the name is encoded once for the folder and again because ``file`` is a URI.
        percent_decode(percent_decode(encoded_set_name)).alias("set_name"),
        "word",
        F.col("file_no").alias("bucket"),
        "cnt",
    )
