"""Recursive word count over a directory tree, with a per-directory breakdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.letters import DEFAULT_LETTERS
from lexitally.operators.counts import merge_counts, tally_per_shard
from lexitally.operators.joins import join_lookup
from lexitally.sources.count_files import new_output, read_counts, write_letter_files
from lexitally.sources.filesystem import Location, escape_glob
from lexitally.sources.text_files import read_lines, percent_decode
from lexitally.sources.workspace import materialize

_SCHEME_AND_HOST = r"^[^/]*(//[^/]*)?"


def count_tree(
    spark: SparkSession,
    root_path: str,
    output_path: str,
    letters: str = DEFAULT_LETTERS,
) -> DataFrame:
    """Write the word counts of all files under ``root_path``.

    Returns (folder, word, cnt, total_cnt). ``folder`` is relative to ``root_path`` and its counts
    exclude subdirectories. ``total_cnt`` is read back from the output files.
    """
    root = Location(spark, root_path)
    with new_output(spark, output_path) as output:
        file_path = percent_decode(F.regexp_replace("file", _SCHEME_AND_HOST, ""))
        relative_path = F.substr(file_path, F.lit(len(root.path.rstrip("/")) + 2))
        folder = F.regexp_replace(relative_path, r"(^|/)[^/]*+\z", "")
        # Aggregate by file first, so each path is parsed once per word rather than once per line.
        lines = read_lines(spark, root.pattern, recursive=True)
        file_counts = tally_per_shard(lines, "line", ["file"], letters).withColumn(
            "folder", folder
        )
        folder_counts = materialize(
            file_counts.groupBy("folder", "word").agg(F.sum("cnt").alias("cnt"))
        )
        write_letter_files(merge_counts(folder_counts), output, letters)
    totals = read_counts(spark, escape_glob(output_path))
    joined = join_lookup(
        folder_counts, totals.select("word", F.col("cnt").alias("total_cnt")), "word"
    )
    return joined.select("folder", "word", "cnt", "total_cnt")
