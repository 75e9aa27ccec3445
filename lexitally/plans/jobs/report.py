"""Run metrics for the count job: how much data was read, retained, counted and written."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import coalesce_zero, scalar_aggregate
from lexitally.letters import DEFAULT_LETTERS
from lexitally.operators.counts import count_words_with_sizes, summarize_counts
from lexitally.plans.jobs.count import restore_input_folder
from lexitally.sources.count_files import new_output, write_letter_files
from lexitally.sources.listing import filter_input_files, list_input
from lexitally.sources.text_files import read_listed_lines
from lexitally.sources.workspace import materialize, new_scratch_path


def run_with_report(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    letters: str = DEFAULT_LETTERS,
    recursive: bool = False,
) -> DataFrame:
    """Return one row of run metrics for an input path.

    If ``output_path`` is set, the word counts are also written, using the same scan.
    """
    listing = list_input(spark, input_path, recursive)
    with new_output(spark, output_path) if output_path else nullcontext() as output:
        lines = read_listed_lines(listing, input_path)
        counts_with_sizes = materialize(
            count_words_with_sizes(lines, "line", ["file"], letters)
        )
        counts = counts_with_sizes.filter(F.col("word").isNotNull())
        if output:
            write_letter_files(counts, output, letters)

    input_files = filter_input_files(listing)
    line_bytes = F.octet_length(F.concat("word", F.lit("\t"), "cnt", F.lit("\n")))
    return summarize_counts(counts_with_sizes).select(
        scalar_aggregate(input_files, F.count("*")).alias("input_files"),
        scalar_aggregate(input_files, coalesce_zero(F.sum("length"))).alias(
            "input_bytes"
        ),
        "*",
        scalar_aggregate(counts, coalesce_zero(F.sum(line_bytes))).alias(
            "output_bytes"
        ),
    )


def count_run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count job on the input directory and return its run metrics."""
    return run_with_report(
        spark, restore_input_folder(spark, data_dir), new_scratch_path(spark, "counts")
    )
