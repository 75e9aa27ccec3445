"""Merge the count files of previous runs without reprocessing the source text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import to_long_checked, to_decimal
from lexitally.letters import DEFAULT_LETTERS
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import top_per_group
from lexitally.plans.jobs.count import read_back_counts
from lexitally.sources.count_files import (
    SUCCESS_MARKER,
    new_output,
    parse_count_lines,
    write_letter_files,
)
from lexitally.sources.filesystem import Location
from lexitally.sources.tables import read_table
from lexitally.sources.text_files import read_lines
from lexitally.sources.workspace import materialize, new_scratch_path

QUARANTINE_DIR = "_quarantine"


def merge_count_lines(
    lines: DataFrame, source_col: str, path: str, letters: str = DEFAULT_LETTERS
) -> DataFrame:
    """Sum the counts in the ``line`` column by word and write the totals as count files.

    Malformed rows are written with all their columns to ``_quarantine`` in the output directory.
    Returns (word, cnt, n_origins), where ``n_origins`` is the number of distinct ``source_col``
    values for the word.
    """
    parsed = parse_count_lines(lines, letters)
    is_malformed = F.col("word").isNull()
    with new_output(lines.sparkSession, path) as output:
        parsed.filter(is_malformed).select(*lines.columns).write.parquet(
            (output / QUARANTINE_DIR).uri
        )
        totals = materialize(
            parsed.filter(~is_malformed)
            .groupBy("word")
            .agg(
                to_long_checked(F.sum(to_decimal("cnt"))).alias("cnt"),
                F.count_distinct(source_col).alias("n_origins"),
            )
        )
        write_letter_files(totals, output, letters)
    return totals


def merge_results(
    spark: SparkSession,
    result_paths: Sequence[str],
    path: str,
    letters: str = DEFAULT_LETTERS,
) -> None:
    """Merge the output directories of previous runs. Each must contain a success marker."""
    result_dirs = [Location(spark, result_path) for result_path in result_paths]
    if incomplete_uris := [
        folder.uri for folder in result_dirs if not (folder / SUCCESS_MARKER).exists()
    ]:
        raise FileNotFoundError(f"Not a complete result: {', '.join(incomplete_uris)}")
    lines = read_lines(spark, [folder.pattern for folder in result_dirs])
    merge_count_lines(lines, "file", path, letters)


def get_latest_successful_runs(runs: DataFrame) -> DataFrame:
    """Return (run_id, corpus) for the latest successful run of each corpus."""
    newest_first = [F.desc("started_at"), F.desc("run_id")]
    latest_runs = top_per_group(
        runs.filter(F.col("exit_status") == 0), ["corpus"], newest_first, 1
    )
    return latest_runs.select("run_id", "corpus")


def merge_stored_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest successful result of each corpus, write the totals and read them back."""
    latest_runs = get_latest_successful_runs(read_table(spark, data_dir, "stored_runs"))
    lines = join_lookup(
        read_table(spark, data_dir, "stored_lines"), latest_runs, "run_id"
    )
    output_path = new_scratch_path(spark, "merged")
    totals = merge_count_lines(lines, "corpus", output_path).withColumnRenamed(
        "n_origins", "n_corpora"
    )
    return read_back_counts(totals, output_path, "n_corpora")
