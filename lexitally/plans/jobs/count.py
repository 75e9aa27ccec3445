"""The count job: read text files or a table and write one sorted word count file per letter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.letters import DEFAULT_LETTERS
from lexitally.operators.counts import (
    count_words,
    count_words_per_row,
    tally_per_shard,
    word_counts,
)
from lexitally.operators.tokens import extract_words
from lexitally.plans.corpus import corpus_word_counts
from lexitally.sources.count_files import read_counts, write_counts
from lexitally.sources.tables import read_table
from lexitally.sources.text_files import file_name, read_lines, write_folder
from lexitally.sources.workspace import materialize, new_scratch_path


def count_by_task(lines: DataFrame, letters: str = DEFAULT_LETTERS) -> DataFrame:
    """Return (word, cnt) using map-side aggregation and one shuffle. This is the fastest option."""
    return word_counts(lines, "line", letters)


def count_by_line(lines: DataFrame, letters: str = DEFAULT_LETTERS) -> DataFrame:
    """Return (word, cnt, n_lines) by merging per-line counts."""
    return _merge_partial_counts(
        count_words_per_row(lines, "line", letters=letters), "n_lines"
    )


def count_by_file(lines: DataFrame, letters: str = DEFAULT_LETTERS) -> DataFrame:
    """Return (word, cnt, n_files) by merging per-file counts."""
    return _merge_partial_counts(
        tally_per_shard(lines, "line", ["file"], letters), "n_files"
    )


def count_uncombined(lines: DataFrame, letters: str = DEFAULT_LETTERS) -> DataFrame:
    """Return (word, cnt) by shuffling every occurrence, as a baseline for measuring combiners."""
    occurrences = extract_words(lines.select("line"), "line", letters)
    # Salt the key with the source partition ID to avoid skew from frequent words.
    return count_words(occurrences.repartition("word", F.spark_partition_id()))


def _merge_partial_counts(partial_counts: DataFrame, n_partials_col: str) -> DataFrame:
    return partial_counts.groupBy("word").agg(
        F.sum("cnt").alias("cnt"), F.count("*").alias(n_partials_col)
    )


COMBINER_SCOPES = {
    "task": count_by_task,
    "line": count_by_line,
    "file": count_by_file,
    "none": count_uncombined,
}


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    letters: str = DEFAULT_LETTERS,
    tally: str = "task",
    recursive: bool = False,
) -> None:
    """Count the words in a file, folder or glob and write the counts to a new folder.

    ``tally`` is a key of :data:`COMBINER_SCOPES`. It affects the execution plan but not the output.
    The job fails if the input contains a subfolder, unless ``recursive`` is set.
    """
    counts = COMBINER_SCOPES[tally](read_lines(spark, input_path, recursive), letters)
    write_counts(counts, output_path, letters)


def restore_input_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the files in the ``raw_files`` table to a scratch folder and return its path."""
    return write_folder(
        read_table(spark, data_dir, "raw_files"), new_scratch_path(spark, "input")
    )


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (file_name, line) for every line that the count job reads from the input folder."""
    lines = read_lines(spark, restore_input_folder(spark, data_dir))
    return lines.select(file_name("file").alias("file_name"), "line")


def letter_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count job on the input folder and return the lines of its output files."""
    output_path = new_scratch_path(spark, "counts")
    run(spark, restore_input_folder(spark, data_dir), output_path)
    return _read_published_counts(spark, output_path)


def table_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count job on the corpus table and return the lines of its output files."""
    output_path = new_scratch_path(spark, "counts")
    write_counts(corpus_word_counts(spark, data_dir), output_path)
    return _read_published_counts(spark, output_path)


def line_tally_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count job with per-line aggregation, also counting the lines containing each word."""
    return _publish_and_read_back(
        count_by_line(read_lines(spark, restore_input_folder(spark, data_dir))),
        "n_lines",
    )


def file_tally_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count job with per-file aggregation, also counting the files containing each word."""
    return _publish_and_read_back(
        count_by_file(read_lines(spark, restore_input_folder(spark, data_dir))),
        "n_files",
    )


def read_back_counts(counts: DataFrame, path: str, extra_col: str) -> DataFrame:
    """Read (word, bucket, cnt) from the files under ``path`` and join ``extra_col`` from ``counts``."""
    written_counts = read_counts(counts.sparkSession, path).withColumnRenamed(
        "file_no", "bucket"
    )
    return written_counts.join(counts.select("word", extra_col), "word").select(
        "word", "bucket", "cnt", extra_col
    )


def _publish_and_read_back(counts: DataFrame, extra_col: str) -> DataFrame:
    counts = materialize(counts)
    output_path = new_scratch_path(counts.sparkSession, "counts")
    write_counts(counts, output_path)
    return read_back_counts(counts, output_path, extra_col)


def _read_published_counts(spark: SparkSession, path: str) -> DataFrame:
    written_counts = read_counts(spark, path, numbered=True)
    return written_counts.select(
        "word", F.col("file_no").alias("bucket"), "line_no", "cnt"
    )
