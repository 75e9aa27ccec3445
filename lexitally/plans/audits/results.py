"""Validate the format of stored count files and compare results between runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.functions.numbers import to_long_checked, coalesce_zero, to_decimal
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import add_row_index, preceding_rows_window
from lexitally.sources.count_files import parse_count_lines
from lexitally.sources.tables import read_table
from lexitally.sources.workspace import materialize, new_scratch_path

_ERROR_COUNT_COLS = ["n_malformed", "n_misfiled", "n_unsorted", "n_repeated"]
_CHANGE_COUNT_COLS = ["n_added", "n_removed", "n_changed"]


def audit_runs(runs: DataFrame, lines: DataFrame, block_bits: int = 14) -> DataFrame:
    """Count each run's lines that are malformed, in the wrong file, out of order or duplicated.

    ``sound`` is true if the run succeeded and has no such lines. Files are checked in blocks of
    ``2 ** block_bits`` lines and then across block boundaries, so no task reads a whole file.
    """
    parsed = parse_count_lines(lines).withColumn(
        "block", F.shiftright("line_no", block_bits)
    )
    vocabulary_sizes = parsed.groupBy("run_id").agg(
        F.count_distinct("word").alias("n_words")
    )
    unsorted_at_boundary = _is_out_of_order(
        "first_word", "last_word", ["run_id", "file_no"], "block"
    )
    totals = (
        _audit_blocks(parsed)
        .withColumn("at_seam", unsorted_at_boundary)
        .groupBy("run_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_lines", "n_valid", "n_misfiled")),
            (F.sum("n_unsorted") + F.count_if("at_seam")).alias("n_unsorted"),
        )
    )
    error_counts = totals.join(vocabulary_sizes, "run_id").withColumns(
        {
            "n_malformed": F.col("n_lines") - F.col("n_valid"),
            "n_repeated": F.col("n_valid") - F.col("n_words"),
        }
    )
    is_valid = F.col("exit_status").eqNullSafe(0) & (
        F.greatest(*_ERROR_COUNT_COLS) == 0
    )
    report = runs.join(error_counts, "run_id", "left").fillna(
        0, ["n_lines", *_ERROR_COUNT_COLS]
    )
    return report.select(
        "run_id", "n_lines", *_ERROR_COUNT_COLS, is_valid.alias("sound")
    )


def _audit_blocks(parsed: DataFrame) -> DataFrame:
    block_keys = ["run_id", "file_no", "block"]
    valid_line_no = F.when(F.col("word").isNotNull(), F.col("line_no"))
    return (
        parsed.withColumn(
            "unsorted", _is_out_of_order("word", "word", block_keys, "line_no")
        )
        .groupBy(*block_keys)
        .agg(
            F.count("*").alias("n_lines"),
            F.count("word").alias("n_valid"),
            F.count_if(text.letter_bucket("word") != F.col("file_no")).alias(
                "n_misfiled"
            ),
            F.count_if("unsorted").alias("n_unsorted"),
            F.min_by("word", valid_line_no).alias("first_word"),
            F.max_by("word", valid_line_no).alias("last_word"),
        )
    )


def _is_out_of_order(
    word_col: str, previous_col: str, partition_cols: list[str], order_col: str
) -> Column:
    """Check whether ``word_col`` sorts before the last non-null ``previous_col`` in preceding rows."""
    return F.col(word_col) < F.last(previous_col, ignorenulls=True).over(
        preceding_rows_window(partition_cols, [order_col])
    )


def stored_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored run's files are well-formed, correctly bucketed and sorted."""
    runs, lines = (
        read_table(spark, data_dir, name) for name in ("stored_runs", "stored_lines")
    )
    return audit_runs(runs, lines)


def pair_successive_runs(runs: DataFrame) -> DataFrame:
    """Return (run_id, previous_run_id) for consecutive successful runs on the same corpus."""
    successful_runs = runs.filter(F.col("exit_status") == 0)
    indexed = add_row_index(
        successful_runs, ["corpus"], ["started_at", "run_id"], "turn"
    )
    previous = indexed.select(
        "corpus",
        (F.col("turn") + 1).alias("turn"),
        F.col("run_id").alias("previous_run_id"),
    )
    return indexed.join(previous, ["corpus", "turn"]).select(
        "run_id", "previous_run_id"
    )


def compare_runs(runs: DataFrame, lines: DataFrame, differences_path: str) -> DataFrame:
    """Summarize how each run's result differs from the previous run on the same corpus.

    The words that differ are written to ``differences_path`` as (run_id, word, previous_cnt, cnt),
    with null for the count of an absent word.
    """
    run_pairs = materialize(pair_successive_runs(runs))
    aligned_counts = materialize(_align_run_counts(run_pairs, lines))
    current_cnt = F.col("cnt")
    previous_cnt = F.col("previous_cnt")
    aligned_counts.filter(~current_cnt.eqNullSafe(previous_cnt)).write.parquet(
        differences_path
    )
    summaries = aligned_counts.groupBy("run_id").agg(
        F.count_if(previous_cnt.isNull()).alias("n_added"),
        F.count_if(current_cnt.isNull()).alias("n_removed"),
        F.count_if(current_cnt != previous_cnt).alias("n_changed"),
        F.count_if(current_cnt == previous_cnt).alias("n_same"),
        to_long_checked(
            F.sum(coalesce_zero(current_cnt) - coalesce_zero(previous_cnt))
        ).alias("net_change"),
    )
    report = run_pairs.join(summaries, "run_id", "left").fillna(0)
    return report.withColumn("identical", F.greatest(*_CHANGE_COUNT_COLS) == 0)


def _align_run_counts(run_pairs: DataFrame, lines: DataFrame) -> DataFrame:
    # A run appears in at most two comparisons: with its predecessor and with its successor.
    comparison_lookup = run_pairs.select(
        F.col("run_id").alias("later_run"),
        F.explode(F.array("run_id", "previous_run_id")).alias("run_id"),
    )
    valid_lines = parse_count_lines(lines).filter(F.col("word").isNotNull())
    is_later = F.col("run_id") == F.col("later_run")
    return (
        join_lookup(valid_lines, comparison_lookup, "run_id")
        .groupBy("later_run", "word")
        .agg(
            F.sum(F.when(~is_later, to_decimal("cnt"))).alias("previous_cnt"),
            F.sum(F.when(is_later, to_decimal("cnt"))).alias("cnt"),
        )
        .withColumnRenamed("later_run", "run_id")
    )


def stored_result_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rerun reproduced the previous result and how much changed."""
    runs, lines = (
        read_table(spark, data_dir, name) for name in ("stored_runs", "stored_lines")
    )
    return compare_runs(runs, lines, new_scratch_path(spark, "differences"))
