"""Tests for per-line and per-shard aggregation and for merging partial counts."""

import pytest

import lexitally
from lexitally.plans.counting.tallies import merge_submitted_counts
from lexitally.sources.tables import read_documents
from lexitally.sources.text_files import file_name
from tests.support.compare import assert_rows_equal, create_df


@pytest.fixture
def lines(spark, tmp_path):
    """Return lines with a different row count at each stage, so mixing up levels fails a test."""
    (tmp_path / "a.txt").write_text("map map note\nmap Quiz\n")
    (tmp_path / "b.txt").write_text("map note note\nzebra\n")
    return lexitally.read_lines(spark, str(tmp_path)).withColumn(
        "file", file_name("file")
    )


def test_all_aggregation_levels_merge_to_same_totals(lines):
    per_line_df = lexitally.tally_per_line(lines, "line")
    per_file_df = lexitally.tally_per_shard(lines, "line", ["file"])
    assert_rows_equal(
        per_line_df.select("word", "cnt"),
        [("map", 2), ("note", 1), ("map", 1), ("Quiz", 1), ("map", 1), ("note", 2)],
    )
    assert_rows_equal(
        per_file_df,
        [
            *[("a.txt", "map", 3), ("a.txt", "note", 1), ("a.txt", "Quiz", 1)],
            *[("b.txt", "map", 1), ("b.txt", "note", 2)],
        ],
    )
    for counts_df in (per_line_df, per_file_df, lexitally.merge_counts(per_file_df)):
        assert_rows_equal(
            lexitally.merge_counts(counts_df), [("map", 4), ("note", 3), ("Quiz", 1)]
        )


def test_count_stats_reports_row_count_per_stage(lines):
    assert_rows_equal(
        lexitally.count_stats(lines, "line", ["file"]), [(4, 9, 8, 6, 5, 3)]
    )


def test_count_stats_on_multiline_documents(spark, sample_dir):
    lines_df = lexitally.split_lines(
        read_documents(spark, sample_dir), "text", ["source"]
    )
    stats_df = lexitally.count_stats(lines_df, "line", ["source"])
    assert_rows_equal(stats_df, [(1_829, 79_047, 12_149, 10_210, 7_312, 4_250)])


def test_merge_counts_avoids_int32_overflow(spark):
    max_int_df, one_df = (
        create_df(spark, "word string, cnt int", ("m", n)) for n in (2**31 - 1, 1)
    )
    assert_rows_equal(lexitally.merge_counts(max_int_df, one_df), [("m", 2**31)])


def test_invalid_submitted_rows_are_quarantined_with_reason(spark, tmp_path):
    invalid_rows = {(1, None, 3): "no word", (1, "", 3): "no word"}
    invalid_rows |= {(2, "map", cnt): "no positive count" for cnt in (None, 0, -7)}
    valid_rows = [(1, "map", 2), (1, "map", 2), (3, "map", 1), (3, " map", 1)]
    submitted_df = create_df(spark, "shard_tallies", *valid_rows, *invalid_rows)
    totals_df = merge_submitted_counts(submitted_df, str(tmp_path / "quarantine"))
    assert_rows_equal(totals_df, [("map", 5, 2, 0), (" map", 1, 1, None)])
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows_equal(
        quarantined_df, [(*row, reason) for row, reason in invalid_rows.items()]
    )
