"""Test the letter-set, merge and export jobs that write count files, and audits of those files."""

import json
import math
from collections import Counter

import pytest

from lexitally.catalog import QUERIES
from lexitally.cli import main
from lexitally.plans.audits.results import compare_runs
from lexitally.plans.jobs.letter_sets import write_letter_sets
from lexitally.plans.jobs.merge import merge_count_lines
from tests.support import made_up, plain
from tests.support.compare import assert_rows_equal, to_sorted_rows, create_df
from tests.support.made_up import timestamp_at


def test_writes_valid_letter_sets_and_reports_rejected_sets(spark, tmp_path):
    counts = create_df(
        spark, "word string, cnt bigint", ("map", 2), ("Quiz", 1), ("Map", 1)
    )
    letter_sets = create_df(
        spark, "letter_sets", ("a/b", "qm"), ("unused", "z"), ("twice", "mm")
    )
    output = tmp_path / "sets"
    assert write_letter_sets(counts, letter_sets, str(output)) == [
        "set-a%2Fb",
        "set-unused",
    ]
    assert plain.read_visible_files(output / "set-a%2Fb") == {
        "part-r-00000": "Quiz\t1\n",
        "part-r-00001": "Map\t1\nmap\t2\n",
    }
    assert plain.read_visible_files(output / "set-unused") == {"part-r-00000": ""}
    [report] = plain.read_visible_files(output / "_rejected").values()
    assert list(json.loads(report).values()) == ["twice", "mm", "repeats a letter"]
    with pytest.raises(FileExistsError):
        write_letter_sets(counts, letter_sets, str(output))


def test_merge_accepts_count_table_and_merge_outputs(spark, tmp_path):
    table_path, counts_path, merged_path, remerged_path = (
        str(tmp_path / name) for name in "tabc"
    )
    create_df(spark, "body string", ('map m"x map',), (None,)).write.parquet(table_path)
    assert main(["count-table", table_path, "body", counts_path, "--letters", "m"]) == 0
    assert main(["merge", counts_path, merged_path, "--letters", "m"]) == 0
    assert (
        main(["merge", counts_path, merged_path, remerged_path, "--letters", "m"]) == 0
    )
    assert plain.read_visible_files(tmp_path / "c") == {
        "part-r-00000": 'm"x\t2\nmap\t4\n'
    }
    assert main(["merge", str(tmp_path), str(tmp_path / "from-unfinished")]) == 1


def test_malformed_lines_are_quarantined_with_source_location(spark, tmp_path):
    # Synthetic malformed lines.
    malformed = [(1, 0, 1, '"map"\t1'), (1, 0, 2, None), (2, 3, 0, "map\t1\r")]
    lines = create_df(
        spark, "stored_lines", (1, 0, 0, "map\t2"), (2, 4, 0, "map\t3"), *malformed
    )
    assert_rows_equal(
        merge_count_lines(lines, "run_id", str(tmp_path / "out")), [("map", 5, 2)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "_quarantine" / "part-*")), malformed
    )


def test_merge_raises_on_64_bit_overflow(spark, configure, tmp_path):
    configure({"spark.sql.ansi.enabled": False})
    lines = create_df(
        spark, "stored_lines", *((n, 0, 0, "map\t" + "9" * 18) for n in range(10))
    )
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        merge_count_lines(lines, "run_id", str(tmp_path / "out"))


def test_run_diff_writes_changed_words_with_both_counts(spark, tmp_path):
    runs = create_df(
        spark,
        "stored_runs",
        (9, "a", timestamp_at(hours=1), 0),
        (5, "a", timestamp_at(hours=2), 0),
    )
    results = {9: ["map\t1", "mop\t2", "mug\t3"], 5: ["map\t1", "mop\t4", "mud\t6"]}
    lines = [
        (run_id, 0, n, line)
        for run_id in results
        for n, line in enumerate(results[run_id])
    ]
    summary = compare_runs(
        runs, create_df(spark, "stored_lines", *lines), str(tmp_path / "diff")
    )
    assert_rows_equal(summary, [(5, 9, 1, 1, 1, 1, 5, False)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "diff")),
        [(5, "mop", 2, 4), (5, "mug", 3, None), (5, "mud", None, 6)],
    )


def assert_balanced_export(spark, data_dir):
    lines = plain.read_rows(data_dir, "text_lines")
    counts = Counter(token for *_, line in lines for token in plain.tokenize(line))
    rows = to_sorted_rows(QUERIES["balanced_vocabulary_export"](spark, data_dir))
    rows.sort(key=lambda row: row[2:])
    assert [row[:2] for row in rows] == sorted(
        counts.items(), key=lambda item: item[0].encode()
    )
    sizes = Counter(row[2] for row in rows)
    assert set(sizes) <= set(range(16)) and max(sizes.values()) == math.ceil(
        len(counts) / 16
    )
    assert [row[3] for row in rows] == [
        n for size in sizes.values() for n in range(size)
    ]


def test_export_is_globally_sorted_and_balanced(spark, sample_dir):
    assert_balanced_export(spark, sample_dir)


def test_export_of_edge_case_tokens_across_many_tasks(spark, odd_dir, as_if_large):
    assert_balanced_export(spark, odd_dir)


def test_export_preserves_bom_like_token(spark, tmp_path):
    lines = [(1, 0, "\ufeffmark \ufeff mark")]
    assert_balanced_export(spark, made_up.write_tables(tmp_path, text_lines=lines))


def test_cli_runs_and_lists_queries(spark, sample_dir, tmp_path, capsys):
    assert main(["query", "volume_report", sample_dir, str(tmp_path / "report")]) == 0
    assert spark.read.parquet(str(tmp_path / "report")).count() == 1
    assert main(["query", "unknown", sample_dir, str(tmp_path / "other")]) == 1
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
