"""End-to-end tests for the count job. The corrupt archives are synthetic test data."""

import bz2
import gzip
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext

import lexitally
from lexitally.cli import main
from lexitally.plans.audits.inputs import audit_files
from lexitally.plans.jobs.count import COMBINER_SCOPES
from lexitally.sources import text_files
from lexitally.sources.listing import filter_input_files, list_input
from tests.support import plain
from tests.support.compare import assert_rows_equal, create_df

# A one-line sample input and the five output files the job must reproduce byte for byte.
SAMPLE = (
    "12, 2 %$ @#$$% sfd hello world .omg .#dlkjalsdk alkdjflaksfj jfdj sd www eeee mello never "
    "new oopen Never MIND me Peter peter question quell qq mmm never peter mmm oopen"
)
SAMPLE_FILES = {
    "part-r-00000": "MIND\t1\nme\t1\nmello\t1\nmmm\t2\n",
    "part-r-00001": "Never\t1\nnever\t2\nnew\t1\n",
    "part-r-00002": "oopen\t2\n",
    "part-r-00003": "Peter\t1\npeter\t2\n",
    "part-r-00004": "qq\t1\nquell\t1\nquestion\t1\n",
}

MANY_LINES = "\n".join(f"m{n * 7919 % 10**5} of" for n in range(30_000)).encode()
MULTI_BLOCK_BZIP2 = bz2.compress(MANY_LINES, 1)


def corrupt_block_marker(archive, block_index):
    """Return the bzip2 archive with one bit flipped in the 48-bit start marker of the given block."""
    bits = f"{int.from_bytes(archive):0{8 * len(archive)}b}"
    bit_offset = [
        match.start() for match in re.finditer(f"{0x314159265359:048b}", bits)
    ][block_index]
    return (int(bits, 2) ^ 1 << (len(bits) - bit_offset - 9)).to_bytes(len(archive))


CORRUPT_ARCHIVES = {
    "cut.txt.gz": gzip.compress(MANY_LINES)[:-5],
    "text.txt.gz": b"map, but no archive",
    "cut in a block.txt.bz2": MULTI_BLOCK_BZIP2[:9000],
    "cut after a block.txt.bz2": MULTI_BLOCK_BZIP2[:-9],
    "text.txt.bz2": b"map, but no archive" * 500,
    "flipped marker.txt.bz2": corrupt_block_marker(MULTI_BLOCK_BZIP2, 1),
    "second member flipped.txt.bz2": MULTI_BLOCK_BZIP2
    + corrupt_block_marker(MULTI_BLOCK_BZIP2, 0),
    "second member cut.txt.bz2": MULTI_BLOCK_BZIP2 + MULTI_BLOCK_BZIP2[:6],
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "input").mkdir()
    return tmp_path / "input"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "results" / "counts"


@pytest.mark.parametrize("tally", COMBINER_SCOPES)
def test_all_combiner_scopes_write_identical_output(spark, folder, output, tally):
    (folder / "sample.txt").write_text(SAMPLE)
    assert main(["count", str(folder), str(output), "--tally", tally]) == 0
    assert plain.read_visible_files(output) == SAMPLE_FILES
    assert (output / "_SUCCESS").exists()
    assert list(output.parent.iterdir()) == [output]


def test_module_entry_point_runs_count_job(folder, output):
    (folder / "sample.txt").write_text(SAMPLE)
    command = [sys.executable, "-m", "lexitally", "count", str(folder), str(output)]
    subprocess.run(
        command, cwd=Path(lexitally.__file__).parents[1], check=True, timeout=300
    )
    assert plain.read_visible_files(output) == SAMPLE_FILES


@pytest.mark.parametrize(("pattern", "cnt"), [("", 3), ("a.txt", 1), ("*.txt", 2)])
def test_accepts_folder_file_or_glob_input(spark, folder, output, pattern, cnt):
    for name in ("a.txt", "b.txt", "c.log", "_skipped=1.txt", ".skipped.txt"):
        (folder / name).write_text("map")
    lexitally.run(spark, str(folder / pattern), str(output), letters="m")
    assert plain.read_visible_files(output) == {"part-r-00000": f"map\t{cnt}\n"}


@pytest.mark.parametrize("text", ["", "abc xyz"])
def test_writes_empty_files_when_no_words_match(spark, folder, output, text):
    (folder / "a.txt").write_text(text)
    lexitally.run(spark, str(folder), str(output))
    assert plain.read_visible_files(output) == dict.fromkeys(SAMPLE_FILES, "")


def test_fails_on_invalid_arguments_or_missing_input(spark, folder, output):
    assert main(["count", str(folder)]) == 1
    assert main(["count", str(folder), str(output), "--letters", "mM"]) == 1
    assert main(["count", str(folder / "missing"), str(output)]) == 1
    assert not output.exists()


def test_fails_without_overwriting_existing_output(spark, folder, output):
    (folder / "a.txt").write_text("map")
    output.mkdir(parents=True)
    (output / "precious").write_text("keep")
    assert main(["count", str(folder), str(output)]) == 1
    assert [path.read_text() for path in output.iterdir()] == ["keep"]


@pytest.mark.parametrize("name", CORRUPT_ARCHIVES)
def test_corrupt_archive_fails_job_without_partial_output(
    configure, folder, output, name
):
    configure({"spark.sql.files.ignoreCorruptFiles": True})
    (folder / "sound.txt").write_text("map")
    (folder / name).write_bytes(CORRUPT_ARCHIVES[name])
    assert main(["count", str(folder), str(output)]) == 1
    assert list(output.parent.iterdir()) == []


@pytest.mark.parametrize(
    "name", [name for name in CORRUPT_ARCHIVES if name.endswith(".bz2")]
)
def test_detects_corruption_in_archive_split_across_tasks(
    spark, configure, folder, name
):
    configure({"spark.sql.files.maxPartitionBytes": 5000})
    (folder / name).write_bytes(CORRUPT_ARCHIVES[name])
    with pytest.raises(Exception, match="Damaged archive|FAILED_READ_FILE"):
        lexitally.read_lines(spark, str(folder)).count()


def test_valid_multi_member_archive_is_split_across_tasks(spark, configure, folder):
    configure({"spark.sql.files.maxPartitionBytes": 5000})
    members = [
        MULTI_BLOCK_BZIP2,
        bz2.compress(b""),
        bz2.compress(b"\n"),
        MULTI_BLOCK_BZIP2,
    ]
    (folder / "sound.gz.bz2").write_bytes(b"".join(members))
    lines_df = lexitally.read_lines(spark, str(folder))
    assert_rows_equal(lines_df.select("line"), zip(plain.lines(MANY_LINES) * 2))
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 3


def test_audit_flags_all_corrupt_archives(spark):
    df = create_df(spark, "file_name string, content binary", *CORRUPT_ARCHIVES.items())
    assert_rows_equal(
        audit_files(df).select("file_name", "damaged"),
        [(n, True) for n in CORRUPT_ARCHIVES],
    )


@pytest.mark.parametrize(
    "subfolder", ["day=1", "sub", "sub/deeper", "up._COPYING_", "a [1].gz"]
)
def test_subfolders_require_recursive_flag(spark, folder, output, subfolder):
    (folder / subfolder).mkdir(parents=True)
    (folder / "a.txt").write_text("map")
    (folder / subfolder / "b.txt").write_text("mop")
    command = ["count", str(folder), str(output), "--letters", "m", "--quiet"]
    assert main(command) == 1 and not output.exists()
    assert main([*command, "--recursive"]) == 0
    assert plain.read_visible_files(output) == {"part-r-00000": "map\t1\nmop\t1\n"}


def test_count_tree_returns_per_folder_and_total_counts(spark, folder, output):
    texts = {
        "a.txt": "map",
        "x y/b.txt": "map mop",
        "x y/c 1:2": "map",
        "x y/é=%2+/d.txt": "mop",
    }
    for name, text in texts.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(text)
    assert_rows_equal(
        lexitally.count_tree(spark, str(folder), str(output), "m"),
        [
            ("", "map", 1, 3),
            ("x y", "map", 2, 3),
            ("x y", "mop", 1, 2),
            ("x y/é=%2+", "mop", 1, 2),
        ],
    )
    assert plain.read_visible_files(output) == {"part-r-00000": "map\t3\nmop\t2\n"}


@pytest.mark.parametrize(
    ("pattern", "recursive"), [("", False), ("", True), ("*", False)]
)
def test_ignores_hidden_subfolders(spark, folder, pattern, recursive):
    (folder / "a.txt").write_text("map")
    for name in ("_day=1", ".hidden", "_metadata"):
        (folder / name).mkdir()
        (folder / name / "b.txt").write_text("mop")
    lines_df = lexitally.read_lines(spark, str(folder / pattern), recursive)
    assert_rows_equal(lines_df.select("line"), [("map",)])


def test_stats_and_count_print_same_record_counts(spark, folder, output, capsys):
    (folder / "sample.txt").write_text(SAMPLE + "\n")
    (folder / "empty.txt").touch()
    assert main(["stats", str(folder)]) == 0
    stats_output = capsys.readouterr().out
    assert dict(map(str.split, stats_output.splitlines())) == {
        "input_files": "2",
        "input_bytes": str(len(SAMPLE) + 1),
        "input_lines": "1",
        "tokens": "31",
        "kept_tokens": "17",
        "line_tally_rows": "13",
        "shard_tally_rows": "13",
        "distinct_words": "13",
        "output_bytes": "96",
    }
    assert main(["count", str(folder), str(output)]) == 0
    assert (
        capsys.readouterr().out == stats_output
        and plain.read_visible_files(output) == SAMPLE_FILES
    )


def test_repartitions_oversized_gzip_file(spark, folder, monkeypatch):
    monkeypatch.setattr(text_files, "GZIP_SPREAD_LIMIT", 0)
    (folder / "dump.txt.gz").write_bytes(gzip.compress(MANY_LINES))
    (folder / "small.txt.gz").write_bytes(gzip.compress(b"map"))
    lines_df = lexitally.read_lines(spark, str(folder))
    assert_rows_equal(lines_df.select("line"), zip([*plain.lines(MANY_LINES), "map"]))
    partition_sizes = Counter(lines_df.selectExpr("spark_partition_id()").collect())
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_word_without_bucket_fails_job(spark, output):
    counts_df = create_df(spark, "word string, cnt bigint", ("map", 1), ("zebra", 1))
    with pytest.raises(Exception, match="No bucket for the word zebra"):
        lexitally.write_counts(counts_df, str(output))
    assert not output.exists()


def test_skewed_bucket_is_split_and_survives_task_retries(
    spark, as_if_large, configure, output
):
    configure({"spark.sql.files.maxRecordsPerFile": 40})
    rng = Random(1)
    counts = Counter(
        rng.choice("OoooooooM") + str(rng.randrange(900)) for _ in range(2000)
    )
    counts_df = create_df(spark, "word string, cnt bigint", *counts.items())

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    partitioned_df = lexitally.partition_by_initial(counts_df).selectExpr(
        "bucket", "spark_partition_id()"
    )
    assert (
        len(
            {
                partition_id
                for bucket, partition_id in partitioned_df.collect()
                if bucket == 2
            }
        )
        == 4
    )
    lexitally.write_counts(
        counts_df.coalesce(2).mapInArrow(fail_first_attempt, counts_df.schema),
        str(output),
    )
    actual = "".join(plain.read_visible_files(output).values())
    assert actual == "".join(
        f"{word}\t{cnt}\n" for word, _, _, cnt in plain.expected_output_rows(counts)
    )


def test_line_numbers_are_contiguous_across_file_splits(
    spark, configure, folder, monkeypatch
):
    monkeypatch.setattr(text_files, "_SLICE_LINES_BITS", 9)
    configure({"spark.sql.files.maxPartitionBytes": 20_000})
    contents = {
        "a.txt": MANY_LINES.replace(b"\n", b"\r\n"),
        "b.bz2": bz2.compress(MANY_LINES, 1),
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    numbered_df = text_files.read_files(
        filter_input_files(list_input(spark, str(folder))), numbered=True
    )
    assert_rows_equal(
        numbered_df.withColumn("file", text_files.file_name("file")),
        [
            (name, *line)
            for name in contents
            for line in enumerate(plain.lines(MANY_LINES))
        ],
    )


def test_rejects_path_traversal_in_file_name(spark, folder):
    files_df = create_df(
        spark, "file_name string, content binary", ("../escaped.txt", b"map")
    )
    with pytest.raises(Exception, match="Not a plain file name"):
        text_files.write_folder(files_df, str(folder))
    assert not (folder.parent / "escaped.txt").exists()
