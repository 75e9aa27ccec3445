"""Read and write count files: numbered files of ``word<TAB>count`` lines, sorted bytewise by word.

The format has no header, quoting or escaping. In per-letter output, file *N* holds bucket *N*.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import TOKEN_CHAR, initials_pattern
from lexitally.letters import DEFAULT_LETTERS
from lexitally.operators.layout import partition_by_initial, sort_within_buckets
from lexitally.sources.filesystem import Location, TemporaryFolder
from lexitally.sources.tables import create_literal_df
from lexitally.sources.text_files import scan_lines, percent_decode
from lexitally.tasks.files import join_pieces

# Name template for output file N, and the empty marker file that signals complete output.
FILE_NAME = "part-r-{:05d}"
SUCCESS_MARKER = "_SUCCESS"


def get_part_file_names(n_files: int) -> list[str]:
    return [FILE_NAME.format(file_no) for file_no in range(n_files)]


def write_counts(counts: DataFrame, path: str, letters: str = DEFAULT_LETTERS) -> None:
    """Write (word, cnt) rows to a new directory, with one sorted file per letter."""
    with new_output(counts.sparkSession, path) as output_dir:
        write_letter_files(counts, output_dir, letters)


@contextmanager
def new_output(spark: SparkSession, path: str) -> Iterator[Location]:
    """Yield a hidden staging directory that is renamed to ``path`` only if the block succeeds.

    Raises ``FileExistsError`` up front if ``path`` exists. A failed run leaves no partial output
    there, so it is safe to retry. The success marker is written last.
    """
    target = Location(spark, path)
    if target.exists():
        raise FileExistsError(f"The output path {path} already exists")
    with TemporaryFolder(target.parent, "_unpublished") as staging_dir:
        output_dir = staging_dir / "output"
        output_dir.make_folder()
        yield output_dir
        output_dir.move_to(target)
    (target / SUCCESS_MARKER).touch()


def write_letter_files(
    counts: DataFrame, output_dir: Location, letters: str = DEFAULT_LETTERS
) -> None:
    """Write one file per letter to ``output_dir``. A word with any other initial fails the job."""
    sorted_counts = sort_within_buckets(
        partition_by_initial(counts.select("word", "cnt"), letters)
    )
    write_bucket_files(sorted_counts, output_dir, get_part_file_names(len(letters)))


def write_bucket_files(
    sorted_counts: DataFrame, output_dir: Location, file_names: Sequence[str]
) -> None:
    """Write (bucket, word, cnt) rows, sorted across partitions, to ``file_names[bucket]``.

    Each task writes its own part file, so a large bucket is sorted and formatted in parallel.
    Only the final concatenation of a bucket's part files runs in a single task.
    """
    spark = sorted_counts.sparkSession
    with TemporaryFolder(output_dir, "_pieces") as staging_dir:
        formatted = sorted_counts.select("bucket", F.concat_ws("\t", "word", "cnt"))
        formatted.write.partitionBy("bucket").mode("append").text(
            staging_dir.uri, compression="none"
        )
        part_files = {
            bucket: _pieces(staging_dir / f"bucket={bucket}")
            for bucket in range(len(file_names))
        }
        merged_files = _concat_part_files(spark, part_files)
        for bucket, name in enumerate(file_names):
            target = output_dir / name
            if bucket in merged_files:
                target.parent.make_folder()
                Location(spark, merged_files[bucket]).move_to(target)
            else:
                target.touch()


def _pieces(bucket_dir: Location) -> list[str]:
    """List the part files that Spark wrote to ``bucket_dir``, in row order."""

    def parse_task_and_sequence(name: str) -> tuple[int, ...]:
        return tuple(map(int, re.fullmatch(r"part-(\d+)-.*c(\d+)\.txt", name).groups()))

    names = [name for name in bucket_dir.names() if name.startswith("part-")]
    return [
        f"{bucket_dir.uri}/{name}"
        for name in sorted(names, key=parse_task_and_sequence)
    ]


def _concat_part_files(
    spark: SparkSession, part_files: dict[int, list[str]]
) -> dict[int, str]:
    """Concatenate each bucket's part files and return one path per non-empty bucket."""
    merged_files = {
        bucket: paths[0] for bucket, paths in part_files.items() if len(paths) == 1
    }
    if multipart_buckets := [
        (bucket, paths) for bucket, paths in part_files.items() if len(paths) > 1
    ]:
        concat_tasks = create_literal_df(
            spark, multipart_buckets, "file_no bigint, pieces array<string>"
        )
        merged_files.update(
            concat_tasks.mapInArrow(
                join_pieces, "file_no bigint, path string"
            ).collect()
        )
    return merged_files


def read_counts(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read (file, file_no, word, cnt) from a directory or glob; ``numbered`` adds ``line_no``."""
    # The scan treats U+FEFF at the start of a file's first word as a BOM and drops it. Restore it.
    files = (
        Location(spark, unquote(uri)) for uri in spark.read.text(path).inputFiles()
    )
    bom_files = [file.uri for file in files if file.head(3) == codecs.BOM_UTF8]
    lines = scan_lines(spark, path, numbered or bool(bom_files))
    word = F.substring_index("line", "\t", 1)
    if bom_files:
        is_bom_stripped = (F.col("line_no") == 0) & percent_decode(F.col("file")).isin(
            bom_files
        )
        word = F.concat(
            F.when(is_bom_stripped, codecs.BOM_UTF8.decode()).otherwise(""), word
        )
    return lines.select(
        "file",
        F.substring_index("file", "-", -1).cast("int").alias("file_no"),
        word.alias("word"),
        F.substring_index("line", "\t", -1).cast("long").alias("cnt"),
        *(["line_no"] if numbered else []),
    )


def is_count_line(line: Column, letters: str = DEFAULT_LETTERS) -> Column:
    """Check that a line is a word, a tab and a positive count of up to 18 digits. Never null."""
    pattern = rf"\A{initials_pattern(letters)}{TOKEN_CHAR}*+\t[1-9][0-9]{{0,17}}\z"
    return line.isNotNull() & line.rlike(pattern)


def parse_count_lines(lines: DataFrame, letters: str = DEFAULT_LETTERS) -> DataFrame:
    """Parse untrusted lines into ``word`` and ``cnt`` columns, both null for malformed lines."""
    is_valid = is_count_line(F.col("line"), letters)
    return lines.withColumns(
        {
            "word": F.when(is_valid, F.substring_index("line", "\t", 1)),
            "cnt": F.when(
                is_valid, F.substring_index("line", "\t", -1).try_cast("long")
            ),
        }
    )
