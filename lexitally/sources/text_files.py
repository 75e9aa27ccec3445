"""Read lines from plain and compressed text files.

Only files whose names end in ``.gz`` or ``.bz2`` are decompressed. Text is decoded as UTF-8: a
leading byte-order mark is dropped and invalid bytes become U+FFFD. Lines end at CRLF, CR or LF. A
missing input or a corrupt archive fails the job.

Spark's text reader handles regular plain files and splits large ones. Archives, and files whose
names Hadoop treats specially, are read in Arrow tasks by the same code that audits an input.
"""

from __future__ import annotations

import re
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.numbers import coalesce_zero
from lexitally.operators.ordering import (
    ROW_COL,
    SLICE_COL,
    add_index_from_slices,
    preceding_rows_window,
)
from lexitally.sources.filesystem import Location, escape_glob
from lexitally.sources.listing import (
    UPLOAD_SUFFIX,
    filter_input_files,
    is_skipped,
    list_input,
)
from lexitally.sources.sizes import get_shuffle_partitions, get_split_bytes
from lexitally.sources.workspace import materialize
from lexitally.tasks.archives import bzip2_checksums, read_whole_files
from lexitally.tasks.files import write_files

# Lines from a non-splittable file of up to this size are never repartitioned.
GZIP_SPREAD_LIMIT = 4 * 2**20
_TEXT_BYTES_PER_GZIP_BYTE = 3
_LINE_CHUNK_BITS = 10
_SLICE_LINES_BITS = 20

# Override the session settings: skipping corrupt or missing files would give incorrect counts.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
# Extensions (case-insensitive) from which Spark or Hadoop may infer a compression codec.
_CODEC_EXTENSIONS = "br|bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|xz|zst|zstd"
# File names that Spark and Hadoop cannot open or do not list.
_UNSCANNABLE_NAME_PATTERN = rf":|{re.escape(UPLOAD_SUFFIX)}\z"


def percent_decode(uri: Column) -> Column:
    """Decode a percent-encoded path or file name."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def file_name(uri: Column | str) -> Column:
    """Extract the percent-decoded file name from ``uri``."""
    return percent_decode(F.substring_index(uri, "/", -1))


def read_lines(
    spark: SparkSession, paths: str | list[str], recursive: bool = False
) -> DataFrame:
    """Return one (file, line) row for each line of the given files, folders or globs.

    A subfolder raises an error unless ``recursive`` is set, which reads files at any depth.
    """
    return read_listed_lines(list_input(spark, paths, recursive), paths)


def read_listed_lines(listing: DataFrame, paths: str | list[str]) -> DataFrame:
    """Read lines like :func:`read_lines`, using an existing listing of ``paths``."""
    files = filter_input_files(listing)
    name = F.col("file_name")
    if not listing.filter(F.col("is_folder") & ~_is_scannable(name)).isEmpty():
        # A recursive scan might read an excluded folder or skip one that should be read.
        return read_files(files)
    scan = _scan_text(listing.sparkSession, paths).filter(
        _is_scannable(F.col("_metadata.file_name"))
    )
    return _select_lines(scan).union(read_files(files.filter(~_is_scannable(name))))


def read_files(files: DataFrame, numbered: bool = False) -> DataFrame:
    """Read (file, line) rows from the files in a materialized (file_name, path, length) table.

    Adds ``line_no`` if ``numbered`` is set. Tasks read and number whole files, so paths stay on the
    executors and numbering needs no shuffle. Only the paths of files that span several tasks are
    collected to the driver, and there are fewer such files than tasks.
    """
    spark = files.sparkSession
    name = F.col("file_name")
    length = F.col("length")
    should_split = (length > get_split_bytes(spark)) & _is_scannable(
        F.regexp_replace(name, r"\.bz2\z", ".")
    )
    unsplit_files = files.filter(~should_split & (length > 0))
    unsplit_length = F.when(~should_split, length)
    split_paths, total_bytes, max_bytes = files.agg(
        F.collect_list(F.when(should_split, F.col("path"))),
        coalesce_zero(F.sum(unsplit_length)),
        coalesce_zero(F.max(unsplit_length)),
    ).first()

    n_tasks = get_shuffle_partitions(spark)
    skew_threshold = max(
        total_bytes // (n_tasks * _TEXT_BYTES_PER_GZIP_BYTE), GZIP_SPREAD_LIMIT
    )
    if numbered or max_bytes <= skew_threshold:
        parts = [_read_whole_files(unsplit_files, total_bytes)]
    else:
        # One task must decompress the whole file; repartition to parallelize the costlier line processing.
        oversized = _read_whole_files(
            unsplit_files.filter(length > skew_threshold), total_bytes
        )
        repartitioned = oversized.repartition(
            n_tasks, "file", F.shiftright("line_no", _LINE_CHUNK_BITS)
        )
        parts = [
            _read_whole_files(
                unsplit_files.filter(length <= skew_threshold), total_bytes
            ),
            repartitioned,
        ]
    if split_paths:
        parts.append(
            scan_lines(spark, [escape_glob(path) for path in split_paths], numbered)
        )
    if any(path.endswith(".bz2") for path in split_paths):
        parts.append(
            _validate_bzip2_archives(files.filter(should_split & name.endswith(".bz2")))
        )
    lines = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    return lines if numbered else lines.drop("line_no")


def scan_lines(
    spark: SparkSession, paths: str | list[str], numbered: bool = False
) -> DataFrame:
    """Read (file, line) rows using only Spark's text reader, which must support the file names.

    Adds ``line_no`` if ``numbered`` is set.
    """
    if not numbered:
        return _select_lines(_scan_text(spark, paths))
    offset = F.col("_metadata.file_block_start")
    row_id = F.monotonically_increasing_id()
    lines = materialize(
        _select_lines(
            _scan_text(spark, paths), offset.alias(SLICE_COL), row_id.alias(ROW_COL)
        )
    )
    sliced = lines.withColumn(
        SLICE_COL, F.struct(SLICE_COL, F.shiftright(ROW_COL, _SLICE_LINES_BITS))
    )
    return add_index_from_slices(sliced, ["file"], "line_no").select(
        "file", "line_no", "line"
    )


def write_folder(files: DataFrame, folder: str) -> str:
    """Write (file_name, content) rows to ``folder`` from the executors, preserving the raw bytes.

    If a ``subfolder`` column is present, each file is written to that subfolder.
    """
    target = Location(files.sparkSession, folder)
    target.make_folder()
    written = files.mapInArrow(partial(write_files, target.uri), "file_name string")
    written.write.format("noop").mode("append").save()
    return folder


def _is_scannable(name: Column) -> Column:
    """Check whether Spark's text reader would read a file with this name as plain text."""
    return ~is_skipped(name) & ~name.rlike(
        rf"{_UNSCANNABLE_NAME_PATTERN}|(?i:\.({_CODEC_EXTENSIONS}))\z"
    )


def _scan_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    # recursiveFileLookup is set to disable partition discovery.
    return spark.read.options(**_STRICT_READ_OPTIONS).text(
        paths, recursiveFileLookup=True
    )


def _select_lines(scan: DataFrame, *extra_cols: Column) -> DataFrame:
    file = F.col("_metadata.file_path")
    line = F.make_valid_utf8("value")
    return scan.select(file.alias("file"), line.alias("line"), *extra_cols)


def _read_whole_files(files: DataFrame, total_bytes: int) -> DataFrame:
    spark = files.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism, total_bytes // get_split_bytes(spark)
    )
    paths = files.select("path").repartition(n_tasks, "path")
    return paths.mapInArrow(
        read_whole_files, "file string, line_no bigint, line string"
    )


def _validate_bzip2_archives(archives: DataFrame) -> DataFrame:
    """Return an empty DataFrame that raises on evaluation if any bzip2 archive is corrupt.

    Spark's reader verifies each block it finds, but silently skips blocks with a corrupt or missing
    marker. To detect these, each task extracts the checksums in its byte range. The XOR of a stream's
    block checksums, each rotated by the number of blocks after it, must equal the stream checksum.
    """
    spark, path = archives.sparkSession, F.col("path")
    split_bytes = get_split_bytes(spark)
    offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ).alias("start")
    ranges = archives.select(path, offsets).repartition(
        get_shuffle_partitions(spark), path, "start"
    )
    markers = ranges.mapInArrow(
        partial(bzip2_checksums, split_bytes),
        "path string, bit bigint, is_end boolean, checksum bigint",
    )
    stream_id = F.count_if("is_end").over(preceding_rows_window(["path"], ["bit"]))
    reverse_rank = F.row_number().over(
        Window.partitionBy(path, "stream").orderBy(F.desc("bit"))
    )
    rotation_bits = F.greatest(reverse_rank - 2, F.lit(0)) % 32
    rotated_checksum = F.expr(
        "(checksum << turns | checksum >> (32 - turns)) & 4294967295"
    )
    corruption_error = F.raise_error(F.concat(F.lit("Damaged archive: "), path))
    return (
        markers.withColumn("stream", stream_id)
        .withColumn("turns", rotation_bits)
        .groupBy(path, "stream")
        .agg((F.bool_or("is_end") & (F.bit_xor(rotated_checksum) == 0)).alias("sound"))
        .filter(F.when(F.col("sound"), False).otherwise(corruption_error))
        .select(path.alias("file"))
    )
