"""Input file discovery for batch and streaming jobs.

Spark's built-in listing hides some names, treats others as partitions and silently ignores
subdirectories. A count must read all of its input or fail, so executors list the input using one
rule: names starting with ``_`` or ``.`` are skipped, and any other subdirectory is either read
(if ``recursive`` is set) or raises an error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources.filesystem import Location
from lexitally.sources.tables import create_literal_df
from lexitally.sources.workspace import materialize
from lexitally.tasks.files import list_entries

# By default, a file stream ignores files more than a week older than the newest one.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
# The Hadoop shell adds this suffix while uploading a file. Spark never lists such files.
UPLOAD_SUFFIX = "._COPYING_"

_SKIPPED_PREFIXES = ("_", ".")
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_SUBFOLDER_ERROR = "The input has a subfolder, and subfolders were not asked for: "


def is_skipped(name: Column) -> Column:
    """Check whether a file or directory name indicates metadata or an in-progress upload."""
    return F.substring(name, 1, 1).isin(*_SKIPPED_PREFIXES)


def list_input(
    spark: SparkSession, paths: str | list[str], recursive: bool = False
) -> DataFrame:
    """Return a (path, length, is_folder, file_name) snapshot of files, directories or globs.

    Skipped entries are included in the listing, but skipped directories are not traversed.
    """
    patterns = [
        Location(spark, path) for path in ([paths] if isinstance(paths, str) else paths)
    ]
    # A directory with a skipped name is traversed if passed explicitly, but not via a glob match.
    roots = [
        (
            root,
            root == pattern.uri
            or not root.rpartition("/")[2].startswith(_SKIPPED_PREFIXES),
        )
        for pattern in patterns
        for root in pattern.matches()
    ]
    pending_dirs = create_literal_df(spark, roots, "path string, enter boolean")
    listings = []
    while True:
        entries = pending_dirs.mapInArrow(
            list_entries, "path string, length bigint, is_folder boolean"
        )
        listings.append(materialize(entries).withColumn("file_name", _path_basename()))
        pending_dirs = listings[-1].filter(
            F.col("is_folder") & ~is_skipped(F.col("file_name"))
        )
        if (first_subdir := pending_dirs.first()) is None:
            return reduce(DataFrame.union, listings)
        if not recursive:
            raise IsADirectoryError(_SUBFOLDER_ERROR + first_subdir.path)
        pending_dirs = pending_dirs.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        pending_dirs = pending_dirs.select("path", F.lit(True).alias("enter"))


def filter_input_files(listing: DataFrame) -> DataFrame:
    """Return (file_name, path, length) for all non-skipped files, including empty ones."""
    input_files = listing.filter(~F.col("is_folder") & ~is_skipped(F.col("file_name")))
    return input_files.select("file_name", "path", "length")


def stream_files(
    spark: SparkSession,
    input_dir: str,
    recursive: bool = False,
    batch_files: int = 100_000,
) -> DataFrame:
    """Stream files arriving in ``input_dir`` in micro-batches, like :func:`filter_input_files`.

    A file with :data:`UPLOAD_SUFFIX` is emitted once it has its final name. The stream contains
    file names rather than lines because Spark 4.1 duplicates all files in a micro-batch if one has
    a glob character in its name. File names are easy to deduplicate; lines are not.
    """
    root = Location(spark, input_dir)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**NO_FILE_AGE_LIMIT_OPTIONS)
    )
    file_stream = reader.load(
        root.pattern, recursiveFileLookup=True, maxFilesPerTrigger=batch_files
    )
    relative_path = F.substr("path", F.lit(len(root.uri) + 1))
    is_allowed_depth = F.lit(recursive) | ~relative_path.rlike("/[^/]*/")
    subdir_error = F.raise_error(F.concat(F.lit(_SUBFOLDER_ERROR), "path"))
    is_input_file = (
        F.when(relative_path.rlike("/[_.]"), False)
        .when(is_allowed_depth, True)
        .otherwise(subdir_error)
    )
    return file_stream.filter(is_input_file).select(
        _path_basename().alias("file_name"), "path", "length"
    )


def _path_basename() -> Column:
    return F.substring_index("path", "/", -1)
