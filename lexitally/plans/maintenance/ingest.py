"""Ingest a directory of text files into a table of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.plans.jobs.count import restore_input_folder
from lexitally.sources.listing import filter_input_files, list_input
from lexitally.sources.store import Store, Table
from lexitally.sources.text_files import file_name, read_files
from lexitally.sources.workspace import materialize, new_scratch_path

LINES = Table("lines", "file_name string, line_no bigint, line string")
LOADED_FILES = Table("loaded_files", "file_name string")


def ingest_new_files(store: Store, input_dir: str) -> int:
    """Append the lines of files not yet in the store and return the number of files ingested.

    Files are identified by name. Lines and file names are committed atomically, so a repeated or
    interrupted run never loads a file twice.
    """
    input_files = filter_input_files(list_input(store.spark, input_dir)).filter(
        "length > 0"
    )
    new_files = materialize(
        input_files.join(store.read(LOADED_FILES), "file_name", "anti")
    )
    if n_files := new_files.count():
        lines = read_files(new_files, numbered=True)
        with store.commit() as commit:
            commit.append(LINES, lines.withColumn("file_name", file_name("file")))
            commit.append(LOADED_FILES, new_files)
    return n_files


def ingest_text_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the input directory and return the stored (file_name, line_no, line) table."""
    store = Store(spark, new_scratch_path(spark, "ingested"))
    ingest_new_files(store, restore_input_folder(spark, data_dir))
    return store.read(LINES)
