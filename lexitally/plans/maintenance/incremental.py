"""Incrementally update a stored word count table from daily file loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import coalesce_zero
from lexitally.operators.joins import prefilter_by_keys
from lexitally.operators.tokens import with_bucket
from lexitally.plans.corpus import (
    read_corpus_lines,
    get_load_dates,
    explode_words_with_attributes,
)
from lexitally.plans.maintenance.ledger import get_pending_batch
from lexitally.sources.store import Store, Table
from lexitally.sources.tables import read_table
from lexitally.sources.workspace import new_scratch_path

COUNTS = Table(
    "counts",
    "word string, bucket int, cnt bigint, first_day date, last_day date",
    key=("word",),
)


def apply_loads(
    store: Store, lines: DataFrame, files: DataFrame, max_loads: int | None = None
) -> list[date]:
    """Add the word counts of unprocessed files, oldest load first, and return the load dates.

    A load is the set of files loaded on one UTC day. Files added to a load since the last run are
    picked up too. ``max_loads`` limits the loads per run and defers the rest to the next run. Lines
    of already processed files are filtered out before tokenization or any shuffle, and only words
    whose counts changed are upserted.
    """
    if not (
        batch := get_pending_batch(
            store, get_load_dates(files).withColumnRenamed("file_id", "id"), max_loads
        )
    ):
        return []
    new_counts = (
        extract_file_words(lines, batch.ids.withColumnRenamed("id", "file_id"))
        .groupBy("word")
        .agg(
            F.count("*").alias("added"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    updated_counts = new_counts.join(store.read(COUNTS), "word", "left").select(
        "word",
        (F.col("added") + coalesce_zero("cnt")).alias("cnt"),
        F.least("first", "first_day").alias("first_day"),
        F.greatest("last", "last_day").alias("last_day"),
    )
    with store.commit() as commit:
        commit.upsert(COUNTS, with_bucket(updated_counts))
        batch.record(commit)
    return batch.days


def extract_file_words(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Extract the words of a small set of stored ``files``, along with each file's attributes."""
    return explode_words_with_attributes(
        prefilter_by_keys(lines, files, "file_id"), files
    )


def incremental_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the first week of loads, resume with the rest, and return the stored counts."""
    store = Store(spark, new_scratch_path(spark, "incremental"))
    lines = read_corpus_lines(spark, data_dir)
    files = read_table(spark, data_dir, "text_files")
    apply_loads(store, lines, files, max_loads=7)
    apply_loads(store, lines, files)
    return store.read(COUNTS)
