"""Streaming word counts: for a watched folder, per source and per hour."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lexitally.functions.times import MICROS_PER_HOUR, day_number_sql, utc_hour
from lexitally.letters import DEFAULT_LETTERS
from lexitally.operators.counts import (
    add_counts,
    merge_counts,
    tally_per_shard,
    word_counts,
)
from lexitally.operators.tokens import extract_words, with_bucket
from lexitally.sources.count_files import read_counts, write_counts
from lexitally.sources.filesystem import escape_glob
from lexitally.sources.listing import UPLOAD_SUFFIX, filter_input_files, list_input
from lexitally.sources.store import Commit, Store, Table
from lexitally.sources.tables import SCHEMAS
from lexitally.sources.text_files import read_files
from lexitally.sources.workspace import materialize, new_scratch_path
from lexitally.streaming.feed import deduplicate_messages
from lexitally.streaming.replay import replay_feed, replay_folder
from lexitally.streaming.runner import upsert_batches, write_batches

FOLDER_COUNTS = Table("counts", "word string, cnt bigint", key=("word",))
SOURCE_COUNTS = Table(
    "source_counts",
    "source string, word string, cnt bigint, last_written_at timestamp",
    key=("source", "word"),
)
HOURLY_COUNTS = Table(
    "hourly_counts",
    "window_start timestamp, word string, bucket int, cnt bigint",
    key=("window_start", "word"),
    partition=day_number_sql("window_start"),
)
REJECTED_MESSAGES = Table("set_aside", f"{SCHEMAS['line_feed']}, reason string")


def keep_folder_counts(
    files: DataFrame, store: Store, letters: str = DEFAULT_LETTERS
) -> DataStreamWriter:
    """Maintain ``counts``: the word counts across all files ingested so far."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        lines = read_files(materialize(batch.distinct()))
        batch_counts = materialize(word_counts(lines, "line", letters))
        stored_counts = store.read(FOLDER_COUNTS, matching=batch_counts.select("word"))
        commit.upsert(FOLDER_COUNTS, add_counts(stored_counts, batch_counts))

    return write_batches(files, store, process_batch)


def get_folder_totals(
    store: Store, folder: str, letters: str = DEFAULT_LETTERS, recursive: bool = False
) -> DataFrame:
    """Return a watched folder's word counts, which match a batch count once the stream has caught up.

    Files that still have the upload suffix are counted at read time but not stored, because the
    stream will ingest them after they are renamed.
    """
    files = filter_input_files(list_input(store.spark, escape_glob(folder), recursive))
    upload_lines = read_files(
        files.filter(F.col("path").rlike(rf"{re.escape(UPLOAD_SUFFIX)}(/|\z)"))
    )
    return merge_counts(
        store.read(FOLDER_COUNTS), word_counts(upload_lines, "line", letters)
    )


def stream_folder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the streamed input files, write the per-letter files and read them back."""
    store, folder = replay_folder(spark, data_dir, keep_folder_counts)
    output_dir = new_scratch_path(spark, "counts")
    write_counts(get_folder_totals(store, folder), output_dir)
    return read_counts(spark, output_dir).select(
        "word", F.col("file_no").alias("bucket"), "cnt"
    )


def keep_source_counts(
    feed: DataFrame, store: Store, max_disorder: str | None = None
) -> DataStreamWriter:
    """Maintain ``source_counts``: the count and latest event time for each source and word."""
    counts = (
        extract_words(deduplicate_messages(feed, max_disorder), "line")
        .groupBy("source", "word")
        .agg(F.count("*").alias("cnt"), F.max("written_at").alias("last_written_at"))
    )
    return upsert_batches(counts, store, SOURCE_COUNTS)


def stream_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the word counts per source."""
    return replay_feed(spark, data_dir, keep_source_counts).read(SOURCE_COUNTS)


def keep_hourly_counts(
    feed: DataFrame, store: Store, max_disorder: str | None = None
) -> DataStreamWriter:
    """Maintain ``hourly_counts`` by event time; late or untimestamped messages go to ``set_aside``.

    A message is late if it arrived over an hour after it was written. A watermark would make
    lateness depend on the other messages in the batch, and would drop late messages silently.
    """
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("written_at")
    reject_reason = F.when(delay_micros.isNull(), "untimed").when(
        delay_micros > MICROS_PER_HOUR, "late"
    )
    messages = deduplicate_messages(feed, max_disorder).withColumns(
        {"reason": reject_reason, "window_start": utc_hour("written_at")}
    )
    return write_batches(messages, store, _upsert_hourly_counts)


def _upsert_hourly_counts(batch: DataFrame, commit: Commit) -> None:
    batch = materialize(batch)
    commit.append(REJECTED_MESSAGES, batch.filter(F.col("reason").isNotNull()))
    on_time = batch.filter(F.col("reason").isNull())
    batch_counts = tally_per_shard(on_time, "line", ["window_start"])
    stored_counts = commit.store.read(
        HOURLY_COUNTS, only=HOURLY_COUNTS.partitions_of(on_time)
    )
    commit.upsert(HOURLY_COUNTS, with_bucket(add_counts(stored_counts, batch_counts)))


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the word counts per hourly tumbling window."""
    return replay_feed(spark, data_dir, keep_hourly_counts).read(HOURLY_COUNTS)
