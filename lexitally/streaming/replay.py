"""Replay recorded input through a streaming job to backfill its tables or test a change."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lexitally.sources.listing import stream_files
from lexitally.sources.sizes import shuffle_partitions_for
from lexitally.sources.store import Store
from lexitally.sources.tables import read_table
from lexitally.sources.text_files import write_folder
from lexitally.sources.workspace import new_scratch_path
from lexitally.streaming.feed import read_feed
from lexitally.streaming.runner import run_available_now, create_stream_session

StreamJob = Callable[[DataFrame, Store], DataStreamWriter]


def replay_feed(
    spark: SparkSession, data_dir: str, job: StreamJob, n_batches: int = 3
) -> Store:
    """Replay the feed in batches, restarting ``job`` for each batch.

    Rows keep their order in the source file, so a redelivered message may arrive in a later batch
    than the original.
    """
    source_df = read_table(spark, data_dir, "line_feed")
    session, input_dir, store = _prepare_replay(source_df)
    for batch in _split_into_batches(
        source_df, F.col("_metadata.row_index"), n_batches
    ):
        batch.write.mode("append").parquet(input_dir)
        run_available_now(job(read_feed(session, input_dir), store))
    return store


def replay_folder(
    spark: SparkSession, data_dir: str, job: StreamJob, n_batches: int = 3
) -> tuple[Store, str]:
    """Replay the files in batches, oldest first, restarting ``job`` for each batch.

    Returns the job's store and the input folder the files were written to.
    """
    source_df = read_table(spark, data_dir, "raw_files")
    session, input_dir, store = _prepare_replay(source_df)
    for batch in _split_into_batches(
        source_df, F.unix_seconds("modified_at"), n_batches
    ):
        run_available_now(
            job(stream_files(session, write_folder(batch, input_dir)), store)
        )
    return store, input_dir


def _split_into_batches(
    df: DataFrame, order_col: Column, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into up to ``n_batches`` similarly sized, consecutive ranges of ``order_col``."""
    probabilities = [n / n_batches for n in range(1, n_batches)]
    bounds = df.select(order_col.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    bound_conditions = [
        F.lit(True),
        *(order_col >= bound for bound in sorted(set(bounds))),
        F.lit(False),
    ]
    return [df.filter(start & ~end) for start, end in pairwise(bound_conditions)]


def _prepare_replay(source_df: DataFrame) -> tuple[SparkSession, str, Store]:
    spark = source_df.sparkSession
    session = create_stream_session(spark)
    # Scale partitions to the input: each state partition commits files per batch, which is costly on small data.
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions_for(source_df))
    return (
        session,
        new_scratch_path(spark, "inbox"),
        Store(spark, new_scratch_path(spark, "stream")),
    )
