"""Top-N most frequent words per letter over a sliding time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lexitally.functions.times import MICROS_PER_HOUR, day_number_sql, period_number
from lexitally.operators.counts import add_counts, tally_per_shard
from lexitally.operators.ordering import frequency_order, top_per_group
from lexitally.operators.tokens import with_bucket
from lexitally.sources.store import Commit, Store, Table
from lexitally.sources.workspace import materialize
from lexitally.streaming.feed import deduplicate_messages
from lexitally.streaming.replay import replay_feed
from lexitally.streaming.runner import write_batches

_LEADERBOARD_KEY = ["window_start", "bucket"]

LEADERBOARD = Table(
    "leaderboard",
    "window_start timestamp, bucket int, word string, rank int, cnt bigint",
    key=(*_LEADERBOARD_KEY, "rank"),
    partition=day_number_sql("window_start"),
)
# ``hour`` is the number of hours since the Unix epoch.
HOUR_COUNTS = Table(
    "hour_counts",
    "hour bigint, word string, cnt bigint",
    key=("hour", "word"),
    partition="floor(hour / 24)",
)


def keep_leaderboard(
    feed: DataFrame,
    store: Store,
    top_n: int = 3,
    hours: int = 6,
    max_disorder: str | None = None,
) -> DataStreamWriter:
    """Maintain ``leaderboard`` over windows of ``hours`` that slide hourly, including late messages.

    Words are counted once per hour, and each batch reads only the nearby day partitions. Counts only
    increase, so a window's new top N must come from its previous top N and the words that just
    changed. The window's other words are not re-aggregated or re-ranked.
    """

    def select_top_words(counts: DataFrame) -> DataFrame:
        return top_per_group(counts, _LEADERBOARD_KEY, frequency_order(), top_n)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        batch_counts = materialize(tally_per_shard(batch, "line", ["hour"]))
        nearby_hours = F.explode(
            F.sequence(F.col("hour") - (hours - 1), F.col("hour") + (hours - 1))
        )
        days = HOUR_COUNTS.partitions_of(
            batch_counts.select(nearby_hours.alias("hour"))
        )
        stored = store.read(
            HOUR_COUNTS, matching=batch_counts.select("word").distinct(), only=days
        )
        commit.upsert(HOUR_COUNTS, add_counts(stored, batch_counts))

        batch_top = materialize(
            select_top_words(
                with_bucket(_compute_changed_windows(stored, batch_counts, hours))
            )
        )
        stored_top = store.read(
            LEADERBOARD, matching=batch_top.select(*_LEADERBOARD_KEY), only=days
        )
        candidates = batch_top.unionByName(stored_top).groupBy(
            *_LEADERBOARD_KEY, "word"
        )
        commit.upsert(
            LEADERBOARD, select_top_words(candidates.agg(F.max("cnt").alias("cnt")))
        )

    messages = deduplicate_messages(
        feed.filter(F.col("written_at").isNotNull()), max_disorder
    )
    hour = period_number("written_at", MICROS_PER_HOUR).alias("hour")
    return write_batches(messages.select(hour, "line"), store, process_batch)


def _compute_changed_windows(
    stored: DataFrame, batch_counts: DataFrame, hours: int
) -> DataFrame:
    """Return (window_start, word, cnt) totals for each window and word affected by ``batch_counts``."""
    first_hour = F.explode(F.sequence(F.col("hour") - (hours - 1), "hour"))
    return (
        stored.withColumn("is_new", F.lit(False))
        .unionByName(batch_counts.withColumn("is_new", F.lit(True)))
        .withColumn("first_hour", first_hour)
        .groupBy(
            F.timestamp_micros(F.col("first_hour") * MICROS_PER_HOUR).alias(
                "window_start"
            ),
            "word",
        )
        .agg(F.sum("cnt").alias("cnt"), F.bool_or("is_new").alias("changed"))
        .filter("changed")
        .drop("changed")
    )


def stream_sliding_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the top three words per letter for each six-hour sliding window."""
    return replay_feed(spark, data_dir, keep_leaderboard).read(LEADERBOARD)
