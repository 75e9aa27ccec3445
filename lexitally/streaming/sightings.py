"""Detect previously unseen words and bursts of watchlist words in the feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lexitally.functions.times import utc_hour
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import top_per_group
from lexitally.operators.tokens import extract_words, tokenize
from lexitally.plans.corpus import corpus_word_counts, word_list
from lexitally.sources.store import Commit, Store, Table
from lexitally.sources.workspace import materialize
from lexitally.streaming.feed import deduplicate_messages
from lexitally.streaming.replay import replay_feed
from lexitally.streaming.runner import write_batches

_HIT_KEY = ["window_start", "entry"]

NEW_WORDS = Table(
    "new_words",
    "word string, message_id bigint, arrived_at timestamp, source string",
    key=("word",),
)
WATCH_HITS = Table(
    "watch_hits",
    "window_start timestamp, entry string, cnt bigint, earliest array<timestamp>",
    key=tuple(_HIT_KEY),
)
ALERTS = Table(
    "alerts",
    "window_start timestamp, entry string, cnt bigint, reached_at timestamp",
    key=tuple(_HIT_KEY),
)


def keep_new_words(feed: DataFrame, store: Store, known: DataFrame) -> DataStreamWriter:
    """Maintain ``new_words``: the first message to arrive for each ``word`` not in ``known``.

    The table is the job's only state. A redelivery is never earlier than the original, so no
    deduplication is needed, and an out-of-order message simply overwrites a later occurrence.
    """
    order_cols = ["arrived_at", "message_id"]

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        words = extract_words(batch.select(*order_cols, "source", "line"), "line")
        first_seen = materialize(top_per_group(words, ["word"], order_cols, 1))
        # Filter both large tables to the batch's words; for a small batch, this avoids shuffling them.
        new_words = first_seen.join(
            known.join(first_seen, "word", "semi"), "word", "anti"
        )
        stored = store.read(NEW_WORDS, matching=first_seen.select("word"))
        stored_arrivals = stored.select("word", F.struct(*order_cols).alias("seen"))
        is_earliest = F.col("seen").isNull() | (F.struct(*order_cols) < F.col("seen"))
        commit.upsert(
            NEW_WORDS,
            new_words.join(stored_arrivals, "word", "left").filter(is_earliest),
        )

    return write_batches(feed, store, process_batch)


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the first occurrence of each word that is not in the corpus."""
    known = materialize(corpus_word_counts(spark, data_dir).select("word"))
    return replay_feed(spark, data_dir, partial(keep_new_words, known=known)).read(
        NEW_WORDS
    )


def keep_alerts(
    feed: DataFrame,
    store: Store,
    watched: DataFrame,
    threshold: int = 3,
    max_disorder: str | None = None,
) -> DataStreamWriter:
    """Maintain ``alerts``: the hourly windows in which a watched ``word`` reaches ``threshold`` hits.

    Each alert records when the threshold was reached. A late message can make that time earlier, so
    ``watch_hits`` stores the first ``threshold`` timestamps for every hour, even without an alert.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        hits = materialize(
            join_lookup(tokenize(batch, "line"), watched, "word", "semi").select(
                utc_hour("written_at").alias("window_start"),
                F.col("word").alias("entry"),
                "written_at",
            )
        )
        stored = store.read(WATCH_HITS, matching=hits.select(*_HIT_KEY).distinct())
        hit_counts = commit.upsert(WATCH_HITS, _merge_hits(stored, hits, threshold))
        alerts = hit_counts.filter(F.col("cnt") >= threshold)
        commit.upsert(
            ALERTS, alerts.withColumn("reached_at", F.get("earliest", threshold - 1))
        )

    messages = deduplicate_messages(
        feed.filter(F.col("written_at").isNotNull()), max_disorder
    )
    return write_batches(messages.select("written_at", "line"), store, process_batch)


def _merge_hits(stored: DataFrame, hits: DataFrame, max_timestamps: int) -> DataFrame:
    # Explode each stored aggregate into one row per timestamp; only the first row holds the count.
    stored_hits = stored.select(
        "*", F.posexplode("earliest").alias("nth", "written_at")
    ).select(*hits.columns, F.when(F.col("nth") == 0, F.col("cnt")).alias("cnt"))
    all_hits = stored_hits.unionByName(hits.withColumn("cnt", F.lit(1)))
    totals = all_hits.groupBy(*_HIT_KEY).agg(F.sum("cnt").alias("cnt"))
    earliest_timestamps = (
        top_per_group(all_hits, _HIT_KEY, ["written_at"], max_timestamps)
        .groupBy(*_HIT_KEY)
        .agg(F.sort_array(F.collect_list("written_at")).alias("earliest"))
    )
    return totals.join(earliest_timestamps, _HIT_KEY)


def stream_watch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the hours in which a watched word occurred at least three times."""
    watched = materialize(word_list(spark, data_dir, "watch"))
    return replay_feed(spark, data_dir, partial(keep_alerts, watched=watched)).read(
        ALERTS
    )
