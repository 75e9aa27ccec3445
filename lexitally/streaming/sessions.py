"""Sessionize each writer's activity, allowing arbitrarily late messages to extend or merge sessions.

Spark's session windows are finalized at the watermark and would hold a session's vocabulary in a
single state row. Instead, time is bucketed into *slots* as long as the session gap. A writer's
messages in one slot always share a session, so they are pre-aggregated to at most one row per
writer and slot, regardless of volume. Tables are partitioned by day, and a batch reads only the
partitions of the sessions it affects, however old its messages are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lexitally.functions import arrays, text
from lexitally.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    day_number_sql,
    period_number,
)
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import preceding_rows_window, running_total
from lexitally.operators.tokens import extract_words
from lexitally.sources.store import Commit, Store, Table
from lexitally.sources.workspace import materialize
from lexitally.streaming.feed import deduplicate_messages
from lexitally.streaming.replay import replay_feed
from lexitally.streaming.runner import write_batches

SESSIONS = Table(
    "sessions",
    "writer_id bigint, first_at timestamp, last_at timestamp, "
    "n_lines bigint, n_tokens bigint, cnt bigint, n_words bigint",
    key=("writer_id", "first_at"),
    partition=day_number_sql("first_at"),
)
# The distinct day ranges that sessions have spanned, in days since the Unix epoch.
SESSION_SPANS = Table(
    "spans", "first_day bigint, last_day bigint", key=("first_day", "last_day")
)
SLOT_WORDS = Table(
    "slot_words",
    "writer_id bigint, slot timestamp, word string",
    partition=day_number_sql("slot"),
)

_SUM_COLUMNS = ["n_lines", "n_tokens", "cnt"]


def keep_sessions(
    feed: DataFrame,
    store: Store,
    gap_minutes: int = 30,
    max_disorder: str | None = None,
) -> DataStreamWriter:
    """Maintain ``sessions``: each writer's messages, split at gaps of more than ``gap_minutes``."""
    gap_micros = gap_minutes * MICROS_PER_MINUTE

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        batch = materialize(batch)
        words = extract_words(
            batch.select("writer_id", "slot", "line"), "line"
        ).distinct()
        words = commit.append(SLOT_WORDS, words)
        writers = batch.select("writer_id").distinct()
        stored = store.read(
            SESSIONS,
            matching=writers,
            only=_get_candidate_start_days(store, batch, gap_micros),
        )
        sessions = materialize(
            _merge_sessions(stored, _aggregate_slots(batch), gap_micros)
        )
        # If a stored session now starts earlier, the row under its old key must be deleted.
        tombstones = sessions.select(
            "writer_id", F.explode("absorbed").alias("first_at")
        )
        upserts = _with_distinct_word_count(sessions, store, words, gap_micros)
        changes = upserts.unionByName(tombstones, allowMissingColumns=True)
        commit.upsert(SESSIONS, changes, delete_if=F.col("last_at").isNull())
        spans = sessions.selectExpr(
            day_number_sql("first_at"), day_number_sql("last_at")
        )
        commit.upsert(SESSION_SPANS, spans.toDF(*SESSION_SPANS.key).distinct())

    valid_messages = feed.filter(
        F.col("writer_id").isNotNull() & F.col("written_at").isNotNull()
    )
    messages = deduplicate_messages(valid_messages, max_disorder).select(
        "writer_id",
        _slot_start("written_at", gap_micros).alias("slot"),
        "written_at",
        "line",
    )
    return write_batches(messages, store, process_batch)


def _slot_start(timestamp_col: str, gap_micros: int) -> Column:
    return F.timestamp_micros(period_number(timestamp_col, gap_micros) * gap_micros)


def _get_candidate_start_days(
    store: Store, messages: DataFrame, gap_micros: int
) -> set[int]:
    """Return the possible start days of stored sessions within ``gap_micros`` of any message."""
    bounds = (
        F.timestamp_micros(F.unix_micros("written_at") + offset)
        for offset in (-gap_micros, gap_micros)
    )
    day_ranges = (
        messages.select(*(period_number(ts, MICROS_PER_DAY) for ts in bounds))
        .distinct()
        .collect()
    )
    spans = (
        store.read(SESSION_SPANS).groupBy("first_day").agg(F.max("last_day")).collect()
    )
    return {
        start
        for start, end in spans
        for low, high in day_ranges
        if start <= high and low <= end
    }


def _aggregate_slots(messages: DataFrame) -> DataFrame:
    return messages.groupBy("writer_id", "slot").agg(
        F.min("written_at").alias("first_at"),
        F.max("written_at").alias("last_at"),
        F.count("*").alias("n_lines"),
        F.sum(arrays.size_or_zero(text.tokens("line"))).alias("n_tokens"),
        F.sum(arrays.size_or_zero(text.words("line"))).alias("cnt"),
    )


def _merge_sessions(stored: DataFrame, slots: DataFrame, gap_micros: int) -> DataFrame:
    """Merge new slots with stored sessions and return only the new or changed sessions.

    The ``absorbed`` column lists the superseded start times of the merged stored sessions.
    """
    intervals = stored.unionByName(slots, allowMissingColumns=True)
    is_stored = F.col("slot").isNull()
    order_cols = ["first_at", "slot"]
    previous_end = F.max("last_at").over(
        preceding_rows_window(["writer_id"], order_cols)
    )
    idle_micros = F.unix_micros("first_at") - F.unix_micros(previous_end)
    return (
        intervals.withColumn("opens", F.when(idle_micros > gap_micros, 1).otherwise(0))
        .withColumn("session", running_total("opens", ["writer_id"], order_cols))
        .groupBy("writer_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            F.collect_list(F.when(is_stored, F.col("first_at"))).alias("absorbed"),
            F.bool_and(is_stored).alias("untouched"),
        )
        .filter(~F.col("untouched"))
        .withColumn("absorbed", F.array_remove("absorbed", F.col("first_at")))
    )


def _with_distinct_word_count(
    sessions: DataFrame, store: Store, batch_words: DataFrame, gap_micros: int
) -> DataFrame:
    """Add ``n_words``: each session's distinct word count across stored words and ``batch_words``."""
    key_cols = list(SESSIONS.key)
    slot_numbers = F.sequence(
        period_number("first_at", gap_micros), period_number("last_at", gap_micros)
    )
    session_slots = sessions.withColumn("number", F.explode(slot_numbers))
    session_slots = session_slots.withColumn(
        "slot", F.timestamp_micros(F.col("number") * gap_micros)
    )
    stored_words = store.read(SLOT_WORDS, only=SLOT_WORDS.partitions_of(session_slots))
    writer_slot = F.struct("writer_id", "slot").alias("writer_slot")
    words = stored_words.union(batch_words).select(writer_slot, "word")
    distinct_counts = (
        join_lookup(words, session_slots.select(writer_slot, *key_cols), "writer_slot")
        .groupBy(*key_cols)
        .agg(F.count_distinct("word").alias("n_words"))
    )
    return sessions.join(distinct_counts, key_cols, "left").fillna(0, ["n_words"])


def stream_writer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return every writer's sessions, including open ones."""
    return replay_feed(spark, data_dir, keep_sessions).read(SESSIONS)
