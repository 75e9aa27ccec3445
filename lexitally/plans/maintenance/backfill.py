"""Daily word counts partitioned by event date and backfilled with late-arriving messages."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.times import utc_day
from lexitally.operators.tokens import extract_words
from lexitally.plans.maintenance.ledger import get_pending_batch
from lexitally.sources.store import Store, Table
from lexitally.sources.tables import SCHEMAS, read_table
from lexitally.sources.workspace import materialize, new_scratch_path

DAILY_COUNTS = Table(
    "daily_counts",
    "day date, word string, cnt bigint, late_cnt bigint",
    partition="day",
)
UNTIMED_MESSAGES = Table("untimed_messages", SCHEMAS["line_feed"])


def backfill(store: Store, feed: DataFrame, max_dates: int | None = None) -> list[date]:
    """Add the word counts of unprocessed messages and return their arrival dates.

    Only the partitions for those messages' event dates (``written_at``) are overwritten. An arrival
    date may be incomplete: the next run picks up its remaining messages. ``max_dates`` limits the
    arrival dates per run and defers later ones to the next run.
    """
    arrival_date = utc_day("arrived_at")
    incoming_ids = feed.select(
        arrival_date.alias("day"), F.col("message_id").alias("id")
    )
    if not (batch := get_pending_batch(store, incoming_ids, max_dates)):
        return []
    # A plain timestamp predicate is pushed down to the scan, which skips already processed data.
    batch_start = datetime.combine(batch.days[0], time.min, UTC)
    messages = (
        feed.filter(
            (F.col("arrived_at") >= batch_start) & arrival_date.isin(batch.days)
        )
        .dropDuplicates(["message_id"])
        .join(batch.ids.select(F.col("id").alias("message_id")), "message_id")
    )
    missing_event_time = F.col("written_at").isNull()

    event_date = utc_day("written_at")
    dated_messages = messages.filter(~missing_event_time).select(
        "message_id",
        event_date.alias("day"),
        (arrival_date > event_date).alias("late"),
        "line",
    )
    new_counts = materialize(
        extract_words(dated_messages, "line")
        .groupBy("day", "word")
        .agg(F.count("*").alias("cnt"), F.count_if("late").alias("late_cnt"))
    )
    totals = (
        new_counts.unionByName(
            store.read(DAILY_COUNTS, only=DAILY_COUNTS.partitions_of(new_counts))
        )
        .groupBy("day", "word")
        .agg(F.sum("cnt").alias("cnt"), F.sum("late_cnt").alias("late_cnt"))
    )
    with store.commit() as commit:
        commit.replace_partitions(DAILY_COUNTS, totals)
        commit.append(UNTIMED_MESSAGES, messages.filter(missing_event_time))
        batch.record(commit)
    return batch.days


def daily_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the first week of arrivals and then the rest, and return the stored daily counts."""
    store = Store(spark, new_scratch_path(spark, "daily"))
    feed = read_table(spark, data_dir, "line_feed")
    backfill(store, feed, max_dates=7)
    backfill(store, feed)
    return store.read(DAILY_COUNTS)
