"""Streaming source for the message queue, which delivers messages as Parquet files in a folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lexitally.sources.listing import NO_FILE_AGE_LIMIT_OPTIONS
from lexitally.sources.tables import SCHEMAS
from lexitally.tasks.rows import drop_nearby_copies


def read_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the feed as a stream, including redelivered messages."""
    return (
        spark.readStream.schema(SCHEMAS["line_feed"])
        .options(**NO_FILE_AGE_LIMIT_OPTIONS)
        .parquet(input_dir)
    )


def deduplicate_messages(feed: DataFrame, max_disorder: str | None = None) -> DataFrame:
    """Deduplicate messages by ``message_id``.

    By default every ID is kept in state, which is correct for any delivery order. Set
    ``max_disorder`` (such as "2 hours") to bound the state with a watermark, provided no message is
    first delivered further than that behind the latest ``arrived_at``. Older deliveries can then
    only be duplicates, and are dropped.
    """
    # Streaming dropDuplicates has no map-side step, so deduplicate locally before the shuffle.
    # Otherwise all duplicates of a message stuck in a retry loop would be sent to a single task.
    locally_deduped = feed.mapInArrow(
        partial(drop_nearby_copies, "message_id"), feed.schema
    )
    if max_disorder is None:
        return locally_deduped.dropDuplicates(["message_id"])
    watermarked = locally_deduped.withWatermark("arrived_at", max_disorder)
    return watermarked.dropDuplicates(["message_id", "arrived_at"])
