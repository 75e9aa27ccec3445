"""Track which file or message IDs a store has already processed, partitioned by day.

IDs are compared only for days whose digest has changed. This allows an incomplete day to be
processed without every run having to compare its input against the full history.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.numbers import to_decimal
from lexitally.sources.store import Commit, Store, Table
from lexitally.sources.tables import create_literal_df
from lexitally.sources.workspace import materialize

APPLIED_DAYS = Table("applied_days", "day date, digest string")
APPLIED_IDS = Table("applied_ids", "day date, id bigint", partition="day")


class PendingBatch(NamedTuple):
    """The digest of each day to process, in date order, and the unprocessed (day, id) rows."""

    digests: dict[date, str]
    ids: DataFrame

    @property
    def days(self) -> list[date]:
        return list(self.digests)

    def record(self, commit: Commit) -> None:
        """Mark the batch as processed in the same commit that writes its counts."""
        digests_df = create_literal_df(
            commit.store.spark, list(self.digests.items()), APPLIED_DAYS.schema
        )
        commit.append(APPLIED_DAYS, digests_df.coalesce(1))
        commit.append(APPLIED_IDS, self.ids)


def get_pending_batch(
    store: Store, incoming_ids: DataFrame, max_days: int | None
) -> PendingBatch | None:
    """Return the unprocessed (day, id) rows of the oldest ``max_days`` changed days.

    Returns ``None`` if no day has changed.
    """
    digest = F.sum(to_decimal(F.xxhash64("id"))).cast("string")
    daily_digests = incoming_ids.groupBy("day").agg(digest.alias("digest"))
    changed_days = daily_digests.join(
        store.read(APPLIED_DAYS), ["day", "digest"], "anti"
    )
    if not (pending_days := dict(sorted(changed_days.collect())[:max_days])):
        return None
    candidate_ids = incoming_ids.filter(F.col("day").isin(*pending_days)).distinct()
    new_ids = candidate_ids.join(
        store.read(APPLIED_IDS, only=pending_days), ["day", "id"], "anti"
    )
    return PendingBatch(pending_days, materialize(new_ids))
