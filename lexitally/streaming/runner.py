"""Write a stream to a store with exactly one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lexitally.sources.store import Commit, Store, Table
from lexitally.sources.workspace import scratch_scope

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def create_stream_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with streaming defaults. Existing settings take precedence."""
    # By default, Spark launches one task per new file just to look up its size.
    defaults = {
        _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism),
        **_STATE_STORE_DEFAULTS,
    }
    session = spark.newSession()
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def write_batches(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Commit], object],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch's new or changed rows."""

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_commit():
            with scratch_scope(store.spark), store.commit(batch_id) as commit:
                process_batch(batch, commit)
        elif batch_id == store.last_commit():
            # The stream stopped between the store's commit and Spark's. Rerun the batch only to save state.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The store {store.root.uri} is ahead of its stream's checkpoint"
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", (store.root / "_stream").uri)


def upsert_batches(
    aggregate: DataFrame, store: Store, table: Table
) -> DataStreamWriter:
    """Return a writer that upserts the changed rows of a streaming aggregate into ``table``."""
    return write_batches(
        aggregate, store, lambda batch, commit: commit.upsert(table, batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the stream last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
