"""Estimate DataFrame sizes and partition counts without triggering a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Roughly the size of a serialized task, so broadcasting always beats shuffling the other side.
ALWAYS_BROADCAST_BYTES = 64 * 2**10
_MIN_PARTITION_BYTES = 512 * 2**10
_ROW_GROUP_BYTES = 128 * 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, derived from the source files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are tiny, or within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= max(threshold, ALWAYS_BROADCAST_BYTES)


def get_split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes (``spark.sql.files.maxPartitionBytes``)."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_partitions_for(rows: DataFrame, growth_factor: int = 1) -> int:
    """Return a size-based partition count for shuffles that AQE cannot coalesce.

    The result is capped at ``spark.sql.shuffle.partitions``. ``growth_factor`` is how many times
    larger the data is expected to be by the time it is shuffled.
    """
    n_partitions = 1 + growth_factor * estimate_size_bytes(rows) // _MIN_PARTITION_BYTES
    return min(n_partitions, get_shuffle_partitions(rows.sparkSession))


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a Parquet-backed ``df`` by ``key`` if its scan would use at most half the cores.

    Each row group is read by a single task, so the number of splits is the number of files or of
    full row groups, whichever is greater.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = max(len(df.inputFiles()), estimate_size_bytes(df) // _ROW_GROUP_BYTES)
    return df.repartition(n_cores, key) if 2 * n_splits <= n_cores else df
