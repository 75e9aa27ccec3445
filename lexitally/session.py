"""SparkSession setup and default configuration for the jobs in this package.

These settings do not affect results, so all functions also work with an externally created session.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied only to keys that the cluster or the caller has not already set.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Text is expensive to process per byte and often arrives in small files. A low open cost
    # allows smaller splits and packs more small files into each partition.
    "spark.sql.files.openCostInBytes": "256k",
    # Lets a task keep one sketch per source and letter in memory, avoiding sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one from spark-submit."""
    builder = SparkSession.builder.appName("lexitally").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Streaming and iterative jobs rerun the same plans, so cache more generated code.
            "spark.sql.codegen.cache.maxEntries": "4000",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
