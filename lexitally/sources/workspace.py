"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is written here outlives any executor. It is removed when the application ends.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lexitally.session import setting
from lexitally.sources.filesystem import Location, TemporaryFolder
from lexitally.sources.sizes import shuffle_partitions_for

_workspaces: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the temp directory."""
    context = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return configured_dir
    if re.fullmatch(r"local(\[.*\])?", context.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in this application's workspace."""
    return f"{_scope.get() or _get_workspace(spark)}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the ``with`` block on exit."""
    with TemporaryFolder(Location(spark, _get_workspace(spark)), "scope") as folder:
        token = _scope.set(folder.uri)
        try:
            yield
        finally:
            _scope.reset(token)


def _get_workspace(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _workspaces:
        workspace = TemporaryFolder(Location(spark, checkpoint_dir), "lexitally")
        workspace.remove_when_application_ends()
        _workspaces[cache_key] = workspace.uri
    return _workspaces[cache_key]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads it back.

    Shuffle files are cleaned up immediately instead of at a later garbage collection.
    """
    spark = df.sparkSession
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(Location(spark, path).pattern)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table to reuse the result or truncate its lineage.

    Unlike a checkpoint, a Parquet table gives the optimizer accurate size statistics and supports
    column pruning.
    """
    return write_table(df, new_scratch_path(df.sparkSession, "table"))


@contextmanager
def pinned(df: DataFrame, key_cols: Sequence[str]) -> Iterator[DataFrame]:
    """Persist ``df``, partitioned and sorted by ``key_cols``, and unpersist it on exit.

    Partitions lost with an executor are recomputed from the stored input.
    """
    partitioned = df.repartition(
        shuffle_partitions_for(df), *key_cols
    ).sortWithinPartitions(*key_cols)
    try:
        yield partitioned.persist()
    finally:
        partitioned.unpersist()
