"""Block partitioning for sparse matrices, so data shared within a block is shuffled only once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from lexitally.sources.sizes import shuffle_partitions_for
from lexitally.sources.workspace import pinned

# Blocks with fewer cells than this do not justify the overhead of a separate task.
_MIN_BLOCK_CELLS = 2**15


def choose_block_count(cells: DataFrame, max_block_cells: int) -> int:
    """Return a block count that uses all cores and caps blocks near ``max_block_cells`` cells."""
    n_cells = cells.count()
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(n_cells / max_block_cells), min(n_cores, 1 + n_cells // _MIN_BLOCK_CELLS)
    )


def block_of(key: str, n_blocks: int) -> Column:
    """Hash ``key`` to a ``block`` id in the range [0, ``n_blocks``)."""
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("block")


@contextmanager
def kept_in_place(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` partitioned by ``block``, so that a cogroup shuffles only the other side."""
    with pinned(df, ["block"]) as cached_df:
        # Spark only uses a cache's partitioning once the cache is populated.
        cached_df.count()
        yield cached_df


def cogroup_by_block(left: DataFrame, right: DataFrame) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``block``, without letting Spark coalesce small partitions."""
    n_partitions = max(map(shuffle_partitions_for, (left, right)))
    # Re-alias the columns to avoid ambiguous references when both sides share a source.
    left, right = (
        df.toDF(*df.columns).repartition(n_partitions, "block") for df in (left, right)
    )
    return left.groupBy("block").cogroup(right.groupBy("block"))


def colocate_build_and_probe(build_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    """Co-locate both sides by ``block`` for :func:`lexitally.tasks.rows.cogroup_blocks`.

    Only the build side of a block has to fit in memory; the probe side can be any size.
    """
    combined = build_df.withColumn("guest", F.lit(0)).unionByName(
        probe_df.withColumn("guest", F.lit(1)), allowMissingColumns=True
    )
    partitioned = combined.repartition(shuffle_partitions_for(combined), "block")
    return partitioned.sortWithinPartitions("block", "guest")
