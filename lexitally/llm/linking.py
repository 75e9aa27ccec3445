"""Build near-duplicate links from candidate buckets and assign each document to a group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.operators.components import connected_components
from lexitally.operators.joins import join_lookup
from lexitally.sources.workspace import materialize

# Takes rows sorted by ``tile`` and yields (a, b) links connecting the near duplicates in each tile.
TileLinker = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def link_buckets(
    members: DataFrame, node_col: str, linker: TileLinker, part_size: int
) -> DataFrame:
    """Return (a, b) links connecting all near-duplicate ``node_col`` values in the same ``bucket``.

    A tile is a set of rows that are compared with each other. A normal bucket is a single tile. A
    skewed bucket is hash-partitioned into a ring of parts of about ``part_size`` rows, and each
    pair of adjacent parts forms a tile. This pass takes linear work and connects most of a group of
    near duplicates. Rows it leaves unconnected are then compared with the whole bucket, so the
    result does not depend on ``part_size``.
    """
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("n_members"))
    skewed_buckets = materialize(
        bucket_sizes.filter(F.col("n_members") > 2 * part_size)
    )
    if skewed_buckets.isEmpty():
        return _link_tiles(members, F.array(F.lit(0)), linker)

    with_sizes = join_lookup(
        members, skewed_buckets, "bucket", "left", rows_per_key="n_members"
    )
    n_parts = F.coalesce(F.ceil(F.col("n_members") / part_size), F.lit(1))
    part = F.pmod(F.xxhash64("bucket", node_col), n_parts)
    ring_tiles = F.array_distinct(F.array(part, (part + 1) % n_parts))
    components = materialize(
        connected_components(_link_tiles(with_sizes, ring_tiles, linker))
    )

    skewed_members = with_sizes.filter(F.isnotnull("n_members")).drop("n_members")
    remaining_links = _link_outside_core(
        _add_component(skewed_members, node_col, components),
        node_col,
        linker,
        part_size,
    )
    return components.toDF("a", "b").unionByName(remaining_links)


def _link_outside_core(
    members: DataFrame, node_col: str, linker: TileLinker, part_size: int
) -> DataFrame:
    """Compare all pairs in each bucket, except those within its largest component (the *core*).

    Non-core parts are numbered first and are paired with every part. Core parts are numbered after
    them and need not be paired with each other. A bucket with only core rows produces no tiles.
    """
    component_sizes = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size")
    )
    cores = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("size", "component")).alias("core"),
        F.sum("size").alias("n_members"),
    )
    n_non_core = F.col("n_members") - F.col("core.size")
    unresolved = join_lookup(
        members, cores.filter(n_non_core > 0), "bucket", rows_per_key="n_members"
    )

    n_non_core_parts, n_core_parts = (
        F.ceil(n / part_size) for n in (n_non_core, F.col("core.size"))
    )
    in_core = F.col("component") == F.col("core.component")
    node_hash = F.xxhash64(node_col)
    part = F.when(in_core, n_non_core_parts + F.pmod(node_hash, n_core_parts))
    part = part.otherwise(F.pmod(node_hash, n_non_core_parts))
    n_paired_parts = F.when(in_core, n_non_core_parts).otherwise(
        n_non_core_parts + n_core_parts
    )
    tiles = F.transform(
        F.array_remove(F.sequence(F.lit(0), n_paired_parts - 1), F.col("part")),
        lambda other_part: F.array(
            F.least("part", other_part), F.greatest("part", other_part)
        ),
    )
    return _link_tiles(unresolved.withColumn("part", part), tiles, linker)


def _link_tiles(members: DataFrame, tiles: Column, linker: TileLinker) -> DataFrame:
    """Replicate each row to its ``tiles`` within its bucket, then run ``linker`` on each tile."""
    return (
        members.withColumn("tile", F.explode(tiles))
        .withColumn("tile", F.xxhash64("bucket", "tile"))
        .drop("bucket", "n_members", "component", "core", "part")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(linker, "a bigint, b bigint")
    )


def assign_group_labels(
    members: DataFrame, node_col: str, links: DataFrame
) -> DataFrame:
    """Add ``first``, the smallest ``key`` in each row's connected component.

    ``members`` should already be materialized. Rows are connected if they have the same integer
    ``node_col`` value or if a path of (a, b) links joins their values.
    """
    with_components = materialize(
        _add_component(members, node_col, connected_components(links))
    )
    groups = with_components.groupBy("component").agg(
        F.min("key").alias("first"), F.count("*").alias("n_members")
    )
    duplicate_groups = groups.filter(F.col("n_members") > 1)
    labelled = join_lookup(
        with_components, duplicate_groups, "component", "left", rows_per_key="n_members"
    )
    return labelled.select(*members.columns, F.coalesce("first", "key").alias("first"))


def _add_component(
    members: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    joined = join_lookup(
        members, components.withColumnRenamed("id", node_col), node_col, "left"
    )
    return joined.withColumn("component", F.coalesce("component", node_col))
