"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.operators.joins import join_lookup
from lexitally.sources.sizes import estimate_size_bytes
from lexitally.sources.workspace import materialize
from lexitally.tasks.graphs import local_roots

# The more edges each task processes, the fewer iterations are needed.
_LINK_BYTES_PER_TASK = 16 * 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for undirected (a, b) edges between integer ids, ignoring self-loops.

    In each iteration, every task computes the components of its own edges, and each node is merged
    into the lowest-hash node that any task connected it to. That is at least as good as picking its
    lowest-hash neighbour, so the graph shrinks by a constant factor and even a long chain needs
    only O(log n) iterations. No component has to fit in a single task.
    """
    edges = materialize(_normalize_links(edges))
    parent_maps: list[DataFrame] = []
    while not parent_maps or not edges.isEmpty():
        parent_maps.append(materialize(_choose_parents(edges, seed=len(parent_maps))))
        edges = materialize(_normalize_links(_contract(edges, parent_maps[-1])))

    components = parent_maps.pop().select("id", F.col("parent").alias("component"))
    for parents in reversed(parent_maps):
        joined = join_lookup(
            parents, components.toDF("parent", "component"), "parent", "left"
        )
        components = joined.select(
            "id", F.coalesce("component", "parent").alias("component")
        )
    return components


def _normalize_links(edges: DataFrame) -> DataFrame:
    no_loops = edges.filter(F.col("a") != F.col("b"))
    return no_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        # The hash is a bijection on 64-bit integers, so priorities never tie.
        return F.xxhash64(F.lit(str(seed)), node_col).alias(f"{node_col}_priority")

    return (
        edges.coalesce(1 + estimate_size_bytes(edges) // _LINK_BYTES_PER_TASK)
        .select("a", "b", priority("a"), priority("b"))
        .mapInArrow(local_roots, "id bigint, root bigint, n_links bigint")
        .groupBy("id")
        .agg(
            F.min_by("root", priority("root")).alias("parent"),
            F.sum("n_links").alias("n_links"),
        )
    )


def _contract(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        lookup = parents.withColumnRenamed("id", endpoint)
        joined = join_lookup(edges, lookup, endpoint, rows_per_key="n_links")
        edges = joined.withColumn(endpoint, F.col("parent")).select("a", "b")
    return edges
