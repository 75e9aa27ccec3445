"""Weighted PageRank with a fixed number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.numbers import coalesce_zero, scalar_aggregate
from lexitally.operators.joins import edge_lookup, join_lookup
from lexitally.sources.tables import create_literal_df
from lexitally.sources.workspace import materialize

# Virtual node that pools the uniformly distributed rank mass: teleports and dangling nodes' scores.
_DANGLING_POOL_ID = -1
_CHECKPOINT_INTERVAL = 4


def pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return (node, score) for distinct (node, target, weight) links. Scores sum to 1.

    Every node must appear in the ``node`` column, with a null target if necessary. A node's score
    is its own rank mass plus an equal share of the pool. Each iteration is therefore one join and
    one aggregation, with no global total to wait for.
    """
    links = materialize(links)
    nodes = materialize(_build_nodes(links))
    ranks = create_literal_df(
        links.sparkSession, [(_DANGLING_POOL_ID, 1.0)], "id bigint, amount double"
    )
    teleport_mass = F.when(F.col("to") == _DANGLING_POOL_ID, 1 - damping).otherwise(0.0)
    new_rank = damping * F.sum(F.col("amount") * F.col("share")) + teleport_mass
    with edge_lookup(_build_edges(links, nodes), nodes, "id", "to") as join_edges:
        for iteration in range(1, iterations + 1):
            ranks = join_edges(ranks).groupBy("to").agg(new_rank).toDF("id", "amount")
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                ranks = materialize(ranks)
    pool_mass = scalar_aggregate(
        ranks.filter(F.col("id") == _DANGLING_POOL_ID), F.sum("amount")
    )
    score = coalesce_zero("amount") + pool_mass / scalar_aggregate(nodes, F.count("*"))
    return nodes.join(ranks, "id", "left").select("node", score.alias("score"))


def _build_nodes(links: DataFrame) -> DataFrame:
    out_weight = F.sum(F.when(F.col("target").isNotNull(), F.col("weight")))
    nodes = links.groupBy("node").agg(
        out_weight.alias("out_weight"), F.count("*").alias("n_links")
    )
    return nodes.withColumn("id", F.monotonically_increasing_id())


def _build_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (id, to, share) edges: the links, dangling nodes to the pool, and pool out-edges."""
    resolved = join_lookup(
        links, nodes.select("node", "id").toDF("target", "to"), "target"
    )
    transitions = join_lookup(resolved, nodes, "node", rows_per_key="n_links").select(
        "id", "to", (F.col("weight") / F.col("out_weight")).alias("share")
    )
    dangling = nodes.filter(F.col("out_weight").isNull()).select(
        "id", F.lit(_DANGLING_POOL_ID), F.lit(1.0)
    )
    # This self-loop keeps the pool node in the graph when there are no dangling nodes.
    self_loop = create_literal_df(
        links.sparkSession,
        [(_DANGLING_POOL_ID, _DANGLING_POOL_ID, 0.0)],
        transitions.schema.toDDL(),
    )
    direct_edges = materialize(transitions.union(dangling).union(self_loop))
    # Each node's share of the pool is propagated along that node's out-edges.
    pool_share = F.try_divide(F.sum("share"), F.lit(nodes.count()))
    pool_edges = direct_edges.groupBy("to").agg(pool_share.alias("share"))
    return direct_edges.unionByName(
        pool_edges.withColumn("id", F.lit(_DANGLING_POOL_ID))
    )
