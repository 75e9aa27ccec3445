"""Community detection by modularity-maximizing label propagation (Barber and Clark, 2009)."""

from __future__ import annotations

from itertools import count
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.numbers import scalar_aggregate
from lexitally.operators.joins import edge_lookup, join_lookup
from lexitally.sources.workspace import materialize

# Bounds on the fraction of nodes updated per iteration. Updating all of them at once could make
# neighbours swap labels indefinitely.
_MOST_MOVING, _LEAST_MOVING = 0.75, 0.2
# Small enough that it only breaks ties between equal gains.
_TIE_BREAK_EPSILON = 1e-9


def detect_communities(links: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return (node, community, strength) for distinct undirected (a, b, weight) edges.

    Node ids must be integers. Each node starts in its own community. In each iteration it moves to
    the neighbouring community where its edge weight most exceeds the weight expected from that
    community's volume, which stops hubs from absorbing the graph. Iteration stops when the best
    moves of all nodes combined would add at most ``tolerance`` to the modularity.
    ``strength`` is the node's weighted degree; integer weights make the result deterministic.
    """
    symmetric = links.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "other"), "weight"
    )
    nodes = materialize(
        symmetric.groupBy("node")
        .agg(F.sum("weight").alias("strength"), F.count("*").alias("n_edges"))
        .withColumn(
            "share", F.col("strength") / scalar_aggregate(symmetric, F.sum("weight"))
        )
    )
    # Zero-weight self-loops make each node's current community one of its candidates.
    with_self_loops = symmetric.union(nodes.select("node", "node", F.lit(0)))
    edges = materialize(
        join_lookup(with_self_loops, nodes, "node", rows_per_key="n_edges")
    )

    assignments = nodes.withColumn("community", F.col("node"))
    move_fraction, previous_gain = _MOST_MOVING, inf
    with edge_lookup(edges, nodes, "other", "node") as join_edges:
        for seed in count():
            labelled = join_edges(
                assignments.select(F.col("node").alias("other"), "community")
            )
            assignments = materialize(_find_best_moves(labelled, assignments))
            total_gain = (
                assignments.agg(2 * F.sum("gain") / F.sum("strength")).first()[0] or 0
            )
            if total_gain <= tolerance + 4 * _TIE_BREAK_EPSILON:
                return assignments.select("node", "community", "strength")
            if total_gain >= previous_gain:
                # Damp oscillation by moving fewer nodes per iteration.
                move_fraction = max(move_fraction / 2, _LEAST_MOVING)
            previous_gain = total_gain
            draw = F.pmod(F.xxhash64("node", F.lit(str(seed))), F.lit(100)) / 100
            community = F.when(draw < move_fraction, F.col("best")).otherwise(
                F.col("community")
            )
            assignments = assignments.withColumn("community", community)


def _find_best_moves(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each node's current ``community``, its ``best`` one, and the move's weight ``gain``.

    Each row of ``edges`` must be labelled with the community of its ``other`` endpoint.
    """
    volumes = assignments.groupBy("community").agg(
        F.sum("strength").alias("volume"), F.sum("n_edges").alias("n_offers")
    )
    node_cols = ["node", "strength", "n_edges"]
    is_own = F.col("is_own")
    candidates = edges.groupBy(*node_cols, "share", "community").agg(
        F.sum("weight").alias("weight"),
        F.bool_or(F.col("node") == F.col("other")).alias("is_own"),
    )
    volume_without_node = F.col("volume") - F.when(is_own, F.col("strength")).otherwise(
        0
    )
    tie_break = F.xxhash64("community") * (_TIE_BREAK_EPSILON / 2**63)
    excess_weight = F.col("weight") - F.col("share") * volume_without_node + tie_break
    return (
        join_lookup(candidates, volumes, "community", rows_per_key="n_offers")
        .groupBy(*node_cols)
        .agg(
            F.max(F.when(is_own, F.col("community"))).alias("community"),
            F.max_by("community", excess_weight).alias("best"),
            (F.max(excess_weight) - F.max(F.when(is_own, excess_weight))).alias("gain"),
        )
    )
