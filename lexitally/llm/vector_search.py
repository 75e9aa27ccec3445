"""Approximate nearest neighbour search over balanced posting lists (SPANN; Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and vectors near a boundary are
replicated to several lists. Tasks hold only the centroid graph in memory. A query searches the
graph, selects the lists whose centroid distance is within a ratio of the nearest centroid's, and is
shuffled to those lists. The ratio is tuned against brute-force search to the smallest value that
reaches the target recall.

Input tables have ``vec_id`` and ``embedding`` columns; others are ignored. A row is dropped if its
id is null, or if its vector is null, all zeros, not of the most common dimension, or has a null or
non-finite component. Rows with the same id are deduplicated by keeping the minimum vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.tables import read_table
from lexitally.llm.tasks.centroids import CentroidGraph, fit_balanced_centroids
from lexitally.llm.tasks.postings import (
    post_vectors,
    route_queries,
    scan_all,
    scan_lists,
)
from lexitally.operators.ordering import top_per_group
from lexitally.sources.tables import create_literal_df
from lexitally.sources.workspace import materialize
from lexitally.tasks.matrices import to_matrix

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SAMPLE_ROWS_PER_LIST = 16
# The beam width must exceed the number of results, or the search gets stuck in local minima.
_EXTRA_SEARCH_WIDTH = 16


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and tuning an index.

    Centroids are fitted on a sample of at most ``sample_values`` scalar values, which bounds the
    data collected and broadcast. There is about one centroid per ``list_size`` vectors, limited by
    the sample size. A vector is assigned to up to ``max_replicas`` lists within ``replica_ratio``
    of its nearest centroid's distance. Lists of any length are scanned in cells of about
    ``cell_size`` vectors. Pruning is tuned to reach ``recall`` on ``tuning_queries`` sampled
    vectors.
    """

    list_size: int = 128
    sample_values: int = 2**23
    max_replicas: int = 4
    replica_ratio: float = 1.1
    cell_size: int = 4096
    recall: float = 0.98
    tuning_queries: int = 256
    seed: int = 0


DEFAULT_SETTINGS = IndexSettings()


class PruningParams(NamedTuple):
    """A query retrieves ``width`` centroids and keeps those within ``ratio`` of the nearest."""

    width: int
    ratio: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's ``k`` approximate nearest neighbours.

    The query's own id is excluded. ``score`` is the exact Euclidean distance, and ties are broken
    by ascending id. A query returns fewer than ``k`` rows only if there are too few vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    length_counts = (
        _filter_valid_vectors(vectors).groupBy(F.size("vector").alias("length")).count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return _rank_candidates(
            create_literal_df(vectors.sparkSession, [], _CANDIDATE_SCHEMA), k
        )
    index = VectorIndex(vectors, most_common["length"], k, settings)
    return index.search(queries, index.tune())


class VectorIndex:
    """Materialized posting lists for top-``k`` search.

    Requires at least one valid vector of length ``n_dimensions``.
    """

    def __init__(
        self, vectors: DataFrame, n_dimensions: int, k: int, settings: IndexSettings
    ) -> None:
        self._spark = vectors.sparkSession
        self._settings = settings
        self._n_dimensions, self._k = n_dimensions, k
        # Ties are broken by id, so only the first k + 1 copies of a vector can appear in a result.
        capped_df = top_per_group(self._one_per_id(vectors), ["vector"], ["id"], k + 1)
        self._rows = materialize(capped_df.drop("rank"))
        self._graph = self._fit_graph()

        replication = settings.max_replicas, settings.replica_ratio
        schema = self._rows.withColumns(
            {"list": F.col("id"), "own": F.lit(True)}
        ).schema
        assign_to_lists = partial(post_vectors, self._graph, *replication)
        self.postings = materialize(self._rows.mapInArrow(assign_to_lists, schema))
        n_cells = F.ceil(F.count("*") / settings.cell_size)
        self._lists = (
            self.postings.groupBy("list").agg(F.count_if("own"), n_cells).collect()
        )

    def tune(self) -> PruningParams:
        """Return the tightest pruning parameters that reach the target recall on a sample."""
        sample = self._sample(self._settings.tuning_queries, self._settings.seed + 1)
        scan = partial(scan_all, sample, self._k)
        ground_truth = _rank_candidates(
            self._rows.mapInArrow(scan, _CANDIDATE_SCHEMA), self._k
        )
        neighbour_lists = (
            self.postings.join(
                F.broadcast(ground_truth), F.col("id") == F.col("vec_id")
            )
            .groupBy("query_id", "vec_id")
            .agg(F.collect_list("list"))
            .collect()
        )
        if not neighbour_lists:
            return PruningParams(1, 1.0)
        ratios = {}
        for query_id, point in zip(
            sample["id"].tolist(), to_matrix(sample["vector"]), strict=True
        ):
            distances = np.linalg.norm(self._graph.centroids - point, axis=1).clip(
                min=1e-100
            )
            ratios[query_id] = distances / distances.min()
        required_ratios = [
            ratios[query_id][list_ids].min()
            for query_id, _, list_ids in neighbour_lists
        ]
        ratio = float(
            np.quantile(required_ratios, self._settings.recall, method="higher")
        )
        max_width = max(
            int((query_ratios <= ratio).sum()) for query_ratios in ratios.values()
        )
        return PruningParams(max_width + _EXTRA_SEARCH_WIDTH, ratio)

    def search(self, queries: DataFrame, pruning: PruningParams) -> DataFrame:
        """Return the top-``k`` (query_id, rank, vec_id, score) rows for any number of queries."""
        cell_counts = [(list_id, n_cells) for list_id, _, n_cells in self._lists]
        cell_counts_df = F.broadcast(
            create_literal_df(self._spark, cell_counts, "list bigint, n_cells bigint")
        )
        postings = self.postings.join(cell_counts_df, "list").withColumns(
            {"part": F.pmod(F.xxhash64("id"), "n_cells"), "is_query": F.lit(False)}
        )
        all_parts = F.explode(F.sequence(F.lit(0), F.col("n_cells") - 1))
        probes = self.probes(queries, pruning).join(cell_counts_df, "list")
        probes = probes.withColumn("part", all_parts).withColumn(
            "is_query", F.lit(True)
        )
        cell_id = F.col("part") * len(self._graph.centroids) + F.col("list")
        candidates = (
            postings.drop("own")
            .unionByName(probes)
            .select(cell_id.alias("cell"), "is_query", "id", "vector")
            .repartition("cell")
            .sortWithinPartitions("cell", "is_query")
            .mapInArrow(partial(scan_lists, self._k), _CANDIDATE_SCHEMA)
        )
        return _rank_candidates(candidates, self._k)

    def probes(self, queries: DataFrame, pruning: PruningParams) -> DataFrame:
        """Return one (id, vector, list) row for each posting list that a query probes."""
        primary_counts = np.zeros(len(self._graph.centroids), np.int64)
        for list_id, count, _ in self._lists:
            primary_counts[list_id] = count
        queries = self._one_per_id(queries)
        route = partial(route_queries, self._graph, primary_counts, *pruning, self._k)
        return queries.mapInArrow(route, queries.withColumn("list", F.col("id")).schema)

    def _fit_graph(self) -> CentroidGraph:
        settings = self._settings
        sample = self._sample(
            ceil(settings.sample_values / self._n_dimensions), settings.seed
        )
        target_n_lists = self._rows.count() / settings.list_size
        n_lists = ceil(min(target_n_lists, len(sample) / _SAMPLE_ROWS_PER_LIST))
        points = to_matrix(sample["vector"])
        return CentroidGraph(fit_balanced_centroids(points, n_lists, settings.seed))

    def _sample(self, n_rows: int, seed: int) -> pa.RecordBatch:
        """Sample the rows with the lowest id hashes.

        Prefiltering avoids having every task send its own top ``n_rows``.
        """
        uniform_hash = F.xxhash64(F.lit(seed), "id") / 2.0**64 + 0.5
        prefiltered_df = self._rows.filter(
            uniform_hash <= (2 * n_rows + 50) / self._rows.count()
        )
        return pa.concat_batches(
            prefiltered_df.orderBy(uniform_hash, "id")
            .limit(n_rows)
            .toArrow()
            .to_batches()
        )

    def _one_per_id(self, df: DataFrame) -> DataFrame:
        valid_df = _filter_valid_vectors(df).filter(
            F.size("vector") == self._n_dimensions
        )
        return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    # Spark sorts NaN above infinity, so the upper bound below also rejects NaN.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_nulls = F.forall("vector", lambda component: component.isNotNull())
    return df.filter(
        F.isnotnull("id") & has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    top_k_df = top_per_group(
        candidates.distinct(), ["query_id"], ["score", "vec_id"], k
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0)
    )
