"""File clustering using k-means over TF-IDF vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import coalesce_zero, scalar_aggregate
from lexitally.operators.joins import edge_lookup, join_lookup
from lexitally.operators.vectors import feature_vectors, merge_closest
from lexitally.plans.corpus import (
    read_corpus_lines,
    compute_document_frequencies,
    count_words_per_file,
    count_distinct_files,
)
from lexitally.sources.workspace import materialize

_NUM_HASH_FEATURES = 2**12
_SEEDS_PER_CLUSTER = 3
# Floating-point tolerance for comparing distances.
_EPSILON = 1e-12


def cluster_files(lines: DataFrame, k: int = 8, tolerance: float = 0.015) -> DataFrame:
    """Return (file_id, cluster, distance), where ``distance`` is squared distance to the centroid.

    Clusters are initialized cheaply from fixed-width, feature-hashed vectors. They are then refined
    on the full vectors until the fraction of files that would be reassigned is at most
    ``tolerance``. Centroids have an entry for every word, so they are kept in a DataFrame and
    joined rather than collected to the driver.
    """
    tf_idf = materialize(compute_normalized_tf_idf(lines))
    if tf_idf.isEmpty():
        return tf_idf.select(
            "file_id", F.lit(0).alias("cluster"), F.col("value").alias("distance")
        )
    assignments = _initialize_clusters(tf_idf, k)
    with edge_lookup(tf_idf, assignments, "file_id", "word") as join_by_file:
        centroids = materialize(
            _compute_centroids(join_by_file(assignments), assignments, k)
        )
        with edge_lookup(tf_idf, centroids, "word", "file_id") as join_by_word:
            while True:
                distances = materialize(
                    _compute_centroid_distances(
                        join_by_word(centroids), centroids, assignments, k
                    )
                )
                if (
                    next_cluster := _propose_reassignment(distances, k, tolerance)
                ) is None:
                    return distances.select("file_id", "cluster", "distance")
                assignments = distances.select("file_id", next_cluster.alias("cluster"))
                centroids = materialize(
                    _compute_centroids(join_by_file(assignments), assignments, k)
                )


def _propose_reassignment(
    distances: DataFrame, k: int, tolerance: float
) -> Column | None:
    """Return an expression for each file's next cluster, or ``None`` on convergence.

    Reseeding empty clusters and reassigning to the nearest centroid both reduce the total distance.
    """
    is_reassigned = F.col("nearest") != F.col("cluster")
    used_clusters, reassigned_fraction = distances.agg(
        F.collect_set("cluster"), F.avg(is_reassigned.cast("int"))
    ).first()
    if reseed_exprs := _reseed_empty_clusters(
        distances, sorted(set(range(k)) - set(used_clusters))
    ):
        return F.coalesce(*reseed_exprs, "cluster")
    return F.col("nearest") if reassigned_fraction > tolerance else None


def compute_normalized_tf_idf(lines: DataFrame, min_files: int = 5) -> DataFrame:
    """Return the non-zero entries of the L2-normalized TF-IDF vectors as (file_id, word, value)."""
    term_counts = materialize(count_words_per_file(lines))
    vocabulary = (
        compute_document_frequencies(term_counts)
        .withColumn("rarity", F.ln(count_distinct_files(lines) / F.col("n_files")))
        .filter((F.col("n_files") >= min_files) & (F.col("rarity") > 0))
    )
    tf_idf = join_lookup(
        term_counts, materialize(vocabulary), "word", rows_per_key="n_files"
    ).select("file_id", "word", (F.col("cnt") * F.col("rarity")).alias("value"))
    norms = tf_idf.groupBy("file_id").agg(
        F.sqrt(F.sum(F.pow("value", 2))).alias("norm"), F.count("*").alias("n_words")
    )
    return join_lookup(tf_idf, norms, "file_id", rows_per_key="n_words").select(
        "file_id", "word", (F.col("value") / F.col("norm")).alias("value")
    )


def _initialize_clusters(tf_idf: DataFrame, k: int) -> DataFrame:
    """Fit more than ``k`` clusters and merge the closest, so true clusters are rarely missed."""
    word_hash = F.xxhash64("word")
    # MLlib fails if two initial centers coincide, so add jitter to separate duplicate vectors.
    jitter = 1 + 1e-6 * F.xxhash64("file_id") / 2.0**63
    hashed_features = tf_idf.groupBy(
        "file_id", F.pmod(word_hash, F.lit(_NUM_HASH_FEATURES)).alias("index")
    ).agg((jitter * F.sum(F.signum(word_hash) * F.col("value"))).alias("value"))
    vectors = feature_vectors(hashed_features, "file_id", _NUM_HASH_FEATURES)
    n_seeds = min(k * _SEEDS_PER_CLUSTER, vectors.count())
    model = KMeans(k=n_seeds, initMode="random", maxIter=12, seed=0).fit(vectors)
    cluster_mapping = merge_closest(
        model.clusterCenters(), model.summary.clusterSizes, k
    )
    cluster = F.get(F.lit(cluster_mapping), "prediction")
    return materialize(
        model.transform(vectors).select("file_id", cluster.alias("cluster"))
    )


def _compute_centroids(tf_idf: DataFrame, assignments: DataFrame, k: int) -> DataFrame:
    """Return (word, means), where ``means`` holds the word's value in each cluster's centroid.

    ``tf_idf`` must include each file's ``cluster``.
    """
    cluster_filters = [F.col("cluster") == cluster for cluster in range(k)]
    cluster_sizes = scalar_aggregate(
        assignments, F.array(*map(F.count_if, cluster_filters))
    )
    means = F.array(
        *(
            coalesce_zero(F.sum(F.when(in_cluster, F.col("part"))))
            for in_cluster in cluster_filters
        )
    )
    return (
        tf_idf.withColumn("part", F.col("value") / F.get(cluster_sizes, "cluster"))
        .groupBy("word")
        .agg(means.alias("means"))
    )


def _compute_centroid_distances(
    tf_idf: DataFrame, centroids: DataFrame, assignments: DataFrame, k: int
) -> DataFrame:
    """Return each file's squared ``distance`` to its own centroid and its ``nearest`` cluster."""
    centroid_values = [F.col("means")[cluster] for cluster in range(k)]
    squared_norms = scalar_aggregate(
        centroids, F.array(*(F.sum(value * value) for value in centroid_values))
    )
    dot_products = F.array(
        *(F.sum(F.col("value") * value) for value in centroid_values)
    )
    # |x - mean|^2 = 1 - 2 x.mean + |mean|^2, so only the file's non-zero entries are needed.
    distances = F.zip_with(
        "products",
        "squares",
        lambda dot, squared_norm: F.abs(1 - 2 * dot + squared_norm),
    )
    current_distance = F.get("distances", "cluster")
    min_distance = F.array_min("distances")
    closer_cluster = F.when(
        min_distance < current_distance - _EPSILON,
        F.array_position("distances", min_distance).cast("int") - 1,
    )
    return (
        tf_idf.groupBy("file_id")
        .agg(dot_products.alias("products"))
        .join(assignments, "file_id")
        .withColumn("squares", squared_norms)
        .withColumn("distances", distances)
        .withColumns(
            {
                "distance": current_distance,
                "nearest": F.coalesce(closer_cluster, "cluster"),
            }
        )
        .select("file_id", "cluster", "distance", "nearest")
    )


def _reseed_empty_clusters(
    distances: DataFrame, empty_clusters: list[int]
) -> list[Column]:
    """Return expressions that move the files farthest from their centroids into empty clusters.

    Each empty cluster gets at most one file. Files that coincide with their centroid are skipped.
    """
    if not empty_clusters:
        return []
    outliers = distances.filter(F.col("distance") > _EPSILON).orderBy(
        F.desc("distance"), "file_id"
    )
    return [
        F.when(F.col("file_id") == outlier.file_id, cluster)
        for outlier, cluster in zip(
            outliers.take(len(empty_clusters)), empty_clusters, strict=False
        )
    ]


def file_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the files of the corpus into eight clusters by TF-IDF similarity."""
    return cluster_files(read_corpus_lines(spark, data_dir))
