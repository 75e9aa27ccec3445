"""Approximate nearest-neighbour search over files by cosine similarity, avoiding an all-pairs join.

A high cosine comes either from a few words weighted heavily in both files or from many common
words. For the first case, candidates come from the *champion lists* of a file's words, the files in
which each word has the highest weight (Manning, Raghavan and Schütze, 2008), and the best
candidates are then scored exactly. For the second, each file is scored exactly against the *hubs*,
the files most similar to the corpus as a whole. The numbers of champions and hubs are increased
until a sample of files reaches the target quality relative to a brute-force search.

Files are partitioned into blocks. Each block receives the data it needs once and computes its dot
products locally, so only the top few pairs per file are emitted as rows.
"""

from __future__ import annotations

from functools import partial
from math import log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import coalesce_zero, rounded_sort_key
from lexitally.operators.blocks import (
    block_of,
    choose_block_count,
    colocate_build_and_probe,
    cogroup_by_block,
)
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import top_per_group
from lexitally.plans.corpus import read_corpus_lines
from lexitally.plans.models.clusters import compute_normalized_tf_idf
from lexitally.sources.sizes import shuffle_partitions_for
from lexitally.sources.workspace import materialize
from lexitally.tasks.cosines import cosines_asked_for, find_exact_neighbours, shortlist

_INITIAL_CHAMPIONS = 64
_HUBS_PER_CHAMPION = 16
_COMPARISONS_PER_CHAMPION = 8
_CANDIDATES_PER_RESULT = 3
_BLOCK_CELLS = 2**21
_PAIRS_SCHEMA = "file_id bigint, other_file_id bigint, cosine double"


def find_related_files(
    lines: DataFrame, k: int = 5, quality: float = 0.95, sample_size: int = 200
) -> DataFrame:
    """Return (file_id, other_file_id, rank, cosine) for up to ``k`` neighbours of each file.

    Neighbours share at least one word. Cosines are exact and use the full TF-IDF vectors. On a
    sample of ``sample_size`` files, the returned cosines sum to at least ``quality`` times the sum
    for the true nearest neighbours.
    """
    if not 0 <= quality < 1:
        raise ValueError("quality must be at least 0 and below 1")
    tf_idf = compute_normalized_tf_idf(lines, min_files=1).withColumns(
        {"file_id": F.col("file_id").cast("long"), "word": F.xxhash64("word")}
    )
    tf_idf = materialize(tf_idf)
    n_blocks = choose_block_count(tf_idf, _BLOCK_CELLS)
    vectors = materialize(
        _build_sparse_vectors(tf_idf).withColumn("block", block_of("file_id", n_blocks))
    )
    centrality = materialize(_compute_centrality(tf_idf))
    sample_ids = (
        centrality.select("file_id").orderBy(F.xxhash64("file_id")).limit(sample_size)
    )
    sample, n_sample_blocks = _select_vector_blocks(vectors, sample_ids)
    target_score = quality * _sum_cosines(
        _top_k_pairs(_score_all_pairs(sample, n_sample_blocks, vectors, n_blocks, k), k)
    )

    def search(queries: DataFrame, n_query_blocks: int) -> DataFrame:
        candidate_pairs = _score_candidate_pairs(
            queries, vectors, champions, n_champions, k
        )
        return _top_k_pairs(
            candidate_pairs.union(
                _score_all_pairs(queries, n_query_blocks, hubs, n_hub_blocks, k)
            ),
            k,
        )

    n_champions = _INITIAL_CHAMPIONS
    while True:
        hub_ids = centrality.orderBy(F.desc("centrality"), "file_id").select("file_id")
        hub_ids = materialize(hub_ids.limit(n_champions * _HUBS_PER_CHAMPION))
        hubs, n_hub_blocks = _select_vector_blocks(vectors, hub_ids)
        champions = _build_champion_lists(
            join_lookup(tf_idf, hub_ids, "file_id", "anti"), n_champions
        )
        if _sum_cosines(search(sample, n_sample_blocks)) >= target_score:
            return search(vectors, n_blocks)
        n_champions *= 2


def _build_sparse_vectors(tf_idf: DataFrame) -> DataFrame:
    """Return one (file_id, words, values) sparse vector per file, with entries sorted by word."""
    return (
        tf_idf.repartition(shuffle_partitions_for(tf_idf), "file_id")
        .groupBy("file_id")
        .agg(F.sort_array(F.collect_list(F.struct("word", "value"))).alias("cells"))
        .select(
            "file_id",
            F.col("cells.word").alias("words"),
            F.col("cells.value").alias("values"),
        )
    )


def _compute_centrality(tf_idf: DataFrame) -> DataFrame:
    """Return (file_id, centrality), a sort key for the sum of a file's cosines with all others."""
    word_totals = tf_idf.groupBy("word").agg(
        F.sum("value").alias("total"), F.count("*").alias("n_files")
    )
    cosine_sum = F.sum(F.col("value") * (F.col("total") - F.col("value")))
    joined = join_lookup(tf_idf, word_totals, "word", rows_per_key="n_files")
    return joined.groupBy("file_id").agg(
        rounded_sort_key(cosine_sum).alias("centrality")
    )


def _select_vector_blocks(
    vectors: DataFrame, file_ids: DataFrame
) -> tuple[DataFrame, int]:
    """Return the vectors for ``file_ids``, reassigned to new blocks, and the number of blocks."""
    selected = materialize(join_lookup(vectors, file_ids, "file_id", "semi"))
    n_blocks = (
        1
        + selected.agg(coalesce_zero(F.sum(F.size("words")))).first()[0] // _BLOCK_CELLS
    )
    return selected.withColumn("block", block_of("file_id", n_blocks)), n_blocks


def _build_champion_lists(tf_idf: DataFrame, n_champions: int) -> DataFrame:
    """Materialize (word, files, values) with each word's top files in descending weight order."""
    top_files = top_per_group(
        tf_idf, ["word"], [F.desc("value"), "file_id"], n_champions
    )
    posting = F.struct("rank", "file_id", F.col("value").cast("float").alias("value"))
    champions = top_files.groupBy("word").agg(
        F.sort_array(F.collect_list(posting)).alias("best")
    )
    champions = champions.select("word", "best.file_id", "best.value")
    return materialize(champions.toDF("word", "files", "values"))


def _score_all_pairs(
    queries: DataFrame,
    n_query_blocks: int,
    targets: DataFrame,
    n_target_blocks: int,
    k: int,
) -> DataFrame:
    """Return each query's cosines with its ``k`` nearest files in every block of ``targets``."""
    query_block_ids, target_block_ids = (
        F.explode(F.lit(list(range(n)))) for n in (n_query_blocks, n_target_blocks)
    )
    block = F.col("block")
    other_block = F.col("partner")
    queries = queries.withColumn("partner", target_block_ids).withColumn(
        "block", other_block * n_query_blocks + block
    )
    targets = targets.withColumn("partner", query_block_ids).withColumn(
        "block", block * n_query_blocks + other_block
    )
    return cogroup_by_block(queries, targets).applyInArrow(
        lambda a, b: find_exact_neighbours(k, a, b), _PAIRS_SCHEMA
    )


def _score_candidate_pairs(
    queries: DataFrame,
    vectors: DataFrame,
    champions: DataFrame,
    n_champions: int,
    k: int,
) -> DataFrame:
    """Return each query's exact cosines with its best candidates from the champion lists."""
    n_candidates = k * (
        _CANDIDATES_PER_RESULT + int(log2(n_champions / _INITIAL_CHAMPIONS))
    )
    select_candidates = partial(
        shortlist, n_candidates, k + 1, n_champions * _COMPARISONS_PER_CHAMPION
    )
    block_words = materialize(
        queries.select("block", F.explode("words").alias("word")).distinct()
    )
    candidates = cogroup_by_block(
        queries, block_words.join(champions, "word")
    ).applyInArrow(
        lambda a, b: select_candidates(a, b),
        "block bigint, file_id bigint, askers array<bigint>",
    )
    candidate_vectors = materialize(candidates).join(vectors.drop("block"), "file_id")
    return colocate_build_and_probe(queries, candidate_vectors).mapInArrow(
        cosines_asked_for, _PAIRS_SCHEMA
    )


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` pairs with the highest cosine for each file."""
    order = [rounded_sort_key("cosine").desc(), "other_file_id"]
    ranked = top_per_group(pairs, ["file_id"], order, k)
    return ranked.select("file_id", "other_file_id", "rank", "cosine")


def _sum_cosines(pairs: DataFrame) -> float:
    return pairs.agg(coalesce_zero(F.sum("cosine"))).first()[0]


def related_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a "more like this" list of up to five files for each file in the corpus."""
    return find_related_files(read_corpus_lines(spark, data_dir))
