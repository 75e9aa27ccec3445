"""Count-based word embeddings: a truncated SVD of positive pointwise mutual information (PPMI).

Levy, Goldberg and Dagan (2015) show that these are competitive with trained embeddings. Computing
them takes two passes over the text. The matrix and its factors stay distributed, and only square
matrices of the embedding dimension are collected to the driver, so the vocabulary can be any size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.operators.blocks import kept_in_place
from lexitally.operators.cooccurrence import (
    TileGrid,
    count_pairs,
    count_partial_cooccurrences,
    add_expected_counts,
)
from lexitally.operators.counts import count_words
from lexitally.operators.tokens import tokenize
from lexitally.operators.vectors import (
    gram_matrix,
    has_levelled_off,
    most_similar,
    sum_arrays,
    times,
)
from lexitally.plans.corpus import read_corpus_lines
from lexitally.sources.workspace import materialize
from lexitally.tasks.meetings import multiply_tile

# Singular values at or below this fraction of the largest are treated as rounding error.
_NEGLIGIBLE_THRESHOLD = 1e-5
_MATRIX_SCHEMA = "id bigint, row array<double>"


def find_similar_words(
    lines: DataFrame,
    k: int = 5,
    dimensions: int = 48,
    reach: int = 4,
    min_count: int = 10,
    tolerance: float = 0.1,
) -> DataFrame:
    """Compute embeddings and nearest neighbours for words occurring at least ``min_count`` times.

    Returns (word, cnt, vector, similar_words, similarities). A word's contexts are the tokens
    within ``reach`` positions that also meet ``min_count``, regardless of their first character.
    Words with no context are omitted. Vectors are L2-normalized, and the top ``k`` neighbours found
    by :func:`most_similar` are listed by descending cosine similarity. Factorization stops when an
    iteration improves the sum of the singular values by less than ``tolerance``.
    """
    counts = count_words(tokenize(lines.select("line"), "line"))
    vocabulary = materialize(counts.filter(F.col("cnt") >= min_count))
    grid = TileGrid(vocabulary, reach)
    with kept_in_place(_build_association_matrix(lines, grid, reach)) as matrix:
        factors = _factorize(matrix, grid, dimensions, tolerance).withColumnRenamed(
            "id", "number"
        )

    norm = F.sqrt(F.aggregate("row", F.lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = F.transform("row", lambda x: x / F.col("norm")).cast("array<float>")
    embeddings = materialize(
        grid.numbered(vocabulary.filter(text.is_word("word")))
        .join(factors.withColumn("norm", norm).filter(F.col("norm") > 0), "number")
        .select("word", "cnt", unit_vector.alias("vector"))
    )
    ranked_neighbours = F.sort_array(
        F.collect_list(F.struct("rank", "other", "cosine"))
    ).alias("listed")
    neighbours = (
        most_similar(embeddings, "word", k).groupBy("word").agg(ranked_neighbours)
    )
    return embeddings.join(neighbours, "word", "left").select(
        "word",
        "cnt",
        "vector",
        F.coalesce("listed.other", F.array()).alias("similar_words"),
        F.coalesce("listed.cosine", F.array()).alias("similarities"),
    )


def _build_association_matrix(
    lines: DataFrame, grid: TileGrid, reach: int
) -> DataFrame:
    """Build one half of the symmetric token PPMI matrix as sparse (block, a, b, values) rows."""
    pairs = materialize(
        count_pairs(
            count_partial_cooccurrences(lines, text.tokens("line"), reach, grid), grid
        )
    )
    # Add-one smoothing keeps a single co-occurrence of two rare tokens from looking significant.
    pmi = F.zip_with(
        "cnt",
        "chance",
        lambda observed, expected: F.ln((observed + 1) / (expected + 1)).cast("float"),
    )
    positive_entries = F.filter(
        F.arrays_zip("b", pmi.alias("value")), lambda entry: entry.value > 0
    )
    return (
        add_expected_counts(pairs, grid)
        .select("block", "a", positive_entries.alias("cells"))
        .select("block", "a", "cells.b", F.col("cells.value").alias("values"))
    )


def _factorize(
    matrix: DataFrame, grid: TileGrid, dimensions: int, tolerance: float
) -> DataFrame:
    """Compute (id, row) factors by randomized subspace iteration.

    See Halko, Martinsson and Tropp (2011). The Gram matrix of each product yields the
    ``orthonormalizer`` transform that makes the product's columns orthonormal.
    """
    # Initialize from hashes for reproducibility. Tokens whose hashes collide just share a vector.
    random_row = F.transform(
        F.sequence(F.lit(1), F.lit(dimensions)), lambda n: F.xxhash64("id", n) / 2.0**63
    )
    product = grid.numbers.select("number", random_row).toDF("id", "row")
    multiply = partial(multiply_tile, grid.n_bands)
    orthonormalizer = np.eye(dimensions)
    singular_value_sums = []
    while True:
        factor = grid.to_tiles(times(product, orthonormalizer).toDF("number", "row"))
        tiles = matrix.groupBy("block").cogroup(factor.groupBy("block"))
        partial_sums = tiles.applyInArrow(lambda a, b: multiply(a, b), _MATRIX_SCHEMA)
        product = materialize(
            partial_sums.groupBy("id").agg(sum_arrays("row", dimensions))
        )

        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix(product, dimensions))
        singular_values = np.sqrt(eigenvalues.clip(min=0))
        # The initial factor is not orthonormal, so the first sum is meaningless for convergence.
        singular_value_sums.append(singular_values.sum() if singular_value_sums else 0)
        singular_values[
            singular_values <= _NEGLIGIBLE_THRESHOLD * singular_values.max()
        ] = np.inf
        if has_levelled_off(singular_value_sums, tolerance):
            return times(product, (eigenvectors / np.sqrt(singular_values))[:, ::-1])
        orthonormalizer = eigenvectors / singular_values


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding and five nearest neighbours of each frequent word in the corpus."""
    return find_similar_words(read_corpus_lines(spark, data_dir))
