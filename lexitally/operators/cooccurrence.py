"""Observed and expected co-occurrence counts for tokens within a sliding window.

Each token produces several pairs, so pairs are pre-aggregated map-side and shuffled as arrays
rather than one row per pair. Per-token data is replicated to the partitions that hold the pairs.
"""

from __future__ import annotations

from functools import partial
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.functions.numbers import coalesce_zero, scalar_aggregate
from lexitally.operators.blocks import colocate_build_and_probe, cogroup_by_block
from lexitally.operators.counts import count_words
from lexitally.operators.joins import join_lookup
from lexitally.sources.workspace import materialize
from lexitally.tasks.meetings import add_chances, count_nearby, merge_meetings

_MIN_BANDS = 4
_MEETINGS_PER_TILE = 2**27
_MEETINGS_PER_SLICE = 2**22
_NUMBERS_PER_LIST = 2**14
_PAIRS_SCHEMA = "block bigint, a bigint, b array<int>, cnt array<bigint>"


class TileGrid:
    """Indexes a materialized (word, cnt) vocabulary and partitions its token pairs into tiles.

    Tokens are hashed into bands, and the pairs between two bands form a tile. ``numbers`` maps each
    ``id``, the 64-bit hash of a token, to its index ``number``.
    """

    def __init__(self, vocabulary: DataFrame, reach: int) -> None:
        n_cooccurrences = reach * vocabulary.agg(coalesce_zero(F.sum("cnt"))).first()[0]
        self.n_bands = max(
            _MIN_BANDS, ceil(sqrt(2 * n_cooccurrences / _MEETINGS_PER_TILE))
        )
        self.n_slices = 1 + 2 * n_cooccurrences // (
            self.n_bands**2 * _MEETINGS_PER_SLICE
        )
        band = F.pmod("id", F.lit(self.n_bands))
        rank = F.row_number().over(Window.partitionBy(band).orderBy("id")).cast("long")
        ids = vocabulary.select(F.xxhash64("word").alias("id")).distinct()
        self.numbers = materialize(ids.withColumn("number", rank * self.n_bands + band))

    def numbered(self, words: DataFrame) -> DataFrame:
        """Add the token index ``number`` for each distinct ``word``."""
        return (
            words.withColumn("id", F.xxhash64("word"))
            .join(self.numbers, "id")
            .drop("id")
        )

    def to_tiles(self, df: DataFrame, index_col: str = "number") -> DataFrame:
        """Replicate each row to every tile of its band, adding the tile id as ``block``."""
        band = F.col(index_col) % self.n_bands
        tiles = F.transform(
            F.sequence(F.lit(0), F.lit(self.n_bands - 1)),
            lambda other: F.least(band, other) * self.n_bands + F.greatest(band, other),
        )
        return df.withColumn("block", F.explode(tiles))


def count_word_cooccurrences(
    lines: DataFrame, tokens: Column, reach: int, min_count: int
) -> DataFrame:
    """Return (a, b, cnt, chance) for word pairs that co-occur at least ``min_count`` times.

    Two words co-occur when at most ``reach`` positions apart. ``chance`` is the expected count.
    """
    occurrences = lines.select(F.explode(tokens).alias("word")).filter(
        text.is_word("word")
    )
    vocabulary = materialize(count_words(occurrences))
    grid = TileGrid(vocabulary, reach)
    words = F.transform(tokens, lambda token: F.when(text.is_word(token), token))
    pairs = materialize(
        count_pairs(count_partial_cooccurrences(lines, words, reach, grid), grid)
    )
    marginals = materialize(
        _compute_marginals(pairs).join(
            grid.numbered(vocabulary.select("word")), "number"
        )
    )

    frequent = pairs.select("a", F.inline(F.arrays_zip("b", "cnt"))).filter(
        F.col("cnt") >= min_count
    )
    frequent = frequent.withColumn("b", F.col("b").cast("long"))
    for side in ("a", "b"):
        word_stats = F.struct("word", "total").alias(f"{side}_end")
        lookup = marginals.select(F.col("number").alias(side), word_stats, "n_pairs")
        frequent = join_lookup(frequent, lookup, side, rows_per_key="n_pairs").drop(
            "n_pairs"
        )
    a = F.least("a_end", "b_end")
    b = F.greatest("a_end", "b_end")
    expected = a["total"] * (b["total"] / scalar_aggregate(marginals, F.sum("total")))
    return frequent.select(
        a["word"].alias("a"), b["word"].alias("b"), "cnt", expected.alias("chance")
    )


def count_partial_cooccurrences(
    lines: DataFrame, tokens: Column, reach: int, grid: TileGrid
) -> DataFrame:
    """Return partial counts for pairs of different token ids within ``reach`` positions.

    Rows are (block, a, b, cnt), the last three being arrays. A null in ``tokens`` occupies a
    position but forms no pairs.
    """
    ids = F.transform(
        tokens, lambda token: F.when(token.isNotNull(), F.xxhash64(token))
    )
    return lines.select(ids.alias("ids")).mapInArrow(
        partial(count_nearby, reach, grid.n_bands, grid.n_slices),
        "block bigint, a array<bigint>, b array<bigint>, cnt array<bigint>",
    )


def count_pairs(partial_counts: DataFrame, grid: TileGrid) -> DataFrame:
    """Merge partial counts into (block, a, b, cnt) totals for unordered token pairs in the grid.

    Each row holds a tile id, a token index ``a``, and parallel arrays of the indices that co-occur
    with it in that tile and their counts.
    """
    band = (F.col("number") % grid.n_bands).alias("band")
    chunks = grid.numbers.groupBy(
        band, F.floor(F.col("number") / _NUMBERS_PER_LIST)
    ).agg(F.collect_list(F.struct("id", "number")).alias("tokens"))
    slices = F.sequence(
        F.col("block") * grid.n_slices, (F.col("block") + 1) * grid.n_slices - 1
    )
    token_index = grid.to_tiles(
        chunks.select("band", "tokens.id", "tokens.number"), "band"
    )
    token_index = token_index.withColumn("block", F.explode(slices))
    merge = partial(merge_meetings, grid.n_slices)
    return cogroup_by_block(partial_counts, token_index).applyInArrow(
        lambda a, b: merge(a, b), _PAIRS_SCHEMA
    )


def add_expected_counts(pairs: DataFrame, grid: TileGrid) -> DataFrame:
    """Add a ``chance`` array to materialized pairs: their expected counts under independence."""
    marginals = materialize(_compute_marginals(pairs).drop("n_pairs"))
    add_expected = partial(
        add_chances, grid.n_bands, marginals.agg(F.sum("total")).first()[0]
    )
    colocated = colocate_build_and_probe(grid.to_tiles(marginals), pairs)
    return colocated.mapInArrow(add_expected, f"{_PAIRS_SCHEMA}, chance array<double>")


def _compute_marginals(pairs: DataFrame) -> DataFrame:
    """Return (number, total, n_pairs): each token's co-occurrence total and distinct pair count."""
    total = F.aggregate("cnt", F.lit(0).cast("long"), lambda acc, cnt: acc + cnt)
    a_side = pairs.select("a", total, F.size("cnt")).toDF("number", "total", "n_pairs")
    both_sides = a_side.union(
        pairs.select(F.inline(F.arrays_zip("b", "cnt")), F.lit(1))
    )
    return both_sides.groupBy("number").agg(
        *(F.sum(name).alias(name) for name in ("total", "n_pairs"))
    )
