"""Topic modelling with probabilistic latent semantic analysis (PLSA).

Most words in a file are common to all files, so a fixed share of the text is attributed to a
background model of overall word frequencies and the topics explain only the remainder (Zhai,
Velivelli and Yu, 2004).

The word counts are partitioned into blocks once. The model is a table with one row per word, and
each iteration sends a block only the rows for the words it contains. Only per-topic aggregates are
collected to the driver, so the vocabulary can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import scalar_aggregate
from lexitally.operators.blocks import block_of, choose_block_count, kept_in_place
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import top_per_group
from lexitally.operators.vectors import (
    gram_matrix,
    has_levelled_off,
    in_parts,
    merge_closest,
    sum_arrays,
    times,
)
from lexitally.plans.corpus import read_corpus_lines, count_words_per_file
from lexitally.sources.sizes import shuffle_partitions_for
from lexitally.sources.tables import create_literal_df
from lexitally.sources.workspace import materialize
from lexitally.tasks.mixtures import topic_counts, topic_shares

TOPICS_SCHEMA = "file_id bigint, topic int, share double, leading_words array<string>"

_BACKGROUND_WEIGHT = 0.8
_PRIOR_PSEUDOCOUNT = 0.01
_CANDIDATES_PER_TOPIC = 3
_BLOCK_CELLS = 2**23
_MATRIX_SCHEMA = "id bigint, row array<double>"


def fit_topic_model(
    tally: DataFrame,
    k: int = 8,
    n_leading: int = 10,
    min_files: int = 5,
    tolerance: float = 0.03,
) -> DataFrame:
    """Return one row per file and topic, with the topic's ``share`` of the file and its top words.

    ``tally`` holds per-file word counts. Only words that occur in at least ``min_files`` files are
    modelled, and a file with none of them gets the corpus-wide shares. Training stops when an
    iteration improves the log-likelihood gain over the background model by less than ``tolerance``.
    """
    tally = materialize(tally)
    vocabulary = materialize(_vocabulary(tally, min_files))
    if vocabulary.isEmpty():
        return create_literal_df(tally.sparkSession, [], TOPICS_SCHEMA)
    cells = join_lookup(tally, vocabulary, "word", rows_per_key="n_files")
    cells = materialize(cells.select("file_id", "id", "cnt"))
    file_chunks = materialize(_parts(cells))
    block_word_ids = materialize(
        file_chunks.select("block", F.explode("ids").alias("id")).distinct()
    )

    with kept_in_place(file_chunks) as blocks:
        # Fit extra topics and merge the closest, so that distinct themes do not share one topic.
        initial_model = _TopicModel.at_random(vocabulary, k * _CANDIDATES_PER_TOPIC)
        initial_model = initial_model.fitted(blocks, block_word_ids, tolerance)
        model = initial_model.merged(k).fitted(blocks, block_word_ids, tolerance)
        mixtures = model.applied(
            topic_shares, blocks, block_word_ids
        ).withColumnRenamed("id", "file_id")
        mixtures = materialize(mixtures.groupBy("file_id").agg(sum_arrays("row", k)))
    return (
        tally.select("file_id")
        .distinct()
        .join(mixtures, "file_id", "left")
        .withColumn("row", F.coalesce("row", F.lit(model.totals)))
        .withColumn("size", F.aggregate("row", F.lit(0.0), lambda acc, x: acc + x))
        .select("file_id", "size", F.posexplode("row").alias("topic", "part"))
        .select("file_id", "topic", (F.col("part") / F.col("size")).alias("share"))
        .withColumn("leading_words", F.get(model.leading_words(n_leading), "topic"))
    )


def _vocabulary(tally: DataFrame, min_files: int) -> DataFrame:
    """Return (id, word, n_files, frequency), with frequency relative to the modelled words only."""
    words = tally.groupBy("word").agg(
        F.count("*").alias("n_files"), F.sum("cnt").alias("cnt")
    )
    words = words.filter(F.col("n_files") >= min_files)
    frequency = (F.col("cnt") / scalar_aggregate(words, F.sum("cnt"))).alias(
        "frequency"
    )
    return words.select(
        F.monotonically_increasing_id().alias("id"), "word", "n_files", frequency
    )


def _parts(cells: DataFrame) -> DataFrame:
    """Group cells into (block, file_id, ids, counts), one row per file or several for long ones."""
    return (
        in_parts(cells, "file_id", "id")
        .repartition(shuffle_partitions_for(cells), "part")
        .groupBy("part", "file_id")
        .agg(F.collect_list(F.struct("id", "cnt")).alias("cells"))
        .select(
            block_of("part", choose_block_count(cells, _BLOCK_CELLS)),
            "file_id",
            F.col("cells.id").alias("ids"),
            F.col("cells.cnt").alias("counts"),
        )
    )


class _TopicModel:
    """A materialized (id, row) table of word counts for ``k`` topics, with per-topic totals."""

    def __init__(self, vocabulary: DataFrame, counts: DataFrame, k: int) -> None:
        self._vocabulary, self._k = vocabulary, k
        raw_counts = materialize(counts)
        smoothed = F.transform(
            F.slice("row", 1, k), lambda count: count + _PRIOR_PSEUDOCOUNT
        )
        self._counts = raw_counts.select(
            "id", smoothed.alias("row"), F.get("row", k).alias("gain")
        )
        self.totals, self._gain = self._counts.agg(
            sum_arrays("row", k), F.sum("gain")
        ).first()

    @classmethod
    def at_random(cls, vocabulary: DataFrame, k: int) -> _TopicModel:
        def sample_count(topic: Column) -> Column:
            uniform = (F.pmod(F.xxhash64("word", topic), F.lit(2**32)) + 1) / 2**32
            return -F.ln(uniform) * F.col("n_files")

        row = F.transform(F.sequence(F.lit(1), F.lit(k)), sample_count)
        return cls(vocabulary, vocabulary.select("id", row.alias("row")), k)

    def fitted(
        self, blocks: DataFrame, block_word_ids: DataFrame, tolerance: float
    ) -> _TopicModel:
        """Fit by expectation maximization, which improves slowly both early on and at the end."""
        model, gains = self, []
        while True:
            partial_sums = model.applied(topic_counts, blocks, block_word_ids)
            counts = partial_sums.groupBy("id").agg(sum_arrays("row", self._k + 1))
            model = _TopicModel(self._vocabulary, counts, self._k)
            gains.append(model._gain)
            if has_levelled_off(gains, tolerance):
                return model

    def merged(self, k: int) -> _TopicModel:
        """Reduce the model to ``k`` topics by merging the closest in Hellinger distance."""
        sqrt_probs = F.transform(
            self._distributions(1), lambda probability: F.sqrt(probability)
        )
        # Any embedding with the same Gram matrix preserves the distances between topics.
        eigvals, eigvecs = np.linalg.eigh(
            gram_matrix(self._counts.withColumn("row", sqrt_probs), self._k)
        )
        cluster_labels = merge_closest(
            eigvecs * np.sqrt(eigvals.clip(min=0)), self.totals, k
        )
        return _TopicModel(
            self._vocabulary, times(self._counts, np.eye(k)[cluster_labels]), k
        )

    def applied(
        self,
        task: Callable[[pa.Table, pa.Table], pa.Table],
        blocks: DataFrame,
        block_word_ids: DataFrame,
    ) -> DataFrame:
        """Apply ``task`` to each block and the model rows for its words, returning (id, row)."""
        background = _BACKGROUND_WEIGHT * F.col("frequency")
        probabilities = F.array_append(
            self._distributions(1 - _BACKGROUND_WEIGHT), background
        )
        word_probs = self._counts.join(self._vocabulary, "id").select(
            "id", probabilities.cast("array<float>").alias("probabilities")
        )
        block_probs = block_word_ids.join(word_probs, "id").select(
            F.col("block").alias("to"), "id", "probabilities"
        )
        return (
            blocks.groupBy("block")
            .cogroup(block_probs.groupBy("to"))
            .applyInArrow(task, _MATRIX_SCHEMA)
        )

    def leading_words(self, n_leading: int) -> Column:
        """Return the most probable words of each topic as an array of arrays."""
        counts_with_words = self._counts.join(self._vocabulary, "id")
        weights = counts_with_words.select(
            "word", F.posexplode("row").alias("topic", "weight")
        )
        top_words = top_per_group(
            weights, ["topic"], [F.desc("weight"), "word"], n_leading
        )
        ranked = sorted(top_words.select("rank", "topic", "word").collect())
        return F.lit(
            [[word for _, topic, word in ranked if topic == n] for n in range(self._k)]
        )

    def _distributions(self, weight: float) -> Column:
        scales = F.lit(weight / np.array(self.totals))
        return F.zip_with("row", scales, lambda count, scale: count * scale)


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight topics to the corpus and return their shares of each file that contains words."""
    return fit_topic_model(count_words_per_file(read_corpus_lines(spark, data_dir)))
