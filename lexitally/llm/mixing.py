"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its documents in random order, once per allowed repeat. A document's virtual
finish time is its queue's cumulative word count divided by the source's target. The mix merges all
queues by finish time and is truncated at the budget, so any contiguous range of it has the target
proportions.

Only ids and sizes are sorted, and cumulative sums are computed slice by slice, so no source has to
fit in a single task and the number of sources is unlimited.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.arrays import size_or_zero
from lexitally.functions.numbers import coalesce_zero
from lexitally.llm.rows import (
    ASCII_SPACE,
    document_key,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from lexitally.llm.tables import read_table
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import add_cumulative_sum, add_row_index
from lexitally.sources.tables import create_literal_df
from lexitally.sources.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    If ``weights`` is a mapping from source to weight, unlisted sources are excluded. If it is a
    sequence, its values are assigned cyclically to the sources in code point order, nulls last. The
    budget is ``budget_share`` times the total word count. Each document is sampled at most
    ``max_repeats`` times; any resulting shortfall is redistributed to the other sources by weight.
    """

    weights: Weights = (1, 2, 3)
    budget_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget_share < 0
            or self.max_repeats < 1
        ):
            raise ValueError(
                "A recipe needs weights, no negative numbers and max_repeats >= 1"
            )


DEFAULT_MIX_CONFIG = MixConfig()


def mix_sources(docs: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG) -> DataFrame:
    """Return each row of ``docs`` once per time it is sampled. Sort by ``mix_offset`` to read it.

    ``mix_offset`` is the number of words preceding the document in the mix. See :func:`plan_mix`
    for the handling of nulls, empty documents and duplicate rows.
    """
    plan = (
        plan_mix(docs, config).filter(F.isnotnull("offsets")).select("key", "offsets")
    )
    sampled = pack_rows(docs, key=_entry_key()).join(plan.hint("shuffle_hash"), "key")
    exploded = sampled.select("row", F.explode("offsets").alias("offset"))
    return unpack_rows(exploded, mix_offset=F.col("offset"))


def plan_mix(docs: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG) -> DataFrame:
    """Return each document's placement in the mix: (key, n_rows, size, source_size, target, offsets).

    Sizes are counts of words delimited by ASCII whitespace. ``offsets`` is null for documents that
    are not sampled, including all those with no words. Null is treated as a regular source. The
    ``n_rows`` rows with the same id, source and text are included or excluded together. The result
    is deterministic.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(f"[^{ASCII_SPACE}]+")).cast(
        "long"
    )
    doc_sizes = docs.select(
        _entry_key().alias("key"), "source", word_count.alias("size")
    )
    row_counts = doc_sizes.groupBy("key", "source", "size").agg(
        F.count("*").alias("n_rows")
    )
    entries = materialize(
        row_counts.withColumn("words", F.col("size") * F.col("n_rows"))
    )

    sources = materialize(_assign_source_weights(entries, config.weights))
    budget = round(
        config.budget_share
        * sources.agg(coalesce_zero(F.sum("source_size"))).first()[0]
    )
    targets = _add_targets(sources, budget, config.max_repeats)
    entries = join_lookup(
        entries, targets, "source", rows_per_key="n_entries", match_nulls=True
    )

    sampled = _schedule_by_finish_time(entries, config).filter(F.col("end") <= budget)
    offsets = F.sort_array(F.collect_list(F.col("end") - F.col("words"))).alias(
        "offsets"
    )
    plan = entries.join(sampled.groupBy("key").agg(offsets), "key", "left")
    return plan.select("key", "n_rows", "size", "source_size", "target", "offsets")


def _entry_key() -> Column:
    return document_key().withField("source_hash", F.xxhash64("source"))


def _assign_source_weights(entries: DataFrame, weights: Weights) -> DataFrame:
    """Return (source, source_size, n_entries, queue, weight), with queues numbered from 0."""
    totals = F.sum("words").alias("source_size"), F.count("*").alias("n_entries")
    sources = entries.groupBy("source").agg(*totals)
    sources = add_row_index(sources, [], [F.asc_nulls_last("source")], "queue")
    if isinstance(weights, Mapping):
        rows = list(weights.items())
        weights_df = create_literal_df(
            entries.sparkSession, rows, "name string, weight double"
        )
        joined = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return joined.drop("name").fillna({"weight": 0.0})
    weight_array = F.lit([float(weight) for weight in weights])
    return sources.withColumn(
        "weight", F.get(weight_array, (F.col("queue") % len(weights)).cast("int"))
    )


def _add_targets(sources: DataFrame, budget: int, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per weight until no more sources run out."""
    capacity = F.col("source_size") * max_repeats
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_exhausted = capacity <= weight * words_per_weight
        exhausted_words, remaining_weight = (
            sources.filter(weight > 0)
            .agg(
                coalesce_zero(F.sum(F.when(is_exhausted, capacity))),
                F.sum(F.when(~is_exhausted, weight)),
            )
            .first()
        )
        if (
            remaining_weight is None
            or (budget - exhausted_words) / remaining_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * words_per_weight)
            )
        words_per_weight = (budget - exhausted_words) / remaining_weight


def _schedule_by_finish_time(entries: DataFrame, config: MixConfig) -> DataFrame:
    """Return (key, words, end) for each queued repeat; ``end`` is the cumulative word count."""
    repeats = F.explode(F.sequence(F.lit(1), F.lit(config.max_repeats))).alias("repeat")
    queued = (
        entries.filter((F.col("words") > 0) & (F.col("target") > 0))
        .select("key", "words", "queue", "target", repeats)
        .withColumn("lot", F.xxhash64(F.lit(config.seed), "repeat", "key"))
    )
    served = add_cumulative_sum(
        queued, ["queue"], ["repeat", "lot", "key"], "words", "served"
    )
    finish_time = (F.col("served") / F.col("target")).alias("finish")
    # Stop each queue at its target, so no source fills the gap left by another's long last document.
    scheduled = served.filter(F.col("served") - F.col("words") < F.col("target"))
    scheduled = scheduled.select("key", "words", "queue", finish_time)
    return add_cumulative_sum(scheduled, [], ["finish", "queue"], "words", "end")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, its source's size and target, and its sampled word count."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * size_or_zero("offsets")).alias("taken")
    exploded = plan.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))
    return exploded.select("key.doc_id", "size", "source_size", "target", sampled_words)
