"""Edit-distance fingerprints and near-duplicate clustering.

Shared random walks embed edit distance into Hamming distance (:mod:`lexitally.llm.tasks.walks`). A
fingerprint is a fixed sample of that embedding. Texts that match on a full band of samples become
candidates and are verified by exact edit distance, as in EmbedJoin (Zhang and Zhang, 2017).
Table-wide search adds bands that tolerate more edits (:mod:`lexitally.llm.tasks.edit_search`).

Null text is treated as empty. Edits are insertions, deletions and substitutions of code points.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.linking import assign_group_labels, link_buckets
from lexitally.llm.rows import document_key, text_or_empty
from lexitally.llm.tables import read_texts
from lexitally.llm.tasks.edit_search import (
    MAX_BANDS,
    EditBudget,
    compute_band_keys,
    verify_within_tiles,
)
from lexitally.llm.tasks.walks import BAND_SAMPLES, N_SAMPLES, sample_walks
from lexitally.operators.components import connected_components
from lexitally.operators.joins import join_lookup
from lexitally.sources.workspace import materialize

MAX_EDITS = 16
MAX_EDIT_RATIO = 0.07
_N_INITIAL_BANDS = 8
# Buckets are split into text-length ranges whose widths grow geometrically by this factor.
_RANGE_GROWTH = 1.5
_SHORT_LENGTH = 64


def compute_fingerprints(*text_cols: str, seed: int = 0) -> Column:
    """Return an array with the binary fingerprint of each text column.

    A fingerprint depends only on the full text and the seed. Identical texts within a batch are
    fingerprinted once, even across columns.
    """

    @F.arrow_udf("array<binary>")
    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        encoded = batch.flatten().dictionary_encode()
        values = sample_walks(encoded.dictionary, seed).take(encoded.indices)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype="i4") * len(text_cols), values
        )

    return fingerprint_batch(
        F.array(*(F.make_valid_utf8(text_or_empty(text)) for text in text_cols))
    )


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching fingerprint samples: 1 if equal, near 0 if unrelated."""
    return _count_equal_parts(a, b, 1) / N_SAMPLES


def verified_edit_distance(
    text_a: str,
    fingerprint_a: Column,
    text_b: str,
    fingerprint_b: Column,
    max_edits: int = MAX_EDITS,
) -> Column:
    """Return the edit distance if the texts share a band and are within ``max_edits``, else null."""
    distance = F.levenshtein(text_or_empty(text_a), text_or_empty(text_b), max_edits)
    has_shared_band = _count_equal_parts(fingerprint_a, fingerprint_b, BAND_SAMPLES) > 0
    return F.when(has_shared_band, F.nullif(distance, F.lit(-1)))


def _count_equal_parts(a: Column, b: Column, width: int) -> Column:
    def is_equal_at(start: Column) -> Column:
        return F.substring(a, start, width) == F.substring(b, start, width)

    return F.size(
        F.filter(F.sequence(F.lit(1), F.lit(N_SAMPLES), F.lit(width)), is_equal_at)
    )


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    seed: int = 0,
    part_size: int = 256,
    edit_ratio: float = MAX_EDIT_RATIO,
) -> DataFrame:
    """Return (doc_id, component_id) for every row, using the smallest id in its component.

    Exact duplicates are always linked, and are deduplicated before the search. Other texts are
    linked if they share a band and their edit distance is at most ``max_edits`` or ``edit_ratio``
    times the longer text's length, whichever is greater. Band recall exceeds 90% for pairs at the
    ``edit_ratio`` limit, but is lower for texts so short that ``max_edits`` is well over twice that
    limit. Other columns are ignored.
    """
    budget = EditBudget(max_edits, edit_ratio)
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    keyed_docs = docs.select(
        "doc_id", document_key().alias("key"), F.xxhash64(text).alias("node"), text
    )
    distinct_texts = keyed_docs.select("node", "text").dropDuplicates(["node"])

    @F.arrow_udf("array<bigint>")
    def compute_bands(values: pa.Array) -> pa.Array:
        return compute_band_keys(values, budget, seed)

    with_bands = distinct_texts.withColumns(
        {"bands": compute_bands("text"), "length": F.length("text")}
    )
    texts = materialize(with_bands)
    find_edges = partial(_link_bands, texts, budget, part_size)
    # The first few bands link most near-duplicates, which avoids shuffling their text for the rest.
    known = materialize(connected_components(find_edges(range(_N_INITIAL_BANDS))))
    edges = known.toDF("a", "b").unionByName(
        find_edges(range(_N_INITIAL_BANDS, MAX_BANDS), known)
    )

    groups = assign_group_labels(materialize(keyed_docs.drop("text")), "node", edges)
    return groups.select("doc_id", F.col("first.doc_id").alias("component_id"))


def _link_bands(
    texts: DataFrame,
    budget: EditBudget,
    part_size: int,
    bands: range,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return verified (a, b) edges between texts that share one of ``bands``.

    ``known`` holds existing (id, component) assignments. Buckets within one component are skipped.
    """
    grouped = texts.select("node", "length", "bands", F.col("node").alias("group"))
    if known is not None:
        grouped = join_lookup(grouped, known.toDF("node", "component"), "node", "left")
        grouped = grouped.withColumn("group", F.coalesce("component", "node"))
    members = (
        grouped.select(
            "node", "group", "length", F.posexplode("bands").alias("band", "bucket")
        )
        .filter(F.col("band").between(bands[0], bands[-1]))
        .withColumn("bucket", F.xxhash64("band", "bucket"))
    )
    members = materialize(_split_buckets_by_length(members, budget))
    buckets = members.groupBy("bucket", "band").agg(
        F.count("*").alias("size"),
        F.bit_xor("node").alias("nodes"),
        (F.min("group") < F.max("group")).alias("unsettled"),
    )
    # Deduplicate buckets that contain the same texts, keeping the one from the lowest band.
    candidate_buckets = (
        buckets.filter("unsettled")
        .groupBy("nodes", "size")
        .agg(F.min_by("bucket", "band").alias("bucket"))
        .drop("nodes")
    )
    candidates = join_lookup(
        members, materialize(candidate_buckets), "bucket", rows_per_key="size"
    )
    bucket_list = F.collect_list(F.struct("band", "bucket")).alias("at")
    node_buckets = materialize(candidates.groupBy("node", "group").agg(bucket_list))
    candidate_texts = materialize(join_lookup(texts, node_buckets, "node"))
    exploded = candidate_texts.select("node", "text", "bands", "group", F.inline("at"))
    exploded = exploded.withColumn("bands", F.slice("bands", 1, F.col("band")))
    return link_buckets(
        exploded, "node", partial(verify_within_tiles, budget), part_size
    )


def _split_buckets_by_length(members: DataFrame, budget: EditBudget) -> DataFrame:
    """Split buckets by text length and return (node, group, band, bucket).

    Most chance band collisions differ too much in length to be near-duplicates. Each text is
    assigned to every length range that could contain a shorter match, and ranges are split at gaps
    that exceed the edit budget, so pairs close enough in length still share a bucket. Singleton
    buckets are dropped.
    """
    length = F.col("length")
    min_length = length - F.greatest(F.lit(budget.least), F.ceil(budget.share * length))
    bounds = (F.greatest(min_length, F.lit(0)), length)
    ranges = F.sequence(
        *(F.floor(F.log(_RANGE_GROWTH, bound + _SHORT_LENGTH)) for bound in bounds)
    )
    length_window = Window.partitionBy("bucket").orderBy("length")
    is_near_previous = F.coalesce(
        F.lag(length).over(length_window) >= min_length, F.lit(False)
    )
    is_near_next = F.lead(min_length).over(length_window) <= length
    run_start = F.max(F.when(~F.col("continues"), length)).over(length_window)
    return (
        members.withColumn("range", F.explode(ranges))
        .withColumn("bucket", F.xxhash64("bucket", "range"))
        .withColumns({"continues": is_near_previous, "is_continued": is_near_next})
        .filter(F.col("continues") | F.col("is_continued"))
        .select(
            "node", "group", "band", F.xxhash64("bucket", run_start).alias("bucket")
        )
    )


def edited_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its edit-distance near-duplicate cluster."""
    return cluster_by_edit_distance(read_texts(spark, data_dir))
