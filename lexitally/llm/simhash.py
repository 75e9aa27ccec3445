"""Cluster near duplicates by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated before the search. The first two segments of a pigeonring chain
determine the buckets, the rest of the chain prunes candidates within a bucket, and the full distance
verifies each match. There are no false negatives, and a task emits at most one link per input row.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.linking import assign_group_labels, link_buckets
from lexitally.llm.rows import document_key, pack_rows, text_or_empty, unpack_rows
from lexitally.llm.tables import read_texts
from lexitally.llm.tasks.simhash import SegmentRing, compute_simhash, link_within_tiles
from lexitally.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def simhash(
    text_col: str = "text", shingle_words: int = SHINGLE_WORDS, seed: int = 42
) -> Column:
    """Compute the 64-bit SimHash of a text column from the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text has a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(t.as_py(), shingle_words, seed) for t in texts], pa.int64()
        )

    return simhash_udf(text_or_empty(text_col).cast("binary"))


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, part_size: int = 1024
) -> DataFrame:
    """Return (a, b) links connecting all ``fingerprint`` values within ``max_distance`` bits."""
    ring = SegmentRing(max_distance)
    buckets = [
        F.struct(
            F.lit(start).cast("byte").alias("start"),
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)).alias(
                "bucket"
            ),
        )
        for start, mask in ring.bucket_masks()
    ]
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    members = distinct_fingerprints.select("fingerprint", F.inline(F.array(*buckets)))
    return link_buckets(
        members, "fingerprint", partial(link_within_tiles, ring), part_size
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row, including duplicate rows.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    ids in the component are null. Texts with no words are linked like any other text.
    """
    clusters = _cluster_by_simhash(docs, shingle_words, max_distance)
    return clusters.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id."""
    clusters = _cluster_by_simhash(docs, shingle_words, max_distance)
    canonical_keys = (
        clusters.filter(F.col("key") == F.col("first")).select("key").distinct()
    )
    deduplicated = pack_rows(docs, key=document_key()).dropDuplicates(["key"])
    return unpack_rows(deduplicated.join(canonical_keys, "key"))


def _cluster_by_simhash(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    key = document_key()
    fingerprint = simhash("text", shingle_words)
    fingerprints = materialize(
        docs.select("doc_id", key.alias("key"), fingerprint.alias("fingerprint"))
    )
    return assign_group_labels(
        fingerprints, "fingerprint", find_hamming_links(fingerprints, max_distance)
    )


def simhash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and the smallest id in its cluster."""
    clusters = cluster_near_duplicates(read_texts(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
