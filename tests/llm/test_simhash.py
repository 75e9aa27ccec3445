"""Tests for SimHash fingerprinting and near-duplicate clustering."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from lexitally.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    cluster_near_duplicates,
    simhash_report,
)
from lexitally.llm.tasks.simhash import SegmentRing
from tests.llm.support import (
    assert_clashing_columns_intact,
    connected_components,
    make_documents_df,
    make_edge_case_documents,
    prose,
    read_stored_rows,
)
from tests.support.compare import assert_rows_equal, to_sorted_rows, create_df


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def reference_simhash_dedup(rows):
    def compute_fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = (
            [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
        )
        hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
        return sum(
            (2 * sum(h >> n & 1 for h in hashes) > len(hashes)) << n for n in range(64)
        )

    fingerprints = [(doc_id, compute_fingerprint(text)) for doc_id, text in rows]
    distinct_values = {value for _, value in fingerprints}
    clusters = connected_components(
        distinct_values, find_near_duplicate_pairs(distinct_values)
    )
    for doc_id, value in fingerprints:
        ids = {
            other_id
            for other_id, other_value in fingerprints
            if other_value in clusters[value]
        } - {None}
        yield doc_id, value, min(ids, default=None)


@given(st.integers(0, 9), st.sets(st.integers(0, 63), max_size=10))
def test_segment_ring_accepts_difference_iff_within_max_distance(max_distance, bits):
    ring = SegmentRing(max_distance)
    difference = sum(1 << bit for bit in bits)
    starts = np.array(
        [s for s, mask in ring.bucket_masks() if not difference & mask], np.int64
    )
    matches = ring.within_distance(np.full(len(starts), difference, np.uint64), starts)
    assert bool(len(matches)) == (len(bits) <= max_distance)


def test_prunes_segment_chain_over_threshold_despite_small_total_distance():
    three_bits_in_third_segment = np.full(5, 0b111 << 30, np.uint64)
    assert 0 not in SegmentRing(4).within_distance(
        three_bits_in_third_segment, np.arange(5)
    )


def test_report_matches_all_pairs_comparison(spark, larger_dir):
    rows = read_stored_rows(larger_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in reference_simhash_dedup(rows)
    ]
    assert_rows_equal(simhash_report(spark, larger_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows(spark):
    expected = [
        (n, to_signed_int64(value), cluster_id)
        for n, value, cluster_id in reference_simhash_dedup(make_edge_case_documents())
    ]
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, make_edge_case_documents())),
        expected,
    )


def test_skewed_buckets_preserve_connectivity_without_emitting_all_pairs(spark):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    bit_flips = (
        rng.sample(range(30, 64), rng.choice([1, 2, 4, 5])) for _ in range(600)
    )
    fingerprints = {
        to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in bit_flips
    }
    fingerprints_df = create_df(spark, "fingerprint bigint", *zip(fingerprints))
    links = set(to_sorted_rows(find_hamming_links(fingerprints_df, 4, part_size=100)))
    assert connected_components(fingerprints, links) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(links) < len(find_near_duplicate_pairs(fingerprints)) / 4


def test_keeps_one_row_per_cluster(spark):
    text, other_text = prose(1, 2000), prose(2, 50)
    rows = [
        (3, text),
        *[(2, text + " more")] * 2,
        (None, text),
        (9, other_text),
        (8, None),
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(2, text + " more"), (9, other_text), (8, None)],
    )
    assert_clashing_columns_intact(deduped_df)


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
