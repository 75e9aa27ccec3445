"""Tests for edit-distance fingerprints, LSH banding and candidate verification."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexitally.llm.fingerprints import (
    cluster_by_edit_distance,
    compute_fingerprints,
    fingerprint_similarity,
    verified_edit_distance,
)
from lexitally.llm.tasks.alignment import (
    pairs_within_edit_distance,
    is_within_edit_distance,
)
from lexitally.llm.tasks.walks import sample_walks
from tests.llm.support import make_documents_df, make_edge_case_documents, prose
from tests.support.compare import assert_rows_equal, to_sorted_rows, create_df

SHORT_TEXT = st.text("abé", max_size=12)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def apply_random_edits(text, n_edits, seed):
    rng = random.Random(seed)
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        inserted, n_deleted = rng.choice([("#", 0), ("", 1), ("#", 1)])
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


@settings(max_examples=500)
@given(SHORT_TEXT, SHORT_TEXT, st.integers(0, 8))
def test_verification_matches_reference_edit_distance(a, b, max_edits):
    assert is_within_edit_distance(a, b, max_edits) == (
        edit_distance(a, b) <= max_edits
    )


@pytest.mark.parametrize("n_edits", [5, 30, 90, 400])
def test_verification_is_exact_for_many_edits(n_edits):
    text = prose(n_edits, 70)
    edited = apply_random_edits(text, n_edits, 0)
    distance = edit_distance(text, edited)
    assert is_within_edit_distance(
        text, edited, distance
    ) and not is_within_edit_distance(text, edited, distance - 1)


def test_batched_verification_matches_reference_edit_distance():
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab é", k=n)) for n in range(40)]
    texts += [apply_random_edits(prose(1, 60), n, n) for n in (0, 1, 20)] + [
        "a" * 300,
        "a" * 310,
    ]
    left_idx, right_idx = np.indices((len(texts), len(texts))).reshape(2, -1)
    distances = np.array([edit_distance(a, b) for a in texts for b in texts])
    assert pairs_within_edit_distance(texts, left_idx, right_idx, distances).all()
    within_lower_limit = pairs_within_edit_distance(
        texts, left_idx, right_idx, (distances - 1).clip(min=0)
    )
    assert np.array_equal(within_lower_limit, distances == 0)


def test_fingerprint_is_independent_of_other_texts_in_batch():
    texts = ["", "a", prose(1, 30), prose(2, 900)]
    unbatched = [sample_walks(pa.array([text]), 0)[0] for text in texts]
    assert (
        list(sample_walks(pa.array(texts), 0)) == unbatched and len(set(unbatched)) == 4
    )


def test_batched_and_unbatched_walks_produce_same_samples():
    texts = [prose(n, 10 * n) for n in range(60)]
    unbatched = [sample_walks(pa.array([text]), 0)[0] for text in texts]
    assert list(sample_walks(pa.array(texts), 0)) == unbatched


def test_match_rate_decreases_with_more_edits():
    def get_samples(texts):
        return np.array(
            [list(value.as_py()) for value in sample_walks(pa.array(texts), 0)]
        )

    texts = [prose(n, 200) for n in range(40)]
    variants = [
        [apply_random_edits(t, k, n) for n, t in enumerate(texts)] for k in (1, 8, 64)
    ]
    match_rates = [
        np.mean(get_samples(texts) == get_samples(v)) for v in (*variants, texts[::-1])
    ]
    assert match_rates == sorted(match_rates, reverse=True)
    assert match_rates[0] > 0.9 and match_rates[-1] < 0.15


def test_pairwise_similarity_and_verified_edit_distance(spark):
    text = prose(1, 3000)
    half = len(text) // 2
    pairs = [
        (text, text),
        (None, ""),
        (text, apply_random_edits(text, 3, 0)),
        (text, text[:half] + prose(2, 3000)[:half]),
        (text, prose(3, 3000)),
        (text, None),
    ]
    pairs_df = create_df(
        spark, "n int, a string, b string", *((n, *p) for n, p in enumerate(pairs))
    )
    a, b = F.col("prints")[0], F.col("prints")[1]
    result_df = pairs_df.withColumn("prints", compute_fingerprints("a", "b")).select(
        "n",
        verified_edit_distance("a", a, "b", b).alias("edits"),
        fingerprint_similarity(a, b).alias("likeness"),
    )
    _, distances, similarities = zip(*to_sorted_rows(result_df), strict=True)
    assert distances == (0, 0, 3, None, None, None)
    assert similarities[:2] == (1, 1) and similarities[2:] == pytest.approx(
        (1, 0.5, 0.05, 0), abs=0.15
    )


@pytest.mark.usefixtures("as_if_large")
def test_clusters_near_duplicates_but_not_prefix_only_matches(spark):
    cluster_sizes = {100: 60, 200: 2, 300: 3, 400: 1}
    rows = [
        (base_id + n, apply_random_edits(prose(base_id, 300), n % 4, n))
        for base_id, size in cluster_sizes.items()
        for n in range(size)
    ]
    rows.append((500, prose(400, 300) + prose(1, 20)))
    clusters_df = cluster_by_edit_distance(make_documents_df(spark, rows), part_size=8)
    assert_rows_equal(
        clusters_df, [(doc_id, doc_id // 100 * 100) for doc_id, _ in rows]
    )


def test_edit_threshold_scales_with_longer_text(spark):
    long_text = prose(1, 1500)
    short_text = prose(2, 400)[:1860]
    rows = [
        (1, long_text),
        (2, long_text[:-2000] + apply_random_edits(long_text[-2000:], 170, 0)),
        (3, short_text),
        (4, short_text + "#" * 140),
        (5, short_text + "%" * 141),
    ]
    clusters_df = cluster_by_edit_distance(make_documents_df(spark, rows))
    assert_rows_equal(clusters_df, [(1, 1), (2, 1), (3, 3), (4, 3), (5, 5)])


def test_recall_is_high_at_edit_threshold_for_all_lengths(spark):
    thresholds = {120: 16, 200: 16, 600: 42, 3000: 210}
    rows = []
    for length, n_edits in thresholds.items():
        for n in range(1000 * length, 1000 * length + 200, 2):
            text = prose(n, length)[:length]
            rows += [(n, text), (n + 1, apply_random_edits(text, n_edits, n))]
    clusters = to_sorted_rows(cluster_by_edit_distance(make_documents_df(spark, rows)))
    assert all(cluster_id in (n, n - n % 2) for n, cluster_id in clusters)
    match_counts = Counter(n // 1000 for n, cluster_id in clusters if cluster_id != n)
    assert all(match_counts[length] >= 90 for length in thresholds), match_counts


def test_texts_are_not_shuffled_without_similar_length_candidates(spark, rows_moved):
    rows = [(n, prose(1, 60) * n) for n in range(2, 10)]
    assert_rows_equal(
        cluster_by_edit_distance(make_documents_df(spark, rows)),
        [(n, n) for n, _ in rows],
    )
    assert rows_moved("tile", "text") == 0


def test_transitive_chain_of_near_duplicates_forms_one_cluster(spark):
    text, lengths = prose(1, 1000), [4000]
    while lengths[-1] > 100:
        lengths.append(lengths[-1] - max(16, lengths[-1] * 7 // 100))
    clusters_df = cluster_by_edit_distance(
        make_documents_df(spark, [(n, text[:n]) for n in lengths])
    )
    assert_rows_equal(clusters_df, [(n, lengths[-1]) for n in lengths])


def test_handles_edge_case_rows(spark):
    clusters_df = cluster_by_edit_distance(
        make_documents_df(spark, make_edge_case_documents()), max_edits=2
    )
    assert_rows_equal(
        clusters_df, [(n, n if text else 1) for n, text in make_edge_case_documents()]
    )


def test_empty_input_returns_empty_output(spark):
    assert cluster_by_edit_distance(make_documents_df(spark, [])).isEmpty()
