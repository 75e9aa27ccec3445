"""Tests for substring deduplication and the underlying Burrows-Wheeler transform (BWT) merge."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexitally.llm.substring_dedup import (
    remove_repeated_passages,
    repeated_passage_report,
)
from lexitally.llm.tasks.transforms import merge_transforms, build_suffix_array
from tests.llm.support import (
    assert_clashing_columns_intact,
    make_documents_df,
    make_edge_case_documents,
    prose,
    sha256,
    read_stored_rows,
)
from tests.support.compare import assert_rows_equal

PIECES = st.lists(st.text("ab", min_size=1, max_size=30), min_size=1, max_size=3)
SHARDS = st.lists(
    PIECES.map(lambda p: ("\0".join(p) + "\0").encode()), min_size=1, max_size=4
)


def reference_substring_dedup(rows, window):
    """Yield (doc_id, removed spans, kept bytes) by counting every sliding window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        t[i : i + window] for _, t in texts for i in range(len(t) - window + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, tuple(
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ), kept_bytes


def assert_matches_reference(result, rows, window):
    actual = [
        (r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result.collect()
    ]
    assert Counter(actual) == Counter(reference_substring_dedup(rows, window))


@given(SHARDS, st.integers(1, 20))
def test_bwt_merge_intervals_match_full_suffix_sort(shards, depth):
    transforms, prefixes = [], []
    for shard in shards:
        symbols = np.frombuffer(shard, np.uint8)
        suffix_array = build_suffix_array(symbols)
        assert suffix_array.tolist() == sorted(
            range(len(shard)), key=lambda start: shard[start:]
        )
        transforms.append(symbols[suffix_array - 1])
        prefixes += [shard[start : start + depth] for start in suffix_array]

    intervals = merge_transforms(transforms, depth).tolist()
    for prefix, interval in zip(prefixes, intervals, strict=True):
        if 0 in prefix:
            assert intervals.count(interval) == 1
        else:
            assert interval == sum(other < prefix for other in prefixes)


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    passage = prose(1, 200).encode("ascii", "ignore").decode()
    rows = [
        *make_edge_case_documents(),
        (10, f"<{passage[:400]}>"),
        (11, f"[{passage[:400]}]"),
        (12, f"<{passage[400:799]}>"),
        (13, f"[{passage[400:799]}]"),
        # Overlapping repeats within one text, and a repeat starting inside a multi-byte character.
        (14, "x" * 401),
        (15, "y" * 400),
        (16, "start " + "ab" * 50_000 + " end"),
        (17, f"é{prose(2, 70)}!ĩ{prose(2, 70)}?"),
    ]
    result = remove_repeated_passages(make_documents_df(spark, rows))
    assert_matches_reference(result, rows, 400)
    assert_clashing_columns_intact(result)


@pytest.mark.usefixtures("as_if_large")
def test_splitting_skewed_anchors_loses_no_matches(spark):
    rng = random.Random(0)

    def make_random_text():
        return "".join(rng.choices("abc", k=rng.randrange(40)))

    common_passage = "a passage that is in nearly every document of this small corpus"
    rows = [
        (
            n,
            make_random_text()
            + common_passage[: rng.choice([39, 70])]
            + make_random_text(),
        )
        for n in range(200)
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, rows), window=40, max_pieces=2
    )
    assert_matches_reference(result, rows, 40)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_report_matches_brute_force_window_count(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(kept_bytes) + n_removed, n_removed, len(spans), sha256(kept_bytes))
        for doc_id, spans, kept_bytes in reference_substring_dedup(rows, 400)
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert_rows_equal(repeated_passage_report(spark, sample_dir), expected)
