"""Check that approximate queries stay within their error bounds of exact plain Python counts."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lexitally.catalog import QUERIES
from lexitally.plans.corpus import read_corpus_lines
from lexitally.plans.estimates.frequencies import (
    find_heavy_hitters,
    estimate_letter_totals,
)
from tests.support import plain
from tests.support.compare import to_sorted_rows


@pytest.fixture(params=["larger_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lines(data_dir):
    return plain.read_rows(data_dir, "text_lines")


def approx_count(n_distinct):
    return pytest.approx(n_distinct, rel=0.03, abs=1)


def test_vocabulary_by_source_and_letter(spark, data_dir, lines):
    sources = {file[0]: file[2] for file in plain.read_rows(data_dir, "text_files")}
    groups = defaultdict(list)
    for file_id, _, line in lines:
        for word in plain.words(line):
            groups[sources.get(file_id), plain.bucket(word)].append(word)
    result = to_sorted_rows(QUERIES["approx_vocabulary_size"](spark, data_dir))
    assert {row[:2]: row[2:] for row in result} == {
        key: (len(words), approx_count(len(set(words))))
        for key, words in groups.items()
    }


def test_rolling_vocabulary(spark, data_dir):
    daily_words = {
        (written_at.date(), word)
        for _, _, _, written_at, _, line in plain.read_rows(data_dir, "line_feed")
        if written_at
        for word in plain.words(line)
    }

    def count_distinct(last_day, n_days):
        window = timedelta(days=n_days)
        return approx_count(
            len(
                {
                    word
                    for day, word in daily_words
                    if last_day - window < day <= last_day
                }
            )
        )

    days = sorted({day for day, _ in daily_words})
    assert to_sorted_rows(QUERIES["approx_rolling_vocabulary"](spark, data_dir)) == [
        (day, count_distinct(day, 1), count_distinct(day, 7), count_distinct(day, 999))
        for day in days
    ]


def assert_heavy_hitters(result, counts):
    total = counts.total()
    assert {word for word, cnt in counts.items() if cnt >= total / 1000} <= {
        r[0] for r in result
    }
    for word, estimate, reported_total in result:
        assert reported_total == total and counts[word] >= total / 2000
        assert 0 <= estimate - counts[word] <= total / 2000


def test_heavy_hitters(spark, data_dir, lines):
    counts = plain.count(line for *_, line in lines)
    assert_heavy_hitters(
        to_sorted_rows(QUERIES["approx_heavy_words"](spark, data_dir)), counts
    )


def test_heavy_hitters_when_vocabulary_exceeds_sketch_capacity(spark):
    word_id = F.when(F.col("id") % 1000 < 20, F.col("id") % 1000).otherwise(F.col("id"))
    lines = spark.range(300_000, numPartitions=3).select(
        F.concat(F.lit("m"), word_id).alias("line")
    )
    counts = Counter(f"m{n % 1000 if n % 1000 < 20 else n}" for n in range(300_000))
    assert_heavy_hitters(to_sorted_rows(find_heavy_hitters(lines)), counts)


def test_count_lookup(spark, data_dir, lines):
    counts = Counter(token for *_, line in lines for token in plain.tokenize(line))
    total = counts.total()
    word_lists = plain.read_rows(data_dir, "word_lists")
    lexicon = {entry for name, entry in word_lists if name == "lexicon"}
    result = to_sorted_rows(QUERIES["approx_count_lookup"](spark, data_dir))
    assert [entry for entry, _, _ in result] == sorted(lexicon - {None})
    assert all(
        counts[entry] <= estimate <= total == reported_total
        for entry, estimate, reported_total in result
    )
    within_bound = [
        estimate - counts[entry] <= total / 10_000 for entry, estimate, _ in result
    ]
    assert sum(within_bound) >= 0.999 * len(within_bound)


def test_sampled_totals_are_within_bounds_and_ignore_order_and_duplicates(
    spark, data_dir, lines
):
    line_counts = [
        Counter(map(plain.bucket, plain.words(line))) for *_, line in set(lines)
    ]
    result = to_sorted_rows(QUERIES["sampled_counts"](spark, data_dir))
    assert [row[0] for row in result] == list(range(5))
    for bucket, sample_cnt, estimate in result:
        standard_error = 3 * math.sqrt(
            sum(counts[bucket] ** 2 for counts in line_counts)
        )
        assert estimate == 10 * sample_cnt
        assert (
            abs(estimate - sum(counts[bucket] for counts in line_counts))
            <= 5 * standard_error
        )
    lines_df = read_corpus_lines(spark, data_dir)
    assert (
        to_sorted_rows(
            estimate_letter_totals(lines_df.union(lines_df).repartition(3, "line"))
        )
        == result
    )
