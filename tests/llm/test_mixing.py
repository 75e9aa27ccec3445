"""Tests for mixing sources according to target weights."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from lexitally.llm.mixing import MixConfig, mix_report, mix_sources, plan_mix
from tests.llm.support import (
    assert_clashing_columns_intact,
    make_edge_case_documents,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support.compare import to_sorted_rows, create_df


def make_corpus_df(spark, rows):
    docs = create_df(spark, "doc_id bigint, text string, source string", *rows)
    return with_clashing_columns(docs)


def make_ten_word_documents(**counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (n, "word " * 10, None if s == "null" else s) for n, s in enumerate(sources)
    ]


def test_redistributes_shortfall_of_small_sources_by_weight(spark):
    # In code point order the weights are Z 1, a 2, b 3 and null 1. Capping b exhausts a as well.
    docs = make_corpus_df(spark, make_ten_word_documents(Z=60, a=14, b=1, null=25))
    targets = plan_mix(docs).select("source_size", "target").distinct()
    assert to_sorted_rows(targets) == [
        (10, 30.0),
        (140, 420.0),
        (250, 275.0),
        (600, 275.0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_every_prefix_of_the_mix_has_target_proportions(spark):
    docs = make_corpus_df(spark, make_ten_word_documents(web=300, books=60, spam=40))
    mixed_df = mix_sources(docs, MixConfig({"web": 1, "books": 3}, budget_share=0.5))
    rows = mixed_df.orderBy("mix_offset").collect()
    assert [row.mix_offset for row in rows] == list(range(0, 2000, 10))
    cumulative_book_counts = accumulate(row.source == "books" for row in rows)
    assert all(
        abs(count - 0.75 * n) <= 1 for n, count in enumerate(cumulative_book_counts, 1)
    )
    # No book is repeated a second time before all have been repeated once.
    assert set(
        Counter(row.doc_id for row in rows if row.source == "books").values()
    ) == {2, 3}
    web_doc_ids = [row.doc_id for row in rows if row.source == "web"]
    assert len(set(web_doc_ids)) == 50 and web_doc_ids != sorted(web_doc_ids)
    assert_clashing_columns_intact(mixed_df)


def test_oversized_document_does_not_push_other_sources_over_target(spark):
    docs = make_corpus_df(
        spark, [*make_ten_word_documents(short=100), (-1, "word " * 2000, "long")]
    )
    source_counts = Counter(
        row.source for row in mix_sources(docs, MixConfig([1])).collect()
    )
    assert source_counts == {"short": 150}


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        (*row, [None, "a", ""][n % 3])
        for n, row in enumerate(make_edge_case_documents())
    ] * 2
    plan = to_sorted_rows(
        plan_mix(make_corpus_df(spark, rows)).select(
            "key.*", "n_rows", "size", "offsets"
        )
    )
    repartitioned_plan = plan_mix(make_corpus_df(spark, rows[::-1]).repartition(5))
    assert (
        to_sorted_rows(repartitioned_plan.select("key.*", "n_rows", "size", "offsets"))
        == plan
    )
    size_counts = Counter(len((text or "").encode().split()) for _, text, _ in rows)
    assert (
        sum((Counter({size: n}) for *_, n, size, _ in plan), Counter()) == size_counts
    )
    assert all(offsets is None for *_, size, offsets in plan if size == 0)


def test_empty_input_returns_empty_result(spark):
    assert mix_sources(make_corpus_df(spark, [])).isEmpty()


def test_each_source_in_report_is_within_one_document_of_target(spark, larger_dir):
    stored_rows = read_stored_rows(larger_dir, "documents", "doc_id", "text", "source")
    report = {row.doc_id: row for row in mix_report(spark, larger_dir).collect()}
    by_source = defaultdict(list)
    for doc_id, text, source in stored_rows:
        size = len(text.encode().split())
        assert report[doc_id].size == size and report[doc_id].taken in (
            0,
            size,
            2 * size,
            3 * size,
        )
        by_source[source].append(report[doc_id])

    total_size, max_size = (
        agg(row.size for row in report.values()) for agg in (sum, max)
    )
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(
        total_size
    )
    assert (
        total_size - max_size < sum(row.taken for row in report.values()) <= total_size
    )
    for rows in by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            r.size for r in rows
        )


@pytest.mark.parametrize(
    "wrong", [{"weights": ()}, {"weights": {"a": -1}}, {"max_repeats": 0}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        MixConfig(**wrong)
