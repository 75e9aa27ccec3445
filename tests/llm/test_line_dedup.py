"""Tests for line-level deduplication across documents."""

from collections import defaultdict

import pytest

from lexitally.catalog import get_equivalent_sql
from lexitally.llm import line_dedup
from lexitally.llm.line_dedup import drop_common_lines, line_dedup_report
from tests.llm.support import (
    assert_clashing_columns_intact,
    make_documents_df,
    make_edge_case_documents,
)
from tests.support.compare import assert_rows_equal, assert_tables_equal, run_sql

BOILERPLATE_LINE = "All rights are reserved."
COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def reference_line_dedup(rows):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[normalize_line(line)].add(doc_id)

    def should_keep(doc_id, key):
        return (
            len(key) < 20
            or len(doc_ids_by_key[key]) < 3
            or doc_id == max(doc_ids_by_key[key] - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if should_keep(doc_id, normalize_line(line))
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def test_keeps_common_line_only_in_document_with_largest_id(spark):
    rows = [
        (1, f"first\n{BOILERPLATE_LINE}\n\n\t{BOILERPLATE_LINE.upper()} \r\nlast"),
        (2, BOILERPLATE_LINE),
        (3, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n"),
    ]
    assert_rows_equal(
        drop_common_lines(make_documents_df(spark, rows)).select(*COLUMNS),
        [(1, "first\n\nlast", 5, 2), (2, "", 1, 1), (3, rows[2][1], 3, 0)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows_and_rule_boundaries(spark):
    many_lines = "\n".join(f"{BOILERPLATE_LINE}\nline {n}" for n in range(30_000))
    rows = [
        *make_edge_case_documents(),
        *(
            (n, f"{BOILERPLATE_LINE}\n{'é' * 19}\n{'é' * 20}")
            for n in (None, 10, 11, 11)
        ),
        # Only A-Z are lowercased, only ASCII whitespace is stripped, and duplicate rows count once.
        *zip(
            (20, 21, 22),
            ("Émile wrote this long line", *["émile wrote this long line"] * 2),
        ),
        *zip(
            (30, 31, 32),
            (" a line with a hard space", *["a line with a hard space"] * 2),
        ),
        *((n, "a line in two documents only") for n in (40, 40, 41)),
        (9, many_lines),
    ]
    result = drop_common_lines(make_documents_df(spark, rows))
    assert_rows_equal(result.select(*COLUMNS), reference_line_dedup(rows))
    assert_clashing_columns_intact(result)


def test_empty_input_returns_empty_result(spark):
    assert drop_common_lines(make_documents_df(spark, [])).isEmpty()


def test_report_matches_equivalent_sql_and_uses_no_python_udfs(
    spark, larger_dir, monkeypatch
):
    monkeypatch.setattr(line_dedup, "materialize", lambda df: df)
    report = line_dedup_report(spark, larger_dir)
    assert_tables_equal(
        report, run_sql(get_equivalent_sql(line_dedup_report), larger_dir)
    )
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
