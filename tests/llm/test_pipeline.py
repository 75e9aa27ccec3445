"""End-to-end tests for the stages of the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from lexitally.llm.tables import SCHEMAS
from lexitally.sources.workspace import materialize
from tests.llm.support import (
    make_edge_case_documents,
    prose,
    sha256,
    with_clashing_columns,
)
from tests.support.compare import create_df

BOILERPLATE_LINE = "This notice is in many documents."


def write_input_folder(spark, folder, rows, labels):
    docs = [
        (n, text, None, ["a", "b", None][(n or 0) % 3], len(text or ""))
        for n, text in rows
    ]
    for table_name, table_rows in (("documents", docs), ("labels", labels)):
        create_df(spark, SCHEMAS[table_name], *table_rows).write.parquet(
            f"{folder}/{table_name}.parquet"
        )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {n: prose(n, 60) for n in range(100, 160)}
    # "zork" is a synthetic toxic word.
    toxic = {n: prose(n, 60) + " zork" for n in range(200, 220)}
    # These become exact duplicates of their originals once the boilerplate line is dropped.
    duplicates = {n + 200: f"{BOILERPLATE_LINE}\n{clean[n]}" for n in (100, 101, 102)}
    rows = [
        *clean.items(),
        *toxic.items(),
        *duplicates.items(),
        (400, BOILERPLATE_LINE),
        *make_edge_case_documents()[:-1],
    ]
    folder = write_input_folder(
        spark, tmp_path, rows, [(n, int(n in toxic)) for n in (*clean, *toxic)]
    )

    docs = with_clashing_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        stage_outputs.append(docs.collect())
    non_toxic, line_deduped, doc_deduped, mixed, encoded = stage_outputs

    assert Counter(row.doc_id for row in non_toxic) == Counter(
        n for n, _ in rows if n not in toxic
    )
    assert [
        row.doc_id for row in line_deduped if BOILERPLATE_LINE in (row.text or "")
    ] == [400]
    assert all(row.n_chars == len(row.text or "") for row in line_deduped)
    edge_case_ids = [1, 4, 5, 6, 6, None, -7]
    assert Counter(row.doc_id for row in doc_deduped) == Counter(
        [*clean, 400, *edge_case_ids]
    )
    assert set(mixed) < set(doc_deduped) and max(Counter(mixed).values()) in (2, 3)
    word_counts = Counter(row.source for row in mixed for _ in row.text.split())
    shares = [word_counts[source] / word_counts.total() for source in ("a", "b", None)]
    assert shares == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.03)
    decoded_hashes = Counter((row.doc_id, row.decoded_sha256) for row in encoded)
    assert decoded_hashes == Counter((row.doc_id, sha256(row.text)) for row in mixed)


def test_empty_input_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, [], []))
    assert result.isEmpty() and "ids" in result.columns
