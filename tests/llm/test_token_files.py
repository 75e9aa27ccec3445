"""Tests for writing token ids to binary files and reading them back."""

import zlib
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from lexitally.llm import token_files
from lexitally.llm.tables import get_tokenizer_path
from lexitally.llm.tasks.token_codec import decode_ranks, encode_ranks, unpack_file
from lexitally.llm.token_files import (
    read_token_files,
    token_file_report,
    write_token_files,
)
from lexitally.tasks.files import write_files
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    prose,
    read_stored_rows,
)
from tests.support.compare import assert_rows_equal


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)


def test_encodes_control_and_data_bytes_as_separate_streams():
    control, data = encode_ranks(np.array([7, 256, 2**16, 2**24, 255], np.uint32))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [7, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0]


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_rank_encoding_round_trips(ranks):
    assert (
        decode_ranks(*encode_ranks(np.array(ranks, np.uint32)), len(ranks)).tolist()
        == ranks
    )


def test_edge_case_rows_round_trip_in_order_across_multiple_files(
    spark, tmp_path, ids_of
):
    rows = [
        *make_edge_case_documents(),
        *((n, prose(n, 30)) for n in range(100, 10, -1)),
    ]
    folder = tmp_path / "tokens [1]"
    write_token_files(make_documents_df(spark, rows), str(folder), file_tokens=1000)

    stored_rows = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    doc_ids = [row.doc_id for row in stored_rows]
    token_ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows]
    assert Counter(zip(doc_ids, token_ids)) == Counter(
        (n, ids_of(text)) for n, text in rows
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(map(len, token_ids[:-1])),
    ]
    assert doc_ids == [None, None, *sorted(n for n, _ in rows if n)]

    counts = Counter(chain(*token_ids))
    tokens_by_rank = np.fromfile(folder / "ranks.bin", "<u4").tolist()
    assert tokens_by_rank == sorted(
        range(50_257), key=lambda token: (-counts[token], token)
    )
    files = sorted(folder.glob("tokens-*.bin"))
    assert (
        len(files) > 5
        and sum(file.stat().st_size for file in files) < 1.4 * counts.total()
    )
    assert [path.name for path in tmp_path.iterdir()] == [folder.name]
    with pytest.raises(ValueError, match="do not match"):
        unpack_file(files[0].read_bytes()[:-1])


def test_write_is_idempotent_under_task_retries(spark, tmp_path, monkeypatch):
    def write_then_fail_first_attempt(folder, batches):
        yield from write_files(folder, batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    monkeypatch.setattr(token_files, "write_files", write_then_fail_first_attempt)
    folder = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, [(n, "a") for n in range(50)]), folder, file_tokens=10
    )
    stored_df = read_token_files(spark, folder).select("doc_id", "start")
    assert_rows_equal(stored_df, [(n, 2 * n) for n in range(50)])


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(make_documents_df(spark, []), folder)
    assert read_token_files(spark, folder).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), folder)


def test_rejects_tokenizer_without_per_word_encoding_support(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        path = get_tokenizer_path("word_bpe_49k.json")
        write_token_files(make_documents_df(spark, []), str(tmp_path / "tokens"), path)


def test_report_matches_reference_tokenizer_on_full_texts(spark, larger_dir, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_stored_rows(larger_dir, "documents", "doc_id", "text")
    ):
        token_ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_rows_equal(token_file_report(spark, larger_dir), expected)
