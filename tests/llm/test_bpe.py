"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import sys
from base64 import b64decode

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.llm import bpe
from lexitally.llm.tables import get_tokenizer_path
from lexitally.llm.tasks import pieces
from lexitally.llm.tasks.merges import SPLIT_PATTERN, PerfectHash, Vocabulary
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    prose,
    sha256,
    read_stored_rows,
)
from tests.support.compare import assert_rows_equal

EDGE_CASE_TEXT = st.text(" \t\n\r\x1c\x85\xa0   　'stlaà1½.语\U0001f600", max_size=30)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def ids_of():
    lines = get_tokenizer_path(bpe.DEFAULT_RANKS).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@given(st.sets(st.binary(max_size=4), min_size=1))
def test_hash_is_perfect_and_minimal(keys):
    assert sorted(PerfectHash(list(keys)).slots(list(keys))) == list(range(len(keys)))


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, ids_of, texts):
    ids = pieces.CachedPieceEncoder(vocabulary.encode).encode(
        pa.array(texts, pa.string())
    )
    assert ids.to_pylist() == [ids_of(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_code_points(vocabulary, ids_of):
    texts = [
        f"{chr(n)}'s" for n in (*range(0xD800), *range(0xE000, 0x40000), sys.maxunicode)
    ]
    ids = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        text for text, actual in zip(texts, ids, strict=True) if actual != ids_of(text)
    ] == []


def test_cache_eviction_does_not_change_encoding(vocabulary, ids_of, monkeypatch):
    monkeypatch.setattr(pieces, "_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(pieces, "_MAX_REMEMBERED_BYTES", 3000)
    texts = [prose(n, 50) for n in range(40)]
    ids = pieces.CachedPieceEncoder(vocabulary.encode).encode(pa.array(texts))
    assert ids.to_pylist() == [ids_of(text) for text in texts]


def test_handles_edge_case_rows_and_very_long_words(spark, vocabulary, ids_of):
    rows = [
        *make_edge_case_documents(),
        (20, "a" * 30_001),
        (21, "=" * 999 + " " * 999),
    ]
    expected = [
        (doc_id, ids_of(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    docs_df = make_documents_df(spark, rows)
    assert_rows_equal(bpe.encode_documents(docs_df, vocabulary), expected)
    encoded_df = docs_df.select("doc_id", bpe.encode("text", vocabulary).alias("ids"))
    assert_rows_equal(
        encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary)), expected
    )


def test_empty_input_returns_empty_output(spark, vocabulary):
    assert bpe.encode_documents(make_documents_df(spark, []), vocabulary).isEmpty()


def test_rejects_unknown_ids_and_incomplete_vocabularies(vocabulary):
    assert vocabulary.decode(
        pa.array([None, []], pieces.TOKEN_IDS_TYPE)
    ).to_pylist() == [b"", b""]
    for invalid_id in (50_256, -1, None):
        with pytest.raises(IndexError):
            vocabulary.decode(pa.array([[invalid_id]], pieces.TOKEN_IDS_TYPE))
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_report_matches_tiktoken(spark, larger_dir, ids_of):
    expected = [
        (
            doc_id,
            len(ids_of(text)),
            sha256(",".join(map(str, ids_of(text)))),
            sha256(text),
        )
        for doc_id, text in read_stored_rows(larger_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(bpe.bpe_report(spark, larger_dir), expected)
