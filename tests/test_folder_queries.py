"""Check the queries over a folder of raw files against plain Python reference implementations."""

import codecs
import zlib
from collections import Counter

import pytest

from lexitally.catalog import QUERIES
from lexitally.tasks.archives import profile_text, split_lines
from tests.support import plain
from tests.support.compare import assert_rows_equal


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(data_dir):
    return plain.read_folder_lines(data_dir)


def reference_counts_and_doc_freq(texts):
    doc_freq = Counter(word for text in texts for word in set(plain.words(text)))
    counts = plain.count(texts)
    return [(word, plain.bucket(word), counts[word], doc_freq[word]) for word in counts]


def test_text_scan(spark, data_dir, files):
    expected = [(name, line) for name, lines in files.items() for line in lines]
    assert_rows_equal(QUERIES["text_scan"](spark, data_dir), expected)


def test_ingest_text_folder(spark, data_dir, files):
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines)
    ]
    assert_rows_equal(QUERIES["ingest_text_folder"](spark, data_dir), expected)


def test_letter_count_job(spark, data_dir, files):
    counts = plain.count(map(" ".join, files.values()))
    assert_rows_equal(
        QUERIES["letter_count_job"](spark, data_dir), plain.expected_output_rows(counts)
    )


def test_line_tally_count_job(spark, data_dir, files):
    expected = reference_counts_and_doc_freq(
        [line for lines in files.values() for line in lines]
    )
    assert_rows_equal(QUERIES["line_tally_count_job"](spark, data_dir), expected)


def test_file_tally_count_job(spark, data_dir, files):
    expected = reference_counts_and_doc_freq(
        [" ".join(lines) for lines in files.values()]
    )
    assert_rows_equal(QUERIES["file_tally_count_job"](spark, data_dir), expected)


def test_stream_folder_counts(spark, data_dir, files):
    counts = plain.count(map(" ".join, files.values()))
    expected = [(word, plain.bucket(word), cnt) for word, cnt in counts.items()]
    assert_rows_equal(QUERIES["stream_folder_counts"](spark, data_dir), expected)


def test_count_run_report_job(spark, data_dir, files):
    sizes = [
        len(data)
        for name, _, data in plain.read_rows(data_dir, "raw_files")
        if name in files
    ]
    lines = [line for file_lines in files.values() for line in file_lines]
    counts = plain.count(lines)
    expected = (
        *(
            len(sizes),
            sum(sizes),
            len(lines),
            sum(len(plain.tokenize(line)) for line in lines),
        ),
        counts.total(),
        sum(len(set(plain.words(line))) for line in lines),
        sum(len(plain.count(file_lines)) for file_lines in files.values()),
        len(counts),
        sum(len(f"{word}\t{cnt}\n".encode()) for word, cnt in counts.items()),
    )
    assert_rows_equal(QUERIES["count_run_report_job"](spark, data_dir), [expected])


def reference_file_stats(data):
    is_valid_utf8 = data.decode(errors="replace").encode() == data
    return (
        len(data),
        data.startswith(codecs.BOM_UTF8),
        is_valid_utf8,
        len(plain.lines(data)),
    )


def test_input_folder_audit(spark, data_dir):
    expected = []
    for name, _, content in plain.read_rows(data_dir, "raw_files"):
        codec = {"gz": "gzip", "bz2": "bzip2"}.get(name.rpartition(".")[2], "none")
        try:
            audit_fields = (
                False,
                *reference_file_stats(plain.decompress(name, content)),
            )
        except (EOFError, ValueError, OSError, zlib.error):
            audit_fields = (True, None, None, None, None)
        expected.append((name, name[0] in "_.", codec, *audit_fields))
    assert any(row[3] for row in expected)
    assert_rows_equal(QUERIES["input_folder_audit"](spark, data_dir), expected)


@pytest.mark.parametrize(
    "data", [b"", b"\xef\xbb\xbf", "\ufeffé\r\n\r\r\nx".encode(), b"a\n\xc3"]
)
def test_chunk_boundaries_do_not_affect_stats_or_lines(data):
    byte_chunks = [data[n : n + 1] for n in range(len(data))]
    assert tuple(profile_text(byte_chunks).values()) == reference_file_stats(data)
    assert [
        line for lines in split_lines(byte_chunks) for line in lines
    ] == plain.lines(data)
