"""Pure-Python reference implementation of the counting rules, used to verify the Spark jobs independently."""

from __future__ import annotations

import bz2
import gzip
import re
from collections import Counter
from collections.abc import Iterable
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq


def read_rows(data_dir: str, name: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return [tuple(row.values()) for row in table.to_pylist()]


def tokenize(text: str | None) -> list[str]:
    return [token for token in re.split("[ \t\n\r\f]", text or "") if token]


def words(text: str | None) -> list[str]:
    return [token for token in tokenize(text) if token[0] in "mnopqMNOPQ"]


def bucket(word: str) -> int:
    return "mnopq".index(word[0].lower())


def count(texts: Iterable[str | None]) -> Counter[str]:
    return Counter(word for text in texts for word in words(text))


def decompress(name: str, content: bytes) -> bytes:
    if name.endswith(".gz"):
        return gzip.decompress(content)
    return bz2.decompress(content) if name.endswith(".bz2") else content


def lines(data: bytes) -> list[str]:
    parts = re.split("\r\n|\r|\n", data.decode("utf-8-sig", "replace"))
    return parts if parts[-1] else parts[:-1]


def read_folder_lines(data_dir: str) -> dict[str, list[str]]:
    """Return the lines of each non-hidden file in ``raw_files``, keyed by file name."""
    files = read_rows(data_dir, "raw_files")
    return {
        name: lines(decompress(name, content))
        for name, _, content in files
        if name[0] not in "_."
    }


def expected_output_rows(counts: Counter[str]) -> list[tuple[str, int, int, int]]:
    """Return the (word, bucket, line_no, cnt) rows expected in the per-letter output files."""
    sorted_words = sorted(counts, key=lambda word: (bucket(word), word.encode()))
    return [
        (word, bucket_id, line_no, counts[word])
        for bucket_id, bucket_words in groupby(sorted_words, bucket)
        for line_no, word in enumerate(bucket_words)
    ]


def is_one_edit_apart(left: str, right: str) -> bool:
    short, long = sorted((left, right), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long, strict=True)) == 1
    return any(long[:n] + long[n + 1 :] == short for n in range(len(long)))


def components(edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node: dict[object, frozenset] = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def read_visible_files(folder: Path) -> dict[str, str]:
    """Return the text of each file in ``folder``, skipping names that start with ``_`` or ``.``."""
    files = (path for path in folder.iterdir() if path.name[0] not in "_.")
    return {path.name: path.read_bytes().decode() for path in sorted(files)}
