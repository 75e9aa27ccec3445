"""List and write files from tasks. Each attempt writes to a unique path, so retries are safe."""

from __future__ import annotations

import re
import shutil
from collections.abc import Iterable, Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 2**20
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "is_folder": pa.bool_()}
)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow filesystem and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}{quote(path)}"
    )


def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (path, length, is_folder) per ``path``, or per child of a folder with ``enter`` set."""
    for uri, list_children in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        filesystem, path = resolve_filesystem(uri)
        entries = {uri: filesystem.get_file_info(path)}
        if list_children and not entries[uri].is_file:
            children = filesystem.get_file_info(fs.FileSelector(path))
            entries = {
                f"{uri.rstrip('/')}/{child.base_name}": child for child in children
            }
        lengths = [entry.size for entry in entries.values()]
        yield pa.record_batch(
            [[*entries], lengths, [n is None for n in lengths]], schema=_LISTING_SCHEMA
        )


def write_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each (file_name, content) row to ``folder``, under its ``subfolder`` if set.

    Each file is written to a temporary path and then renamed, so it only appears once complete.
    """
    filesystem, root = resolve_filesystem(folder)
    for batch in batches:
        for row, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            segments = [
                *filter(None, (row.get("subfolder") or "").split("/")),
                row["file_name"],
            ]
            if "/" in segments[-1] or {"", ".", ".."}.intersection(segments):
                raise ValueError(f"Not a plain file name: {'/'.join(segments)!r}")
            if len(segments) > 1:
                filesystem.create_dir("/".join([root, *segments[:-1]]))
            temp_path = f"{root}/.attempt-{uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as target:
                target.write(content.as_buffer())
            filesystem.move(temp_path, "/".join([root, *segments]))
        yield batch.select(["file_name"])


def join_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the part files of each (file_no, pieces) row into a new file; yield its path."""
    for batch in batches:
        for row in batch.to_pylist():
            output_uri = f"{row['pieces'][0]}.joined-{uuid4().hex}"
            filesystem, path = resolve_filesystem(output_uri)
            with filesystem.open_output_stream(path, compression=None) as target:
                for part_uri in row["pieces"]:
                    with filesystem.open_input_stream(
                        resolve_filesystem(part_uri)[1], compression=None
                    ) as source:
                        shutil.copyfileobj(source, target, CHUNK_BYTES)
            yield pa.record_batch({"file_no": [row["file_no"]], "path": [output_uri]})
