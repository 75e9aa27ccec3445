"""Read and inspect plain and compressed text files in chunks."""

from __future__ import annotations

import bz2
import codecs
import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, product
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa

from lexitally.tasks.files import CHUNK_BYTES, resolve_filesystem

# The 48-bit bzip2 start-of-block and end-of-stream markers. A 32-bit checksum follows each.
_BLOCK_MARKER = 0x314159265359
_END_MARKER = 0x177245385090
# A stream starts with a signature, its block size and one of these markers.
_BZIP2_HEADER_PATTERN = re.compile(rb"BZh[1-9](1AY&SY|\x17rE8P\x90)")
_LOOK_AHEAD_BYTES = 32

_CORRUPTION_ERRORS = (OSError, EOFError, zlib.error)
_INSPECTION_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "codec": pa.string(),
        "damaged": pa.bool_(),
        "text_bytes": pa.int64(),
        "has_bom": pa.bool_(),
        "valid_utf8": pa.bool_(),
        "n_lines": pa.int64(),
    }
)


def infer_codec(name: str) -> str:
    return (
        "gzip" if name.endswith(".gz") else "bzip2" if name.endswith(".bz2") else "none"
    )


def iter_decompressed_chunks(stream: BinaryIO, codec: str) -> Iterator[bytes]:
    """Iterate over decompressed chunks of all members of ``stream``. Gzip members may be zero-padded."""
    if codec == "bzip2":
        return filter(None, _decompress_bzip2(stream))
    reader = gzip.open(stream) if codec == "gzip" else stream
    return iter(lambda: reader.read(CHUNK_BYTES), b"")


def _decompress_bzip2(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress all members, raising on a corrupt later member that ``bz2.open`` would treat as EOF."""
    data = stream.read(CHUNK_BYTES)
    while data:
        decompressor = bz2.BZ2Decompressor()
        yield decompressor.decompress(data, CHUNK_BYTES)
        while not decompressor.eof:
            data = stream.read(CHUNK_BYTES) if decompressor.needs_input else b""
            if decompressor.needs_input and not data:
                raise EOFError("The archive ends within a member")
            yield decompressor.decompress(data, CHUNK_BYTES)
        data = decompressor.unused_data or stream.read(CHUNK_BYTES)


def split_lines(chunks: Iterable[bytes]) -> Iterator[list[str]]:
    """Decode non-empty byte chunks and yield a list of the lines completed by each chunk."""
    decoder = io.IncrementalNewlineDecoder(
        codecs.getincrementaldecoder("utf-8")("replace"), True
    )
    decoded_chunks = filter(
        None, (decoder.decode(chunk, not chunk) for chunk in chain(chunks, [b""]))
    )
    line_buffer = []
    for text in chain(
        [next(decoded_chunks, "").removeprefix("\ufeff")], decoded_chunks
    ):
        first, *rest = text.split("\n")
        line_buffer.append(first)
        if rest:
            yield ["".join(line_buffer), *rest[:-1]]
            line_buffer = rest[-1:]
    if last_line := "".join(line_buffer):
        yield [last_line]


def read_whole_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (file, line_no, line) for each ``path``. ``file`` is percent-encoded, as in Spark's scans."""
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        (filesystem, path), line_offset = resolve_filesystem(uri), 0
        with filesystem.open_input_stream(path, compression=None) as stream:
            try:
                for lines in split_lines(
                    iter_decompressed_chunks(stream, infer_codec(uri))
                ):
                    file = pa.repeat(quote(uri, safe="/:"), len(lines))
                    line_numbers = np.arange(line_offset, line_offset + len(lines))
                    yield pa.record_batch(
                        {"file": file, "line_no": line_numbers, "line": lines}
                    )
                    line_offset += len(lines)
            except _CORRUPTION_ERRORS as error:
                raise OSError(f"Damaged archive: {uri}") from error


def profile_text(chunks: Iterable[bytes]) -> dict[str, int | bool]:
    """Return the size, BOM presence, UTF-8 validity and line count of text in non-empty chunks."""
    decoder = codecs.getincrementaldecoder("utf-8")()

    def try_decode(chunk: bytes, final: bool = False) -> bool:
        try:
            decoder.decode(chunk, final)
        except UnicodeDecodeError:
            return False
        return True

    size = n_line_endings = 0
    head = last_byte = b""
    is_valid = True
    for chunk in chunks:
        size += len(chunk)
        head += chunk[: len(codecs.BOM_UTF8) - len(head)]
        is_valid = is_valid and try_decode(chunk)
        n_line_endings += (
            chunk.count(b"\n") + chunk.count(b"\r") - (last_byte + chunk).count(b"\r\n")
        )
        last_byte = chunk[-1:]
    has_bom = head == codecs.BOM_UTF8
    has_unterminated_line = (
        size > (len(head) if has_bom else 0) and last_byte not in b"\r\n"
    )
    return {
        "text_bytes": size,
        "has_bom": has_bom,
        "valid_utf8": is_valid and try_decode(b"", final=True),
        "n_lines": n_line_endings + has_unterminated_line,
    }


def inspect_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Profile each (file_name, content) row, flagging corrupt files as ``damaged``."""
    for batch in batches:
        profiles = [
            {"file_name": n, "codec": infer_codec(n)}
            for n in batch["file_name"].to_pylist()
        ]
        for profile, content in zip(profiles, batch["content"], strict=True):
            chunks = iter_decompressed_chunks(
                pa.BufferReader(content.as_buffer()), profile["codec"]
            )
            try:
                profile.update(profile_text(chunks), damaged=False)
            except _CORRUPTION_ERRORS:
                profile.update(damaged=True)
        yield pa.RecordBatch.from_pylist(profiles, _INSPECTION_SCHEMA)


def bzip2_checksums(
    n_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (path, bit, is_end, checksum) for the markers in the ``n_bytes`` from each (path, start).

    Raises ``OSError`` if the file, or any data after the end of a stream, does not begin with a
    valid stream header.
    """
    for row in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = resolve_filesystem(row["path"])
        with filesystem.open_input_file(path) as archive:
            data = archive.read_at(n_bytes + _LOOK_AHEAD_BYTES, row["start"])
        markers = [
            marker for marker in _find_bzip2_markers(data) if marker[0] < 8 * n_bytes
        ]
        header_offsets = [
            (bit + 48 + 32 + 7) // 8 for bit, is_end, _ in markers if is_end
        ]
        for offset in header_offsets + [0] * (row["start"] == 0):
            if offset < len(data) and not _BZIP2_HEADER_PATTERN.match(data, offset):
                raise OSError(f"Damaged archive: {row['path']}")
        if markers:
            bit_offsets, end_flags, checksums = map(
                np.array, zip(*markers, strict=True)
            )
            columns = [
                [row["path"]] * len(bit_offsets),
                bit_offsets + 8 * row["start"],
                end_flags,
                checksums,
            ]
            yield pa.record_batch(columns, ["path", "bit", "is_end", "checksum"])


def _find_bzip2_markers(data: bytes) -> Iterator[tuple[int, bool, int]]:
    """Yield (bit offset, is_end, checksum) for each bzip2 marker in ``data``.

    Markers are not byte-aligned, so search for the five whole bytes at each of the eight bit shifts.
    """
    for marker, shift in product((_BLOCK_MARKER, _END_MARKER), range(8)):
        inner_bytes = (marker << (8 - shift)).to_bytes(7)[1:6]
        for start in (
            match.start() - 1 for match in re.finditer(re.escape(inner_bytes), data)
        ):
            bits = int.from_bytes(data[start : start + 11].ljust(11, b"\0")) >> (
                8 - shift
            )
            if (bits >> 32) % 2**48 == marker and 8 * start + shift + 80 <= 8 * len(
                data
            ):
                yield 8 * start + shift, marker == _END_MARKER, bits % 2**32
