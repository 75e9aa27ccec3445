"""Token file format, with ranks encoded as Stream VByte (Lemire, Kurz and Rupp, 2018).

All numbers are little-endian::

    header    8 magic bytes, then three int64s: global token offset, document count, token count
    index     per document: int64 id, one-byte null flag (1 if the id is null), uint32 token count
    control   two bits per token, least significant first: the byte length of its rank minus one
    data      one to four bytes per token; the last group of four is padded with zero ranks
"""

from __future__ import annotations

import struct

import numpy as np

INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])

_MAGIC = b"TOKENS\x00\x01"
_HEADER_FORMAT = "<8sqqq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_GROUP_BATCH_SIZE = 2**14
_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Maps each control byte to a mask of the stored bytes among the 16 in its four 32-bit ranks.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[..., None]
).reshape(256, 16)


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers of up to 32 bits as (control bytes, data bytes)."""
    control = [np.empty(0, np.uint8)]
    data = [np.empty(0, np.uint8)]
    for start in range(0, len(ranks), 4 * _GROUP_BATCH_SIZE):
        block = ranks[start : start + 4 * _GROUP_BATCH_SIZE].astype("<u4")
        groups = np.pad(block, (0, -len(block) % 4)).reshape(-1, 4)
        extra_bytes = sum((groups >= 256**width).view(np.uint8) for width in (1, 2, 3))
        control.append(
            sum(extra_bytes[:, i] << shift for i, shift in enumerate(_SHIFTS))
        )
        data.append(
            groups.view(np.uint8).ravel()[
                _STORED_BYTE_MASKS.take(control[-1], axis=0).ravel()
            ]
        )
    return np.concatenate(control), np.concatenate(data)


def decode_ranks(control: np.ndarray, data: np.ndarray, n_ranks: int) -> np.ndarray:
    """Decode the output of :func:`encode_ranks`, using one table lookup per group of four."""
    if _STORED_BYTE_MASKS.sum(axis=1, dtype=np.uint8)[control].sum() != len(data):
        raise ValueError("The data bytes do not match their control bytes")
    decoded = np.zeros(16 * len(control), np.uint8)
    for start in range(0, len(control), _GROUP_BATCH_SIZE):
        positions = np.flatnonzero(
            _STORED_BYTE_MASKS.take(control[start : start + _GROUP_BATCH_SIZE], axis=0)
        )
        decoded[16 * start :][positions], data = np.split(data, [len(positions)])
    return decoded.view("<u4")[:n_ranks]


def pack_file(start: int, index: np.ndarray, ranks: np.ndarray) -> bytes:
    header = struct.pack(_HEADER_FORMAT, _MAGIC, start, len(index), len(ranks))
    return b"".join([header, index.tobytes(), *encode_ranks(ranks)])


def unpack_file(content: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`pack_file` into (start, index, ranks)."""
    magic, start, n_documents, n_tokens = struct.unpack_from(_HEADER_FORMAT, content)
    if magic != _MAGIC:
        raise ValueError("Not a token file")
    index = np.frombuffer(content, INDEX_DTYPE, n_documents, _HEADER_BYTES)
    payload = np.frombuffer(content, np.uint8, offset=_HEADER_BYTES + index.nbytes)
    return (
        start,
        index,
        decode_ranks(*np.split(payload, [(n_tokens + 3) // 4]), n_tokens),
    )
