"""Executor tasks that tokenize documents, count token ids, and pack and unpack token files."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lexitally.llm.tasks.arrays import (
    split_bytes,
    flatten_to_bytes,
    lengths_to_offsets,
    portions,
)
from lexitally.llm.tasks.pieces import CachedPieceEncoder, word_end_mask
from lexitally.llm.tasks.token_codec import INDEX_DTYPE, pack_file, unpack_file
from lexitally.tasks.files import resolve_filesystem
from lexitally.tasks.rows import get_run_offsets

_PIECES_PER_TEXT = 64
_ID_BATCH_SIZE = 2**20


def tokenize(
    tokenizer_json: str,
    token_byte_lengths: np.ndarray,
    eos_id: int,
    id_dtype: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize (doc_id, text) rows into (doc_id, offset, n_tokens, ids) with per-task offsets."""
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    encoder = CachedPieceEncoder(partial(_encode_pieces, tokenizer, token_byte_lengths))
    base_offset = 0
    for batch, ids in encoder.encode_batches(batches):
        lengths = ids.value_lengths().to_numpy().astype(np.int64)
        ids_with_eos = np.insert(
            ids.flatten().to_numpy().astype(id_dtype), np.cumsum(lengths), eos_id
        )
        offsets = lengths_to_offsets(lengths + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "offset": base_offset + offsets[:-1],
                "n_tokens": lengths + 1,
                "ids": split_bytes(ids_with_eos, offsets * id_dtype.itemsize).cast(
                    pa.binary()
                ),
            }
        )
        base_offset += offsets[-1]


def _encode_pieces(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray, pieces: pa.Array
) -> pa.ListArray:
    """Return the token ids of each piece.

    Adjacent pieces are encoded as one text when no token can span their boundary. The ids are then
    split back into pieces by byte length.
    """
    data, offsets = flatten_to_bytes(pieces)
    is_split_point = ~word_end_mask(data)[offsets]
    is_split_point[::_PIECES_PER_TEXT] = True
    texts = split_bytes(data, offsets[is_split_point]).view(pa.large_string()).tolist()
    ids = array("i")
    for text in texts:
        ids.extend(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)
    ids = np.asarray(ids)
    token_offsets = np.searchsorted(
        lengths_to_offsets(token_byte_lengths[ids]), offsets
    )
    return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def count_ids(
    vocab_size: int, id_dtype: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (id, cnt) token counts aggregated over the partition."""
    counts = np.zeros(vocab_size, np.int64)
    for batch in batches:
        ids = flatten_to_bytes(batch["ids"])[0].view(id_dtype)
        for start in range(0, len(ids), _ID_BATCH_SIZE):
            counts += np.bincount(
                ids[start : start + _ID_BATCH_SIZE], minlength=vocab_size
            )
    yield pa.record_batch({"id": np.flatnonzero(counts), "cnt": counts[counts > 0]})


def pack_files(
    id_to_rank: np.ndarray, file_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize (doc_id, start, n_tokens, ids) rows into (file_name, content) rows.

    File names sort in token order.
    """
    for batch in _iter_consecutive_runs(batches, file_tokens):
        index = np.empty(len(batch), INDEX_DTYPE)
        index["doc_id"], index["no_id"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
        )
        index["n_tokens"] = batch["n_tokens"]
        start = batch["start"][0].as_py()
        content = pack_file(
            start,
            index,
            id_to_rank[flatten_to_bytes(batch["ids"])[0].view(id_to_rank.dtype)],
        )
        yield pa.record_batch(
            {"file_name": [f"tokens-{start:019}.bin"], "content": [content]}
        )


def _iter_consecutive_runs(
    batches: Iterable[pa.RecordBatch], bucket_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of contiguous documents that start in the same ``bucket_size``-token range."""
    run, expected = [], None
    for batch in batches:
        starts = batch["start"].to_numpy()
        lengths = batch["n_tokens"].to_numpy()
        gap_offsets = get_run_offsets(starts - lengths_to_offsets(lengths)[:-1])
        for first, end in pairwise(
            np.union1d(gap_offsets, get_run_offsets(starts // bucket_size))
        ):
            if run and (starts[first], starts[first] // bucket_size) != expected:
                yield pa.concat_batches(run)
                run = []
            run.append(batch[first:end])
            expected = (
                starts[end - 1] + lengths[end - 1],
                starts[first] // bucket_size,
            )
    if run:
        yield pa.concat_batches(run)


def unpack_files(
    rank_to_id: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the token file at each ``path`` and yield its (doc_id, start, ids) rows."""
    for filesystem, path in (
        resolve_filesystem(uri) for batch in batches for uri in batch["path"].tolist()
    ):
        with filesystem.open_input_file(path) as file:
            start, index, ranks = unpack_file(file.read())
        offsets = lengths_to_offsets(index["n_tokens"])
        for chunk in portions(offsets, _ID_BATCH_SIZE):
            bounds = offsets[chunk.start : chunk.stop + 1]
            entries = index[chunk]
            ids = rank_to_id[ranks[bounds[0] : bounds[-1]]]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=entries["no_id"].copy()
                    ),
                    "start": start + bounds[:-1],
                    "ids": split_bytes(ids, (bounds - bounds[0]) * ids.itemsize).cast(
                        pa.binary()
                    ),
                }
            )
