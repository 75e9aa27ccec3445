"""Byte-level BPE encoding and decoding, applied per partition without a shuffle.

Pre-tokens already in the vocabulary are looked up with a minimal perfect hash. The rest are merged
using a heap over a linked list of their bytes. Each task caches the result per distinct word.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.tables import read_texts, get_tokenizer_path
from lexitally.llm.tasks.merges import Vocabulary
from lexitally.llm.tasks.pieces import CachedPieceEncoder

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"


def load_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Load a file with one base64 token and its rank per line. Only the driver needs the file."""
    lines = Path(path or get_tokenizer_path(DEFAULT_RANKS)).read_bytes().splitlines()
    entries = (line.split() for line in lines if line)
    return Vocabulary({b64decode(token): int(rank) for token, rank in entries})


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text of any length as token ids, without special tokens. Null is treated as empty."""

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(CachedPieceEncoder(vocabulary.encode).encode, batches)

    return encode_texts(F.make_valid_utf8(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null is treated as empty, and an unknown id fails the job."""

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return decode_ids(ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (doc_id, ids, decoded) for every row, with ``decoded`` derived only from the ids.

    Encoding and decoding run in a single Python pass. Other columns are ignored.
    """

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedPieceEncoder(vocabulary.encode)
        for batch, ids in encoder.encode_batches(batches):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "decoded": vocabulary.decode(ids),
            }
            yield pa.record_batch(columns)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(round_trip, "doc_id bigint, ids array<int>, decoded binary")


def add_digests(encoded: DataFrame) -> DataFrame:
    """Return (doc_id, n_tokens, ids_sha256, decoded_sha256, ids) for auditing an encoding."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    encoded = encode_documents(read_texts(spark, data_dir), load_vocabulary())
    return add_digests(encoded).drop("ids")
