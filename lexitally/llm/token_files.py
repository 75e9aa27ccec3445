"""Export of documents as compact, globally ordered binary token files for model training.

Token ids are ranked by corpus frequency so that the most frequent take one byte. An output
directory contains ``ranks.bin``, which maps each rank to its id as a little-endian 32-bit integer,
and ``tokens-N.bin`` files, where N is the global offset of the file's first token (see
:mod:`lexitally.llm.tasks.token_codec`).
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lexitally.llm.tables import read_texts, get_tokenizer_path
from lexitally.llm.tasks.token_shards import (
    count_ids,
    pack_files,
    tokenize,
    unpack_files,
)
from lexitally.operators.ordering import exclusive_running_total
from lexitally.session import setting
from lexitally.sources.count_files import new_output
from lexitally.sources.filesystem import Location
from lexitally.sources.listing import filter_input_files, list_input
from lexitally.sources.sizes import (
    estimate_size_bytes,
    get_shuffle_partitions,
    get_split_bytes,
)
from lexitally.sources.workspace import materialize, new_scratch_path, scratch_scope
from lexitally.tasks.files import write_files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_RANKS_FILE = "ranks.bin"
# Rows are whole documents, so default batch and row group sizes would strain executor memory.
_BYTES_AT_ONCE = 4 * 2**20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | Path | None = None,
    eos_id: int = 0,
    file_tokens: int = 2**23,
) -> None:
    """Write each document's token ids, followed by ``eos_id``, in ascending ``doc_id`` order.

    Null text is treated as empty, and special token strings are encoded as ordinary text. Null ids
    sort first, rows with the same id are ordered by text hash, and other columns are ignored. Each
    file holds whole documents, up to about ``file_tokens`` tokens.

    ``output_dir`` must not exist, and appears only once the write is complete.
    """
    spark = docs.sparkSession
    tokenizer = _load_tokenizer(tokenizer_path or get_tokenizer_path(DEFAULT_TOKENIZER))
    vocab_size = max(eos_id, *tokenizer.get_vocab().values()) + 1
    # A byte-level token's string has one character per byte.
    token_byte_lengths = np.array(
        [len(tokenizer.id_to_token(token_id) or "") for token_id in range(vocab_size)]
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)

    with (
        new_output(spark, output_dir) as output,
        scratch_scope(spark),
        setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BYTES_AT_ONCE)
        ),
        setting(spark, "parquet.block.size", str(_BYTES_AT_ONCE)),
    ):
        encode = partial(
            tokenize, tokenizer.to_str(), token_byte_lengths, eos_id, id_dtype
        )
        encoded_df = _sort_by_doc_id(docs).mapInArrow(
            encode, "doc_id bigint, offset bigint, n_tokens bigint, ids binary"
        )
        encoded_df = materialize(encoded_df.withColumn("slice", F.spark_partition_id()))
        rank_to_id = _sort_ids_by_frequency(encoded_df, vocab_size, id_dtype)

        pack = partial(pack_files, np.argsort(rank_to_id).astype(id_dtype), file_tokens)
        write = partial(write_files, output.uri)
        written_df = _add_start_offsets(encoded_df).mapInArrow(
            lambda batches: write(pack(batches)), "file_name string"
        )
        written_df.write.format("noop").mode("append").save()
        (output / _RANKS_FILE).write(rank_to_id.astype("<u4").tobytes())


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files as (doc_id, start, ids) rows, where ``start`` is the global token offset.

    ``ids`` holds little-endian 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.
    """
    location = Location(spark, input_dir)
    rank_to_id = np.frombuffer((location / _RANKS_FILE).head(2**31 - 1), "<u4")
    files_df = filter_input_files(list_input(spark, location.pattern)).filter(
        "file_name LIKE 'tokens-%'"
    )
    paths_df = files_df.select("path").repartition(
        get_shuffle_partitions(spark), "path"
    )
    return paths_df.mapInArrow(
        partial(unpack_files, rank_to_id), "doc_id bigint, start bigint, ids binary"
    )


def _load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a byte-level tokenizer and validate that it encodes words independently of context."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_words = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    preserves_text = (
        splits_words and not pre_tokenizer.add_prefix_space and not tokenizer.normalizer
    )
    adds_only_special = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not (
        preserves_text
        and adds_only_special
        and set(ByteLevel.alphabet()) <= set(tokenizer.get_vocab())
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return tokenizer


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    # Each task tokenizes a distinct word once, so partitions smaller than an input split add work.
    n_splits = estimate_size_bytes(docs) // get_split_bytes(spark)
    n_partitions = min(
        max(spark.sparkContext.defaultParallelism, n_splits),
        get_shuffle_partitions(spark),
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    # Break ties by source partition id so that duplicate rows can span range partitions.
    return (
        docs.select(
            F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
        )
        .repartitionByRange(n_partitions, *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", F.make_valid_utf8("text").alias("text"))
    )


def _sort_ids_by_frequency(
    encoded_df: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Return all token ids by descending frequency, breaking ties by ascending id."""
    count_partition = partial(count_ids, vocab_size, id_dtype)
    partial_counts = encoded_df.select("ids").mapInArrow(
        count_partition, "id bigint, cnt bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("cnt").alias("cnt")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["cnt"].to_numpy()
    return np.argsort(-counts, kind="stable")


def _add_start_offsets(encoded_df: DataFrame) -> DataFrame:
    sizes_df = encoded_df.groupBy("slice").agg(F.sum("n_tokens").alias("size"))
    # Only one row per tokenizer task, so this is small enough to broadcast.
    offsets_df = sizes_df.select(
        "slice", exclusive_running_total("size", [], ["slice"]).alias("before")
    )
    start = (F.col("before") + F.col("offset")).alias("start")
    return encoded_df.join(F.broadcast(offsets_df), "slice").select(
        "doc_id", start, "n_tokens", "ids"
    )


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and report their offset, size and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(read_texts(spark, data_dir), output_dir)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", n_tokens, checksum
    )
