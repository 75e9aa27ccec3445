"""Pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is written to the shared checkpoint directory and read back as the next stage's ``docs``, so
losing an executor never recomputes an earlier stage. All stages except the last preserve their
input columns. See each stage's operator for how it handles nulls and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm import bpe, line_dedup, mixing, simhash, toxicity
from lexitally.llm.tables import read_table
from lexitally.sources.workspace import new_scratch_path, write_table


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled data in ``sf_dir``."""
    return toxicity.filter_by_toxicity(docs, toxicity.fit_on_tables(spark, sf_dir))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that occur in three or more documents, keeping them in only one."""
    cleaned = line_dedup.drop_common_lines(docs)
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to match each source's target proportion."""
    return mixing.mix_sources(docs).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as BPE token ids and add digests of the ids and the decoded bytes."""
    return bpe.add_digests(bpe.encode_documents(docs, bpe.load_vocabulary()))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs
