"""Small test corpora with edge-case rows for the operators. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import create_df

Document = tuple[int | None, str | None]

# Column names used internally by the operators and their underlying joins.
CLASHING_COLUMNS = [
    "row",
    "key",
    "hash",
    "lines",
    "dropped",
    "data",
    "first",
    "size",
    "_key",
    "_piece",
]


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ren",
        "Mo",
        "qui",
        "lé",
        "sto",
        "ün",
        "ba",
        "dor",
        "phi",
        "ek",
        "语",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank and very long texts with null, duplicate, negative and huge ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\v\f"),
        (4, "one"),
        (5, prose(5, 90)),
        (5, prose(5, 90)),
        (6, prose(6, 40)),
        (6, prose(7, 40)),
        (None, prose(8, 40)),
        (None, None),
        (-7, "It's 12  o'clock  \n\n  <|endoftext|> é \U0001f600\x00\x1c !\r\n"),
        (2**62, prose(9, 70_000)),
    ]


def make_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Build a multi-partition DataFrame, adding clashing columns that each hold their own name."""
    docs_df = create_df(spark, "doc_id bigint, text string", *rows).repartition(3)
    return with_clashing_columns(docs_df)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_intact(result_df: DataFrame) -> None:
    assert [
        tuple(row) for row in result_df.select(*CLASHING_COLUMNS).distinct().collect()
    ] == [(*CLASHING_COLUMNS,)]


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, including the node itself."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
