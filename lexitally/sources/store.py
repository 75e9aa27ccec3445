"""Incrementally updated Parquet tables with atomic multi-table commits.

Each run writes its changes to new directories (*change sets*), then creates one empty commit
marker::

    <store>/counts/run=0000000007-<id>/part-...parquet
    <store>/daily_counts/part=2025-03-01/run=0000000007-<id>/part-...parquet
    <store>/_commits/0000000007-<id>

Readers ignore uncommitted directories, so a run can be interrupted at any point and retried. A
directory whose name ends in ``.since-N`` supersedes its earlier siblings from run N onward. Files
are never overwritten or deleted. A store supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexitally.sources.filesystem import Location
from lexitally.sources.tables import create_literal_df

_COMMIT = "_commit"
_DELETED = "_deleted"
_PARTITION = "part"
_RUN = "run"
_CHANGE_SET_PATTERN = re.compile(
    rf"{_RUN}=(?P<run>(?P<number>\d+)-\w+)(\.since-(?P<since>\d+))?"
)


@dataclass(frozen=True)
class Table:
    """A stored table definition. If ``key`` is set, reads return the latest row for each key.

    ``partition`` is a SQL expression of date or integer type that partitions the table, so a run
    reads and compacts only the affected partitions. In a keyed table it must depend only on the
    key columns.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def partitions_of(self, df: DataFrame) -> list[object]:
        """Return the distinct partition values of the rows in ``df``."""
        return [row[0] for row in df.selectExpr(self.partition).distinct().collect()]


class Store:
    """A collection of tables under one root path.

    When a table or partition has more than ``max_change_sets`` change sets, the newest are
    compacted. An older one is included only once the newer ones reach its size in total, which
    limits write amplification.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_change_sets: int = 24
    ) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self.max_change_sets = max_change_sets

    def last_commit(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        markers = (self.root / "_commits").names()
        return int(markers[-1].partition("-")[0]) if markers else -1

    @contextmanager
    def commit(self, commit_number: int | None = None) -> Iterator[Commit]:
        """Open a transaction whose writes become visible atomically if the block succeeds."""
        commit = Commit(
            self, self.last_commit() + 1 if commit_number is None else commit_number
        )
        self._require_newest(commit)
        yield commit
        self._require_newest(commit)
        (self.root / "_commits" / commit.name).touch()

    def read(
        self,
        table: Table,
        matching: DataFrame | None = None,
        only: Collection | None = None,
    ) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the DataFrame.

        ``only`` lists the partitions to read. ``matching`` holds values for a subset of the key
        columns and is applied as a semi join before the latest version of each row is resolved.
        """
        return self.current_rows(table, self.change_sets(table, only), matching)

    def change_sets(self, table: Table, only: Collection | None = None) -> list[str]:
        """List the active change sets relative to the table directory, oldest first.

        Uncommitted and superseded change sets are excluded.
        """
        table_dir = self.root / table.name
        if table.partition is None:
            prefixes = [""]
        elif only is None:
            prefixes = [
                f"{name}/"
                for name in table_dir.names()
                if name.startswith(f"{_PARTITION}=")
            ]
        else:
            prefixes = [f"{_PARTITION}={value}/" for value in sorted(set(only))]
        committed_runs = set((self.root / "_commits").names())
        return [
            p + name
            for p in prefixes
            for name in _get_active_change_sets((table_dir / p).names(), committed_runs)
        ]

    def current_rows(
        self, table: Table, change_sets: list[str], matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the table's rows after applying ``change_sets``, excluding deleted keys."""
        df = self.latest_versions(table, change_sets, matching)
        return df.filter(~F.col(_DELETED)).select(*table.columns) if table.key else df

    def latest_versions(
        self, table: Table, change_sets: list[str], matching: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`current_rows`, but including tombstones and metadata columns."""
        schema = table.schema + (
            f", {_DELETED} boolean, {_COMMIT} bigint" if table.key else ""
        )
        table_glob = (self.root / table.name).pattern
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        df = reader.parquet(*(f"{table_glob}/{name}" for name in change_sets))
        if matching is not None:
            join_conditions = [
                df[name].eqNullSafe(F.col(f"wanted.{name}"))
                for name in matching.columns
            ]
            df = df.join(matching.alias("wanted"), join_conditions, "semi")
        if table.key and len(change_sets) > len(
            set(map(_parse_partition, change_sets))
        ):
            value_columns = [name for name in df.columns if name not in table.key]
            df = df.groupBy(*table.key).agg(
                *(F.max_by(c, _COMMIT).alias(c) for c in value_columns)
            )
        return df

    def _require_newest(self, commit: Commit) -> None:
        if commit.number <= self.last_commit():
            raise RuntimeError(f"Another run has already updated {self.root.uri}")


class Commit:
    """The transaction for a single run. Each table may be written at most once."""

    def __init__(self, store: Store, commit_number: int) -> None:
        self.store = store
        self.number = commit_number
        self.name = f"{commit_number:010d}-{uuid4().hex}"

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to an unkeyed table and return the rows as written."""
        return self._add(table, df.select(*table.columns))

    def upsert(
        self, table: Table, df: DataFrame, delete_if: Column | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key. Keys matching ``delete_if`` are deleted.

        Returns the inserted and updated rows as written.
        """
        is_deleted = (F.lit(False) if delete_if is None else delete_if).alias(_DELETED)
        version = F.lit(self.number).cast("long").alias(_COMMIT)
        return self._add(table, df.select(*table.columns, is_deleted, version))

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Replace the partitions of an unkeyed table that have rows in ``df``."""
        self._write(
            table, df.select(*table.columns, F.lit(f"{self.name}.since-0").alias(_RUN))
        )

    def _add(self, table: Table, df: DataFrame) -> DataFrame:
        self._write(table, df.withColumn(_RUN, F.lit(self.name)))
        pattern = f"{_PARTITION}=*/" * bool(table.partition) + f"{_RUN}={self.name}"
        new_change_sets = (self.store.root / table.name).find(pattern)
        self._compact(table, new_change_sets)
        return self.store.current_rows(table, new_change_sets)

    def _compact(self, table: Table, new_change_sets: list[str]) -> None:
        table_dir = self.store.root / table.name
        by_partition: dict[str, list[str]] = {
            _parse_partition(name): [] for name in new_change_sets
        }
        for name in (
            [*self.store.change_sets(table, by_partition), *new_change_sets]
            if new_change_sets
            else []
        ):
            by_partition[_parse_partition(name)].append(name)
        to_compact = {
            partition: names[
                -_count_change_sets_to_compact(
                    [(table_dir / name).size() for name in names]
                ) :
            ]
            for partition, names in by_partition.items()
            if len(names) > self.store.max_change_sets
        }
        if not to_compact:
            return
        df = self.store.latest_versions(
            table, [n for names in to_compact.values() for n in names]
        )
        run_names = [
            (p, f"{self.name}.since-{_parse_first_run(names[0])}")
            for p, names in to_compact.items()
        ]
        run_lookup = create_literal_df(
            self.store.spark, run_names, f"_merged string, {_RUN} string"
        )
        partition = F.expr(table.partition or "''").cast("string")
        compacted = df.join(F.broadcast(run_lookup), partition == F.col("_merged"))
        self._write(table, compacted.drop("_merged"))

    def _write(self, table: Table, df: DataFrame) -> None:
        partition_columns = [_RUN]
        if table.partition:
            # Rebalancing writes each small partition as a single file and splits large ones.
            df = df.withColumn(_PARTITION, F.expr(table.partition))
            df = df.hint("rebalance", _PARTITION)
            partition_columns = [_PARTITION, _RUN]
        df.write.partitionBy(*partition_columns).mode("append").parquet(
            (self.store.root / table.name).uri
        )


def _get_active_change_sets(
    dir_names: list[str], committed_runs: set[str]
) -> list[str]:
    """Filter sorted sibling directories to the change sets that are committed, not superseded."""
    active: list[str] = []
    for match in filter(None, map(_CHANGE_SET_PATTERN.fullmatch, dir_names)):
        if match["run"] in committed_runs:
            while active and _parse_first_run(active[-1]) >= _parse_first_run(match[0]):
                active.pop()
            active.append(match[0])
    return active


def _parse_first_run(change_set: str) -> int:
    match = _CHANGE_SET_PATTERN.search(change_set)
    return int(match["since"] or match["number"])


def _parse_partition(change_set: str) -> str:
    return change_set.rpartition("/")[0].removeprefix(f"{_PARTITION}=")


def _count_change_sets_to_compact(sizes: list[int]) -> int:
    """Return how many of the newest change sets to compact.

    Starts with the newest half (at least two), then adds the next older change set as long as it
    is no larger than the combined size of those already selected.
    """
    count = max(2, len(sizes) // 2)
    while count < len(sizes) and sizes[-count - 1] <= sum(sizes[-count:]):
        count += 1
    return count
