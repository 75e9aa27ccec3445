"""SCD Type 2 history of word counts across runs, with one row per validity period.

The *versions* of a corpus are its successful runs, ordered by start time. Each load compares the
new versions with the open periods and writes only the periods that start or end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.numbers import to_long_checked, scalar_aggregate, to_decimal
from lexitally.operators.joins import join_lookup, prefilter_by_keys
from lexitally.operators.ordering import add_row_index
from lexitally.sources.count_files import parse_count_lines, write_counts
from lexitally.sources.store import Store, Table
from lexitally.sources.tables import read_table
from lexitally.sources.workspace import materialize, new_scratch_path

_PERIOD_START_SCHEMA = (
    "corpus string, word string, cnt bigint, from_run_id bigint, valid_from timestamp"
)

VERSIONS = Table("versions", "run_id bigint, corpus string, started_at timestamp")
OPEN_PERIODS = Table(
    "open_periods", _PERIOD_START_SCHEMA, key=("corpus", "word", "from_run_id")
)
CLOSED_PERIODS = Table(
    "ended_periods", f"{_PERIOD_START_SCHEMA}, to_run_id bigint, valid_to timestamp"
)


def load_runs(store: Store, runs: DataFrame, lines: DataFrame) -> int:
    """Load the successful runs that are not yet in the history and return how many were added.

    Malformed lines are ignored. Raises ``ValueError`` if a new run is older than a stored version
    of its corpus.
    """
    stored_versions = store.read(VERSIONS)
    new_runs = runs.filter(F.col("exit_status") == 0).join(
        stored_versions, "run_id", "anti"
    )
    new_versions = materialize(
        add_row_index(new_runs, ["corpus"], ["started_at", "run_id"], "turn")
    )
    if not (n_versions := new_versions.count()):
        return 0
    sort_key = F.struct("started_at", "run_id")
    latest_stored = stored_versions.groupBy("corpus").agg(
        F.max(sort_key).alias("newest")
    )
    earliest_new = new_versions.filter(F.col("turn") == 0)
    if (
        stale_run := earliest_new.join(latest_stored, "corpus")
        .filter(sort_key < F.col("newest"))
        .first()
    ):
        raise ValueError(
            f"Run {stale_run.run_id} is older than a stored version of its corpus"
        )

    open_periods = store.read(OPEN_PERIODS, matching=earliest_new.select("corpus"))
    periods = materialize(_build_validity_periods(open_periods, new_versions, lines))
    is_closed = F.col("to_run_id").isNotNull()
    was_open = F.col("first_turn") < 0
    with store.commit() as commit:
        commit.append(VERSIONS, new_versions)
        commit.append(CLOSED_PERIODS, periods.filter(is_closed))
        commit.upsert(
            OPEN_PERIODS, periods.filter(is_closed == was_open), delete_if=is_closed
        )
    return n_versions


def _build_validity_periods(
    open_periods: DataFrame, versions: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build validity periods for the new versions, treating open periods as version index -1."""
    valid_lines = parse_count_lines(
        prefilter_by_keys(lines, versions, "run_id")
    ).filter("word IS NOT NULL")
    run_counts = valid_lines.groupBy("run_id", "word").agg(
        to_long_checked(F.sum(to_decimal("cnt"))).alias("cnt")
    )
    versioned_counts = (
        join_lookup(run_counts, versions.select(*VERSIONS.columns, "turn"), "run_id")
        .withColumnsRenamed({"run_id": "from_run_id", "started_at": "valid_from"})
        .unionByName(open_periods.withColumn("turn", F.lit(-1)))
    )
    # Gaps and islands: the version index ("turn") minus the row number is constant across
    # consecutive versions with the same count.
    count_window = Window.partitionBy("corpus", "word", "cnt").orderBy("turn")
    next_versions = versions.select(
        _version_key(F.col("turn") - 1),
        F.col("run_id").alias("to_run_id"),
        F.col("started_at").alias("valid_to"),
    )
    islands = (
        versioned_counts.withColumn(
            "stretch", F.col("turn") - F.row_number().over(count_window)
        )
        .groupBy("corpus", "word", "cnt", "stretch")
        .agg(
            *(
                F.min_by(name, "turn").alias(name)
                for name in ("from_run_id", "valid_from")
            ),
            F.min("turn").alias("first_turn"),
            _version_key(F.max("turn")),
        )
    )
    return join_lookup(materialize(islands), next_versions, "place", "left")


def _version_key(version_index: Column) -> Column:
    return F.struct("corpus", version_index.alias("turn")).alias("place")


def read_history(store: Store) -> DataFrame:
    """Return all validity periods.

    ``to_run_id`` and ``valid_to`` refer to the first version after the period, and are null for
    open periods.
    """
    return store.read(CLOSED_PERIODS).unionByName(
        store.read(OPEN_PERIODS), allowMissingColumns=True
    )


def restore_version(store: Store, run_id: int, path: str) -> None:
    """Reconstruct the counts as of ``run_id`` from the history and write per-letter files."""
    matching_versions = store.read(VERSIONS).filter(F.col("run_id") == run_id)
    if (
        version := matching_versions.select(
            "corpus", F.unix_micros("started_at")
        ).first()
    ) is None:
        raise ValueError(f"Run {run_id} is not in the history")
    corpus, started_at_micros = version
    as_of = F.array(F.lit(started_at_micros), F.lit(run_id))
    has_started = F.array(F.unix_micros("valid_from"), "from_run_id") <= as_of
    not_expired = F.isnull("to_run_id") | (
        as_of < F.array(F.unix_micros("valid_to"), "to_run_id")
    )
    write_counts(
        read_history(store).filter(
            (F.col("corpus") == corpus) & has_started & not_expired
        ),
        path,
    )


def result_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier half of the stored runs and then the rest, and return the history."""
    store = Store(spark, new_scratch_path(spark, "history"))
    runs, lines = (
        read_table(spark, data_dir, name) for name in ("stored_runs", "stored_lines")
    )
    median_started_at = scalar_aggregate(runs, F.percentile_approx("started_at", 0.5))
    load_runs(store, runs.filter(F.col("started_at") <= median_started_at), lines)
    load_runs(store, runs, lines)
    return read_history(store)
