from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from lexitally import build_session
from lexitally.sources import sizes
from lexitally.sources.store import Store, Table
from tests.support import made_up

ConfigureSpark = Callable[[dict[str, object]], None]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        # Use all cores and retry failed tasks once, to mimic a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A half-hour UTC offset exposes date or hour logic that depends on the session zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.driver.memory": "4g",
            # The remaining settings reduce per-job overhead, which dominates on tiny inputs.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[ConfigureSpark]:
    """Override Spark session settings for the duration of a test."""
    original_conf: dict[str, str | None] = {}

    def apply(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: ConfigureSpark, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the large-data code paths by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(sizes, "ALWAYS_BROADCAST_BYTES", -1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        }
    )


@pytest.fixture
def folders_read(monkeypatch: pytest.MonkeyPatch) -> dict[str, set[str]]:
    """Record which top-level folders of each stored table are read during the test."""
    folders_by_table = defaultdict(set)
    latest_versions = Store.latest_versions

    def spy(
        store: Store, table: Table, change_sets: list[str], *args: object
    ) -> DataFrame:
        folders_by_table[table.name].update(
            name.partition("/")[0] for name in change_sets
        )
        return latest_versions(store, table, change_sets, *args)

    monkeypatch.setattr(Store, "latest_versions", spy)
    return folders_by_table


@pytest.fixture
def rows_moved(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[..., int]:
    """Report the largest row count of any groupBy or repartition input with the given columns."""
    df_class, shuffled_dfs = type(spark.range(0)), []

    def spy_on(method: Callable) -> Callable:
        return lambda df, *keys: shuffled_dfs.append(df) or method(df, *keys)

    for name in ("groupBy", "repartition"):
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))
    return lambda *columns: max(
        df.count() for df in shuffled_dfs if set(columns) <= set(df.columns)
    )


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def largest_dir() -> str:
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
