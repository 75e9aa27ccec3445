"""Tests for the table store and the shared scratch workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lexitally.sources.store import Store, Table
from lexitally.sources.workspace import materialize, scratch_scope, get_checkpoint_dir
from tests.support.compare import assert_rows_equal, create_df

COUNTS = Table("counts", "word string, cnt bigint", key=("word",))
LOG = Table("log", "note string")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a [store]"), max_change_sets=2)


def upsert(store, *rows):
    with store.commit() as commit:
        changes_df = create_df(store.spark, COUNTS.schema, *rows)
        commit.upsert(COUNTS, changes_df, delete_if=F.col("cnt").eqNullSafe(0))


def test_upsert_keeps_latest_row_per_key_across_compaction(store):
    upsert(store, ("a", 1), ("b", 1), ("c", 1), (None, 1))
    first_version_df = store.read(COUNTS)
    upsert(store, ("a", 0), ("b", None), (None, 2))
    assert_rows_equal(store.read(COUNTS), [("b", None), ("c", 1), (None, 2)])
    upsert(store, ("a", 3), ("c", 0))
    assert len(store.change_sets(COUNTS)) == 1
    upsert(store, ("d", 4))
    assert_rows_equal(store.read(COUNTS), [("a", 3), ("b", None), ("d", 4), (None, 2)])
    keys_df = create_df(store.spark, "word string", ("a",), ("c",), (None,))
    assert_rows_equal(store.read(COUNTS, matching=keys_df), [("a", 3), (None, 2)])
    assert_rows_equal(first_version_df, [("a", 1), ("b", 1), ("c", 1), (None, 1)])


def test_small_change_sets_are_compacted_without_rewriting_large_base(store):
    upsert(store, *((f"word {n}", n + 1) for n in range(5000)))
    (base,) = store.change_sets(COUNTS)
    for n in range(4):
        upsert(store, (f"word {n}", 0))
    assert store.change_sets(COUNTS)[0] == base and len(store.change_sets(COUNTS)) == 2
    assert_rows_equal(
        store.read(COUNTS), [(f"word {n}", n + 1) for n in range(4, 5000)]
    )


def test_appended_rows_are_compacted_per_partition(spark, store):
    table = Table("numbers", "n int", partition="n % 3")
    batches = [[0, 1, 2], [3, 4], [3, 7], [6]]
    for batch in batches:
        with store.commit() as commit:
            assert_rows_equal(
                commit.append(table, create_df(spark, "n int", *zip(batch))), zip(batch)
            )
    assert [len(store.change_sets(table, only=[n])) for n in range(4)] == [2, 1, 1, 0]
    assert_rows_equal(store.read(table), [(n,) for batch in batches for n in batch])
    assert_rows_equal(store.read(table, only=[1, 2]), zip([1, 4, 7, 2]))


def test_interrupted_commit_leaves_all_tables_unchanged(spark, store):
    upsert(store, ("a", 1))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.upsert(COUNTS, create_df(spark, COUNTS.schema, ("a", 9)))
        commit.append(LOG, create_df(spark, LOG.schema, ("lost",)))
        raise KeyboardInterrupt
    upsert(store, ("b", 2))
    assert_rows_equal(store.read(COUNTS), [("a", 1), ("b", 2)])
    assert_rows_equal(store.read(LOG), [])


def test_commit_fails_on_concurrent_write_conflict(spark, store):
    with pytest.raises(RuntimeError, match="Another run"), store.commit() as commit:
        commit.upsert(COUNTS, create_df(spark, COUNTS.schema, ("a", 9)))
        upsert(store, ("a", 1))
    assert_rows_equal(store.read(COUNTS), [("a", 1)])


def test_materialize_writes_to_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    with scratch_scope(spark):
        path = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_checkpoint_dir_is_required_except_in_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_checkpoint_dir(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn"))
