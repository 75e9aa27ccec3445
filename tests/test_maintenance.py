"""Test table maintenance jobs with interrupted, resumed, repeated and out-of-order runs."""

from contextlib import contextmanager
from datetime import date

import pytest

from lexitally.cli import main
from lexitally.plans.maintenance import backfill, edits, history, incremental, ingest
from lexitally.sources.filesystem import Location
from lexitally.sources.store import Store
from tests.support import plain
from tests.support.compare import assert_rows_equal, create_df
from tests.support.made_up import timestamp_at

DAY_1, DAY_2, DAY_3 = (date(2025, 3, day) for day in (1, 2, 3))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@contextmanager
def stopped_just_before_the_commit():
    def raise_interrupt(location):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "touch", raise_interrupt)
        yield


def test_files_are_ingested_exactly_once(store, tmp_path):
    folder = tmp_path / "input"
    folder.mkdir()
    (folder / "a.txt").write_text("one\none\n")
    (folder / "no lines.txt").write_text("\ufeff", encoding="utf-8")
    assert main(["ingest", str(folder), store.root.uri]) == 0
    assert ingest.ingest_new_files(store, str(folder)) == 0
    (folder / "[a]{,}* %20.txt").write_text("two")
    with stopped_just_before_the_commit():
        ingest.ingest_new_files(store, str(folder))
    assert ingest.ingest_new_files(store, str(folder)) == 1
    assert ingest.ingest_new_files(store, str(folder)) == 0
    assert_rows_equal(
        store.read(ingest.LINES),
        [("a.txt", 0, "one"), ("a.txt", 1, "one"), ("[a]{,}* %20.txt", 0, "two")],
    )


def test_out_of_order_loads_are_applied_once_and_not_reprocessed(spark, store):
    files = create_df(
        spark,
        "text_files",
        *((n, "", None, timestamp_at(days=n), None) for n in range(3))
    )
    lines = create_df(
        spark, "text_lines", (0, 0, "map"), (1, 0, "map note"), (2, 0, "map map")
    )
    assert incremental.apply_loads(store, lines, files.filter("file_id = 1")) == [DAY_2]
    with stopped_just_before_the_commit():
        incremental.apply_loads(store, lines, files)
    modified_lines = lines.replace("map note", "quiz")
    assert incremental.apply_loads(store, modified_lines, files, max_loads=1) == [DAY_1]
    assert incremental.apply_loads(store, modified_lines, files) == [DAY_3]
    assert incremental.apply_loads(store, modified_lines, files) == []
    assert_rows_equal(
        store.read(incremental.COUNTS),
        [("map", 0, 4, DAY_1, DAY_3), ("note", 1, 1, DAY_2, DAY_2)],
    )


def test_backfill_rewrites_only_affected_date_partitions(spark, store):
    late = (3, 1, None, timestamp_at(hours=23), timestamp_at(days=2), "map note")
    no_event_time = (4, 1, None, None, timestamp_at(days=2), "quiz")
    on_time = [
        (1, 1, None, timestamp_at(), timestamp_at(), "map"),
        (2, 1, None, timestamp_at(days=1), timestamp_at(days=1), "map"),
    ]
    feed = create_df(
        spark, "line_feed", *on_time, late, late, no_event_time, no_event_time
    )
    assert backfill.backfill(store, feed, max_dates=2) == [DAY_1, DAY_2]
    with stopped_just_before_the_commit():
        backfill.backfill(store, feed)
    assert backfill.backfill(store, feed) == [DAY_3]
    assert backfill.backfill(store, feed) == []

    rewritten = [
        name
        for name in store.change_sets(backfill.DAILY_COUNTS)
        if "=0000000001" in name
    ]
    assert [name.partition("/")[0] for name in rewritten] == ["part=2025-03-01"]
    assert_rows_equal(
        store.read(backfill.DAILY_COUNTS),
        [(DAY_1, "map", 2, 1), (DAY_1, "note", 1, 1), (DAY_2, "map", 1, 0)],
    )
    assert_rows_equal(
        store.read(backfill.UNTIMED_MESSAGES).select("message_id"), [(4,)]
    )


def test_same_day_rerun_counts_new_arrivals(spark, store, tmp_path):
    early, tied, later = (
        (n, 1, None, timestamp_at(), timestamp_at(hours=h), "map")
        for n, h in enumerate([1, 1, 20])
    )
    for messages in ([early], [early, early, later], [tied]):
        assert backfill.backfill(store, create_df(spark, "line_feed", *messages)) == [
            DAY_1
        ]
    assert_rows_equal(store.read(backfill.DAILY_COUNTS), [(DAY_1, "map", 3, 0)])

    loads_store = Store(spark, str(tmp_path / "loads"))
    files = create_df(
        spark,
        "text_files",
        *((n, "", None, timestamp_at(hours=n), None) for n in (1, 20))
    )
    lines = create_df(spark, "text_lines", (1, 0, "map"), (20, 0, "map map"))
    for batch in (files.filter("file_id = 1"), files):
        assert incremental.apply_loads(loads_store, lines, batch) == [DAY_1]
    assert_rows_equal(
        loads_store.read(incremental.COUNTS).select("word", "cnt"), [("map", 3)]
    )


def test_single_edit_reads_only_one_partition(spark, store, folders_read):
    lines = create_df(spark, "text_lines", *((n, 0, "map") for n in range(200)))
    edits.load_corpus(store, lines, n_partitions=20)
    folders_read.clear()
    edits.apply_edits(
        store, create_df(spark, "line_edits", (1, 7, 0, timestamp_at(), "put", "mop"))
    )
    assert (
        len(folders_read["lines"]) == 1
        and len(store.change_sets(edits.build_lines_table(20))) == 21
    )
    assert_rows_equal(store.read(edits.COUNTS), [("map", 199), ("mop", 1)])


def test_handles_late_and_replayed_edits(spark, store):
    lines = create_df(
        spark, "text_lines", (1, 0, "map mop"), (1, 0, "map mop"), (1, 8, "map note")
    )
    newer_edits = create_df(
        spark,
        "line_edits",
        (5, 1, 0, timestamp_at(hours=2), "delete", "ignored oddity"),
        (6, 1, 8, timestamp_at(hours=2), "put", "map pear"),
        (7, 1, 8, timestamp_at(hours=3), "PUT", "quiz"),
    )
    older_edits = create_df(
        spark,
        "line_edits",
        (9, 1, 0, timestamp_at(hours=1), "put", "mop"),
        (1, 1, 8, timestamp_at(hours=2), "delete", None),
        (2, 2, 0, timestamp_at(hours=0), "put", "pear"),
    )
    edits.load_corpus(store, lines)
    for batch in (newer_edits, older_edits, newer_edits):
        edits.apply_edits(store, batch)
    assert_rows_equal(edits.read_corpus(store), [(1, 8, "map pear"), (2, 0, "pear")])
    assert_rows_equal(store.read(edits.COUNTS), [("map", 1), ("pear", 2)])
    assert_rows_equal(
        store.read(edits.QUARANTINED_EDITS).select("edit_id", "kind"), [(7, "PUT")]
    )
    with pytest.raises(RuntimeError, match="Another run"):
        edits.load_corpus(store, lines)


def test_restores_every_version_from_incrementally_loaded_history(
    spark, store, tmp_path
):
    results = {7: ["map\t1", "mop\t2"], 8: ["map\t1"], 3: ["map\t1", "mop\t2"], 4: []}
    hours = {7: 0, 8: 0, 3: 1, 4: 2}
    runs = create_df(
        spark,
        "stored_runs",
        *((n, "a", timestamp_at(hours=h), 0) for n, h in hours.items())
    )
    rows = [
        (n, 0, *line) for n, result in results.items() for line in enumerate(result)
    ]
    lines = create_df(spark, "stored_lines", *rows)
    batches = [runs.filter("run_id = 7"), runs.filter("run_id > 4"), runs, runs]
    assert [history.load_runs(store, batch, lines) for batch in batches] == [1, 1, 2, 0]
    validity_periods = history.read_history(store).select(
        "word", "from_run_id", "to_run_id"
    )
    assert_rows_equal(validity_periods, [("map", 7, 4), ("mop", 7, 8), ("mop", 3, 4)])
    for run_id, result in results.items():
        assert (
            main(["restore", store.root.uri, str(run_id), str(tmp_path / str(run_id))])
            == 0
        )
        assert (
            "".join(
                plain.read_visible_files(tmp_path / str(run_id)).values()
            ).splitlines()
            == result
        )
    with pytest.raises(ValueError, match="older than a stored version"):
        history.load_runs(
            store, create_df(spark, "stored_runs", (9, "a", timestamp_at(), 0)), lines
        )


@pytest.mark.parametrize(
    ("job", "n_commits"), [("loads", 1), ("arrivals", 1), ("edits", 2), ("history", 1)]
)
def test_each_job_runs_from_cli(store, odd_dir, job, n_commits):
    assert main(["update", job, odd_dir, store.root.uri]) == 0
    assert store.last_commit() == n_commits - 1
