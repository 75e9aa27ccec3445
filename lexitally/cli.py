"""Command-line interface. Exits with 0 on success and 1 on any failure."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from functools import partial

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from lexitally.catalog import QUERIES
from lexitally.letters import DEFAULT_LETTERS
from lexitally.operators.counts import word_counts
from lexitally.plans.jobs.count import COMBINER_SCOPES, run
from lexitally.plans.jobs.merge import merge_results
from lexitally.plans.jobs.report import run_with_report
from lexitally.plans.maintenance.backfill import backfill
from lexitally.plans.maintenance.edits import apply_edits, load_corpus
from lexitally.plans.maintenance.history import load_runs, restore_version
from lexitally.plans.maintenance.incremental import apply_loads
from lexitally.plans.maintenance.ingest import ingest_new_files
from lexitally.session import build_session
from lexitally.sources.count_files import write_counts
from lexitally.sources.listing import stream_files
from lexitally.sources.store import Store
from lexitally.sources.tables import read_table
from lexitally.streaming.counts import get_folder_totals, keep_folder_counts
from lexitally.streaming.runner import run_available_now, create_stream_session


def main(argv: Sequence[str] | None = None) -> int:
    try:
        args = _build_parser().parse_args(argv)
    except SystemExit as exc:
        return 1 if exc.code else 0
    try:
        args.command(args)
    except (PySparkException, Py4JError, OSError, RuntimeError, ValueError) as error:
        print(f"lexitally: {error}", file=sys.stderr)
        return 1
    return 0


def _count(args: argparse.Namespace) -> None:
    """count the words in text files, write one sorted file per letter and print record counts"""
    spark = build_session()
    paths = (args.input, args.output)
    options = {"letters": args.letters, "recursive": args.recursive}
    if not args.tally and not args.quiet:
        _print_report(run_with_report(spark, *paths, **options))
        return
    run(spark, *paths, tally=args.tally or "task", **options)
    if not args.quiet:
        _stats(args)


def _stats(args: argparse.Namespace) -> None:
    """print the record counts of text files without writing anything"""
    options = {"letters": args.letters, "recursive": args.recursive}
    _print_report(run_with_report(build_session(), args.input, **options))


def _print_report(report: DataFrame) -> None:
    for name, value in report.first().asDict().items():
        print(f"{name}\t{value}")


def _count_table(args: argparse.Namespace) -> None:
    """count the words in a column of a Parquet table and write one sorted file per letter"""
    table = build_session().read.parquet(args.table)
    counts = word_counts(table, args.column, args.letters)
    write_counts(counts, args.output, args.letters)


def _merge(args: argparse.Namespace) -> None:
    """merge the output folders of earlier runs by summing their counts"""
    merge_results(build_session(), args.results, args.output, args.letters)


def _ingest(args: argparse.Namespace) -> None:
    """load new files from a folder into a stored table of numbered lines"""
    n_files = ingest_new_files(Store(build_session(), args.store), args.folder)
    print(f"Loaded {n_files} new files")


def _watch(args: argparse.Namespace) -> None:
    """update stored counts as new files arrive in a folder"""
    spark = build_session()
    store = Store(spark, args.store)
    files = stream_files(create_stream_session(spark), args.folder, args.recursive)
    writer = keep_folder_counts(files, store, args.letters)
    if args.publish:
        run_available_now(writer)
        totals = get_folder_totals(store, args.folder, args.letters, args.recursive)
        write_counts(totals, args.publish, args.letters)
    else:
        writer.trigger(processingTime=args.every).start().awaitTermination()


def _update(args: argparse.Namespace) -> None:
    """update the counts in a store from the tables in a data folder"""
    store = Store(build_session(), args.store)
    load_table = partial(read_table, store.spark, args.data_dir)
    if args.job == "loads":
        apply_loads(store, load_table("text_lines"), load_table("text_files"))
    elif args.job == "arrivals":
        backfill(store, load_table("line_feed"))
    elif args.job == "history":
        load_runs(store, load_table("stored_runs"), load_table("stored_lines"))
    else:
        if store.last_commit() < 0:
            load_corpus(store, load_table("text_lines"))
        apply_edits(store, load_table("line_edits"))


def _restore(args: argparse.Namespace) -> None:
    """restore the output files of an earlier run from the stored history"""
    restore_version(Store(build_session(), args.store), int(args.run_id), args.output)


def _query(args: argparse.Namespace) -> None:
    """run a query on the tables in a data folder and write the result as Parquet"""
    if args.name not in QUERIES:
        raise ValueError(f"There is no query {args.name!r}; see 'lexitally list'")
    QUERIES[args.name](build_session(), args.data_dir).write.parquet(args.output)


def _list(args: argparse.Namespace) -> None:
    """list the available queries"""
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lexitally", description="Word frequencies on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    count = add_command("count", _count, "input", "output")
    count.add_argument(
        "--tally", choices=COMBINER_SCOPES, help="where counts are first added up"
    )
    count.add_argument(
        "--quiet", action="store_true", help="save the work of the record counts"
    )
    stats = add_command("stats", _stats, "input")
    count_table = add_command("count-table", _count_table, "table", "column", "output")
    merge = add_command("merge", _merge)
    merge.add_argument("results", nargs="+")
    merge.add_argument("output")
    add_command("ingest", _ingest, "folder", "store")
    watch = add_command("watch", _watch, "folder", "store")
    mode_group = watch.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )
    mode_group.add_argument(
        "--publish", metavar="OUTPUT", help="catch up, write the files and stop"
    )
    update = add_command("update", _update)
    update.add_argument("job", choices=["loads", "arrivals", "edits", "history"])
    update.add_argument("data_dir")
    update.add_argument("store", help="each job needs a store of its own")
    add_command("restore", _restore, "store", "run_id", "output")
    add_command("query", _query, "name", "data_dir", "output")
    add_command("list", _list)
    for subparser in (count, stats, watch):
        subparser.add_argument(
            "--recursive", action="store_true", help="read subfolders too"
        )
    for subparser in (count, stats, count_table, merge, watch):
        subparser.add_argument(
            "--letters",
            default=DEFAULT_LETTERS,
            help="the initials to keep, in file order",
        )
    return parser
