"""Command-line interface. See ``python -m shelfspark --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans.ingest import RatingMode
from shelfspark.plans.lookups import lookup
from shelfspark.plans.views import define_author_view, define_views
from shelfspark.queries import (
    edits,
    feeds,
    graphs,
    integrity,
    loading,
    models,
    reports,
    streams,
    summaries,
    transfer,
)
from shelfspark.schema import TABLES
from shelfspark.scratch import temporary_tables
from shelfspark.session import build_session
from shelfspark.sources.dump import read_dump_files, write_dump
from shelfspark.sources.folder import read_table
from shelfspark.sources.store import Snapshot, Store
from shelfspark.workflows import editing, publishing, restoring
from shelfspark.workflows.loading import BatchedLoad, retry

_QUERY_MODULES = (
    reports,
    loading,
    feeds,
    edits,
    transfer,
    integrity,
    summaries,
    graphs,
    streams,
    models,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``queries`` package, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _convert_parameters(job: Callable, assignments: Sequence[tuple[str, str]]) -> dict:
    """Convert each value to the type of its parameter's default."""
    parameters = inspect.signature(job).parameters

    def convert(name: str, text: str):
        if (
            name not in parameters
            or parameters[name].default is inspect.Parameter.empty
        ):
            raise SystemExit(f"{job.__name__} has no optional parameter {name}")
        default = parameters[name].default
        if isinstance(default, bool):
            return text.lower() == "true"
        if isinstance(default, tuple):
            return tuple(map(type(default[0]), text.split(",")))
        return text if default is None else type(default)(text)

    return {name: convert(name, text) for name, text in assignments}


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    return job(spark, args.data_dir, **_convert_parameters(job, args.set))


def _read_load_inputs(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    return [
        read_table(spark, name, getattr(args, name))
        for name in ("load_list", "responses")
    ]


def _load(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    store = Store(spark, args.store)
    checkpoint_name = args.name or args.load_list
    with temporary_tables(spark):
        batched_load = BatchedLoad(
            store, *_read_load_inputs(spark, args), checkpoint_name, args.ratings
        )
        return batched_load.finish(args.batches)


def _retry(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    return retry(
        Store(spark, args.store), *_read_load_inputs(spark, args), args.ratings
    )


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return lookup(Store(spark, args.store).latest(), args.table, *args.key)


def _edit(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    edit_log_df = read_table(spark, "catalog_edits", args.edits)
    return editing.replay_edits(Store(spark, args.store), edit_log_df)


def _restore(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    lines_df = read_dump_files(spark, args.dump)
    snapshot = restoring.restore_dump(
        Store(spark, args.store), lines_df, dict(args.table)
    )
    warning_condition = (
        "layout != 'declared' or ending != 'end_mark' or ragged_rows > 0"
    )
    flagged_blocks_df = snapshot[restoring.BLOCKS].filter(warning_condition)
    if count := flagged_blocks_df.count():
        print(
            f"{count} blocks were skipped or may be misread; {restoring.BLOCKS} lists them all."
        )
        flagged_blocks_df.orderBy("file_name", "line_no").show(truncate=60)
    return snapshot


def _merge(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    lines_df = read_dump_files(spark, args.dump)
    return restoring.merge_dump(Store(spark, args.store), lines_df, dict(args.table))[0]


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    write_dump(Store(spark, args.store).latest(), args.dump)


def _compact(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    return publishing.compact(Store(spark, args.store))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    snapshot = Store(spark, args.store).latest()
    default_aliases = {name: name for name in (*TABLES, *snapshot.table_names)}
    for alias, name in {**default_aliases, **dict(args.table)}.items():
        snapshot[name].createOrReplaceTempView(alias)
    define_views(snapshot)
    define_author_view(snapshot, args.aid)
    return spark.sql(args.statement)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfspark", description="A book catalogue on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named jobs")

    def add_command(name: str, action: Callable, summary: str, *arguments: str):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    run_parser = add_command("run", _run, "run a named job on a folder of tables")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    load_parser = add_command(
        "load", _load, "load listed works", "store", "load_list", "responses"
    )
    load_parser.add_argument("--batches", type=int, default=1, help="number of commits")
    load_parser.add_argument(
        "--name", help="name of the saved progress; by default, the list's path"
    )
    retry_parser = add_command(
        "retry", _retry, "load what came late", "store", "load_list", "responses"
    )
    for subparser in (load_parser, retry_parser):
        subparser.add_argument(
            "--ratings", type=RatingMode, choices=list(RatingMode), default="append"
        )
    add_command("edit", _edit, "apply an edit log", "store", "edits")
    restore_parser = add_command(
        "restore", _restore, "restore a text dump", "store", "dump"
    )
    merge_parser = add_command("merge", _merge, "merge a text dump", "store", "dump")
    add_command("export", _export, "write a text dump to a new folder", "store", "dump")
    add_command("compact", _compact, "rewrite a store's small files", "store")
    sql_parser = add_command(
        "sql", _sql, "run SQL on a store's tables and views", "store", "statement"
    )
    sql_parser.add_argument(
        "--aid", default=reports.DEFAULTS.aid, help="the author of db_workauthors"
    )
    lookup_parser = add_command(
        "lookup", _lookup, "fetch a table's rows by key", "store", "table"
    )
    lookup_parser.add_argument("key", type=_assignment, metavar="COLUMN=VALUE")

    repeatable_kwargs = {"type": _assignment, "action": "append", "default": []}
    run_parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a parameter of the job",
        **repeatable_kwargs,
    )
    for command_parser in (restore_parser, merge_parser, sql_parser):
        command_parser.add_argument(
            "--table",
            metavar="OTHER=OURS",
            help="another name for a table",
            **repeatable_kwargs,
        )
    for command_parser in (run_parser, sql_parser, lookup_parser):
        command_parser.add_argument(
            "--save", metavar="FOLDER", help="write the result as Parquet"
        )
        command_parser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        jobs = discover_jobs().items()
        print(
            "\n".join(
                f"{name:26}{inspect.getdoc(job).splitlines()[0]}" for name, job in jobs
            )
        )
        return

    result = args.action(SparkSession.getActiveSession() or build_session(), args)
    if isinstance(result, Snapshot):
        print(f"{result.store.root} is at version {result.version}")
    elif result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=60)
