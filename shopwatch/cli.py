"""The command line: one command per job, with the job function's parameters as its options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial
from typing import get_args

from pyspark.sql import SparkSession

import shopwatch
from shopwatch.jobs import JOBS
from shopwatch.plans.catalog import QUERIES
from shopwatch.session import build_session
from shopwatch.sinks.tables import Table
from shopwatch.sources.feeds import OnError
from shopwatch.sources.readers import InputFormat
from shopwatch.streaming.runs import JobRun, RunMode

_RUN_OPTIONS = {
    "output": {"required": True, "help": "folder for the job's tables"},
    "mode": {
        "choices": get_args(RunMode),
        "help": "recompute everything (the default); stream until stopped; stream what has "
        "arrived and stop; or do that and then close all windows",
    },
    "input_format": {
        "choices": get_args(InputFormat),
        "help": "raw Parquet tables (the default), text files, or tables written by a load job",
    },
    "on_error": {
        "choices": get_args(OnError),
        "help": "what a bad row does; by default, fail",
    },
    "checkpoint": {
        "help": "a stream's progress folder; by default _checkpoint in the output"
    },
    "trigger": {"help": "how often a running stream looks for new files"},
    "files_per_batch": {"type": int, "help": "the most new files in one micro-batch"},
    "label": {
        "nargs": "?",
        "const": "",
        "help": "also print the results, under this label",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, or in the process's arguments."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    try:
        command(SparkSession.getActiveSession() or build_session(), **arguments)
    except (ValueError, FileNotFoundError) as mistake:
        raise SystemExit(f"shopwatch: {mistake}") from mistake


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopwatch", description=shopwatch.__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        function: Callable[..., None], command: Callable[..., None]
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(function).replace("`", "")
        name = function.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = commands.add_parser(name, help=summary, description=description)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        return subparser

    for job in JOBS:
        options = add(job, partial(_run_job, job)).add_argument_group("how to run")
        for name, settings in _RUN_OPTIONS.items():
            options.add_argument(
                _to_cli_flag(name), default=argparse.SUPPRESS, **settings
            )
    for tool in (query, list_queries, show, compact, list_superseded):
        add(tool, tool)
    return parser


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a ready-made query over a folder of tables; write it to a table, or show its start."""
    if name not in QUERIES:
        raise ValueError(f"There is no query {name!r}; see the command list-queries.")
    result = QUERIES[name](spark, data_dir)
    if output:
        Table(spark, output).replace(result)
    else:
        result.show(truncate=False)


def list_queries(_spark: SparkSession) -> None:
    """List the ready-made queries."""
    for name, function in QUERIES.items():
        print(f"{name}: {inspect.getdoc(function)}")


def show(spark: SparkSession, table: str, *, rows: int = 20) -> None:
    """Show the first rows of a table that a job wrote."""
    Table(spark, table).read().show(rows, truncate=False)


def compact(spark: SparkSession, table: str) -> None:
    """Merge a table's versions into one copy, which is faster to read."""
    Table(spark, table).compact()


def list_superseded(spark: SparkSession, table: str) -> None:
    """List the folders of a table that are no longer needed and can be deleted."""
    for folder in Table(spark, table).superseded_folders():
        print(folder)


def _run_job(
    job: Callable[..., None], spark: SparkSession, **arguments: object
) -> None:
    options = {name: arguments.pop(name) for name in _RUN_OPTIONS if name in arguments}
    run = JobRun(spark, **options)
    job(run, **arguments)
    run.await_termination()


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    if default is inspect.Parameter.empty:
        parser.add_argument(parameter.name)
        return
    if isinstance(default, bool):
        kind = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kind = {"nargs": "*"}
    else:
        kind = {"type": str if default is None else type(default)}
    parser.add_argument(
        _to_cli_flag(parameter.name),
        default=default,
        help="default: %(default)s",
        **kind,
    )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
