"""Command-line interface for running jobs and inspecting or maintaining a warehouse."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.jobs import JOBS, Job
from tillhouse.scratch import scratch_scope
from tillhouse.session import build_session
from tillhouse.sources.raw import SchemaError
from tillhouse.sources.warehouse import ValidationError, Warehouse

_SHOWN_ROWS, _SHOWN_WIDTH = 30, 40


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] = JOBS,
) -> None:
    """Run a CLI command, exiting with a one-line error message if the input is missing or invalid."""
    options = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = spark or build_session(
        settings=dict(setting.split("=", 1) for setting in options.conf)
    )
    try:
        with scratch_scope(spark):
            options.action(spark, options)
    except (FileNotFoundError, SchemaError, ValidationError) as error:
        raise SystemExit(f"tillhouse: {error}") from error


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="A customer and sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, doc_source: typing.Callable, action: typing.Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return subparser

    for name, job in jobs.items():
        subparser = add_command(name, job, partial(_run_job, job))
        subparser.add_argument(
            "--source",
            required=True,
            help="folder of the raw tables, or catalog:<database>",
        )
        subparser.add_argument(
            "--output",
            required=_writes_tables(job),
            help="folder of the warehouse to write to",
        )
        for parameter in _get_tunable_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )

    add_command("tables", _list_tables, _list_tables).add_argument("warehouse")
    for name, action in {
        "show": _show,
        "folders": _folders,
        "compact": _compact,
        "expose": _expose,
    }.items():
        subparser = add_command(name, action, action)
        subparser.add_argument("warehouse")
        subparser.add_argument("table")
        if action is _expose:
            subparser.add_argument("database")
    return parser


def _writes_tables(job: Job) -> bool:
    return "output" in inspect.signature(job).parameters


def _get_tunable_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "source", "output")
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    origin = typing.get_origin(annotation)
    if annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    if name == "as_of" and default is not None:
        # Require the date: with a fixed default, scheduled runs would mark all later buyers as active indefinitely.
        parser.add_argument(
            flag,
            type=date.fromisoformat,
            required=True,
            metavar="DATE",
            help="the reporting date",
        )
        return
    value_type = (
        typing.get_args(annotation)[0]
        if origin in (tuple, types.UnionType, typing.Union)
        else annotation
    )
    parser.add_argument(
        flag,
        type=date.fromisoformat if value_type is date else value_type,
        nargs="+" if origin is tuple else None,
        default=default,
        metavar=value_type.__name__.upper(),
        help="default: %(default)s",
    )


def _run_job(job: Job, spark: SparkSession, options: argparse.Namespace) -> None:
    option_values = vars(options)
    job_kwargs = {"output": options.output} if _writes_tables(job) else {}
    for parameter in _get_tunable_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                field.name: option_values[field.name]
                for field in dataclasses.fields(parameter.default)
            }
            job_kwargs[parameter.name] = dataclasses.replace(
                parameter.default, **fields
            )
        else:
            job_kwargs[parameter.name] = option_values[parameter.name]
    result_df = job(spark, options.source, **job_kwargs)
    if options.output and not _writes_tables(job):
        result_df = Warehouse(spark, options.output).replace(options.command, result_df)
    result_df.show(_SHOWN_ROWS, _SHOWN_WIDTH)


def _list_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the tables in a warehouse."""
    print(*Warehouse(spark, options.warehouse).table_names(), sep="\n")


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the first rows of a stored table."""
    Warehouse(spark, options.warehouse).read(options.table).show(
        _SHOWN_ROWS, _SHOWN_WIDTH
    )


def _folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a table's current and unused data folders."""
    table = Warehouse(spark, options.warehouse).table(options.table)
    for state, paths in {
        "current": table.published().paths(),
        "unused": table.unused_folders(),
    }.items():
        for path in paths:
            print(state, path)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a table's accumulated batches into a single folder."""
    Warehouse(spark, options.warehouse).compact(options.table)


def _expose(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the current version of a table as a catalog view for BI tools."""
    Warehouse(spark, options.warehouse).expose(options.table, options.database)
