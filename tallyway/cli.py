"""Command-line interface with one subcommand per query, job and stream.

    tallyway monthly_trend INPUT_DIR                    print a query's first rows
    tallyway monthly_trend INPUT_DIR OUTPUT_DIR --csv   write the full result
    tallyway build_traffic_database INPUT_DIR DB_DIR    run a job
    tallyway query_database DB_DIR "SELECT ..."         query the database

A subcommand's arguments are derived from the signature of the function with the same name.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import enum
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyway.jobs import (
    annual_totals,
    archive,
    continuity,
    control_reports,
    corrections,
    database,
    exports,
    full_refresh,
    ingest,
    lists,
    refiling,
    releases,
    site_reports,
    summaries,
    upserts,
)
from tallyway.plans import calendar, crawl, daily, estimates, growth, monthly, quality
from tallyway.session import build_session
from tallyway.sources.csv_files import write_csv
from tallyway.sources.tables import table_path, write_table
from tallyway.streaming import pages, reconciliation, records

_MODULES = (
    *(
        ingest,
        lists,
        database,
        control_reports,
        exports,
        full_refresh,
        upserts,
        summaries,
        refiling,
        site_reports,
    ),
    *(
        archive,
        corrections,
        releases,
        annual_totals,
        continuity,
        pages,
        records,
        reconciliation,
    ),
    *(calendar, crawl, daily, monthly, growth, quality, estimates),
)


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first two parameters are `spark` and a `*_dir` path, keyed by name."""
    return {
        name: func
        for module in _MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_command(func)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    args = vars(_build_parser().parse_args(argv))
    func = discover_commands()[args["command"]]
    kwargs = {}
    for name, param_type, _ in _get_parameters(func):
        if dataclasses.is_dataclass(param_type):
            kwargs[name] = param_type(
                **{
                    field.name: args[field.name]
                    for field in dataclasses.fields(param_type)
                }
            )
        else:
            kwargs[name] = args[name]
    result = func(build_session(args["master"]), **kwargs)

    if not args["store_in"]:
        result.show(args["show"], truncate=False)
    elif args["csv"]:
        write_csv(result, f"{args['store_in']}/{func.__name__}.csv")
    else:
        write_table(result, table_path(args["store_in"], func.__name__))


def _is_command(func: Callable) -> bool:
    first_param, second_param, *_ = [*inspect.signature(func).parameters, "", ""]
    return (
        not func.__name__.startswith("_")
        and first_param == "spark"
        and second_param.endswith("_dir")
    )


def _get_parameters(func: Callable) -> list[tuple[str, typing.Any, typing.Any]]:
    """Return the name, type and default of each parameter of a function or dataclass, excluding `spark`."""
    type_hints = typing.get_type_hints(func)
    parameters = inspect.signature(func).parameters.values()
    return [
        (param.name, type_hints[param.name], param.default)
        for param in parameters
        if param.name != "spark"
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyway", description="Analyse the series of traffic counters."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in discover_commands().items():
        description = inspect.getdoc(func)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_arguments(subparser, func)
        if "output_dir" in inspect.signature(func).parameters:
            subparser.add_argument(
                "--store-in",
                metavar="DIR",
                help="also store the rows that the job reports",
            )
        else:
            subparser.add_argument(
                "store_in",
                nargs="?",
                metavar="output_dir",
                help="store the result here",
            )
        subparser.add_argument(
            "--csv",
            action="store_true",
            help="store the result as CSV instead of Parquet",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, param_type, default in _get_parameters(func):
        if dataclasses.is_dataclass(param_type):
            _add_arguments(parser, param_type)
        elif default is inspect.Parameter.empty or name == "output_dir":
            parser.add_argument(name)
        else:
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_get_argparse_options(param_type),
            )


def _get_argparse_options(param_type: typing.Any) -> dict:
    """Return the `add_argument` options for parsing a value of `param_type`."""
    if type_args := typing.get_args(param_type):
        return _get_argparse_options(type_args[0]) | (
            {"nargs": "+"} if typing.get_origin(param_type) is tuple else {}
        )
    if param_type is bool:
        return {"action": "store_true"}
    if issubclass(param_type, enum.Enum):
        return {
            "type": param_type,
            "metavar": "|".join(member.value for member in param_type),
        }
    return {
        "type": (
            datetime.date.fromisoformat if param_type is datetime.date else param_type
        )
    }
