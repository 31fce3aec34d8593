"""Command-line interface: `millrace AREA COMMAND --option value ...`.

Each public function in an area's `commands` module becomes a subcommand, with its keyword
parameters as options and its docstring as help text. `millrace AREA report NAME --data-dir FOLDER`
runs a function from the area's `queries` module.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.session import build_session
from millrace.streaming import health

log = logging.getLogger(__name__)

AREAS = ("fraud", "reviews", "traffic", "monitoring", "gateway")
MAX_DISPLAY_ROWS = 40


def get_commands(area: str, module_name: str) -> dict[str, Callable]:
    """Return the public functions defined in a module, keyed by CLI command name."""
    module = importlib.import_module(f"millrace.{area}.{module_name}")
    return {
        name.replace("_", "-"): function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: type
) -> None:
    kwargs: dict = {"required": True}
    if parameter.default is not parameter.empty:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if typing.get_origin(hint) in (types.UnionType, typing.Union):
        hint = typing.get_args(hint)[0]
    if typing.get_origin(hint) is Sequence:
        hint, kwargs["nargs"] = typing.get_args(hint)[0], "+"
    if typing.get_origin(hint) is typing.Literal:
        hint, kwargs["choices"] = str, typing.get_args(hint)
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(flag, type=_instant if hint is datetime else hint, **kwargs)


def _add_command(subparsers, name: str, function: Callable) -> None:
    docstring = inspect.getdoc(function)
    summary = docstring.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=docstring)
    type_hints = typing.get_type_hints(function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        _add_option(parser, parameter, type_hints[parameter.name])
    if type_hints["return"] is DataFrame:
        parser.add_argument(
            "--output", help="a new Parquet folder for the result; default: print"
        )
    if type_hints["return"] is StreamingQuery:
        parser.add_argument(
            "--progress", help="a folder in which to record every batch"
        )
    parser.set_defaults(run=function)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("millrace")
    area_subparsers = parser.add_subparsers(required=True, metavar="AREA")
    for area in AREAS:
        area_help = importlib.import_module(f"millrace.{area}").__doc__
        area_parser = area_subparsers.add_parser(area, help=area_help)
        commands = area_parser.add_subparsers(required=True, metavar="COMMAND")
        for name, function in get_commands(area, "commands").items():
            _add_command(commands, name, function)
        reports = commands.add_parser(
            "report", help="Run a job or report over a data folder."
        )
        report_subparsers = reports.add_subparsers(required=True, metavar="NAME")
        for name, function in get_commands(area, "queries").items():
            _add_command(report_subparsers, name, function)
    return parser


def build_area_parser(area: str) -> argparse.ArgumentParser:
    """Build the command parser for a single package that provides its own entry point."""
    parser = argparse.ArgumentParser(f"millrace.{area}")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in get_commands(area, "commands").items():
        _add_command(commands, name, function)
    return parser


def run(spark: SparkSession, options: dict) -> None:
    """Run a parsed command, then await its streaming query, or write or display its result."""
    function = options.pop("run")
    output_dir = options.pop("output", None)
    progress = options.pop("progress", None)
    if progress:
        start = partial(function, spark, **options)
        for batch_id in health.track_progress(
            spark, start, health.get_progress_table(progress)
        ):
            log.info("batch %d is recorded in %s", batch_id, progress)
        return
    result = function(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output_dir:
        result.write.parquet(output_dir)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    run(build_session("millrace"), options)
