"""CLI that exposes each job and query as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import timedelta
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import keyloom.jobs
from keyloom.sources.stored import replace_table

Command = Callable[..., DataFrame]

_TIME_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def discover_commands(package: ModuleType = keyloom.jobs) -> dict[str, Command]:
    """Return a package's ``run_*`` jobs and ``(spark, data_dir)`` queries by command name."""
    commands = {}
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if func.__module__ == module_info.name and (
                _is_job(func) or _is_query(func)
            ):
                commands[name.replace("_", "-")] = func
    return dict(sorted(commands.items()))


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``30s``, ``5m``, ``24h`` or ``1d``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_TIME_UNITS)})", text)
    if match is None:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a length of time such as 30s or 5m"
        )
    return timedelta(**{_TIME_UNITS[match[2]]: int(match[1])})


def build_parser(package: ModuleType = keyloom.jobs) -> argparse.ArgumentParser:
    """Build the argument parser, using each command's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="keyloom", description=keyloom.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in discover_commands(package).items():
        help_text = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=help_text.splitlines()[0],
            description=help_text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command, save_to=None)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
        if _is_query(command):
            subparser.add_argument(
                "--save-to", help="store the result as the table at this location"
            )
        default_rows = 20 if _is_query(command) else 0
        subparser.add_argument(
            "--show", type=int, default=default_rows, help="rows of the result to print"
        )
    return parser


def main(argv: Sequence[str] | None = None, package: ModuleType = keyloom.jobs) -> None:
    """Run a single command on a SparkSession configured by the environment."""
    arguments = vars(build_parser(package).parse_args(argv))
    command, save_to, show = (
        arguments.pop(name) for name in ("command", "save_to", "show")
    )
    builder = SparkSession.builder.appName(f"keyloom {command.__name__}")
    result = command(builder.getOrCreate(), **arguments)
    if save_to:
        result = replace_table(result, save_to)
    if show:
        result.show(show, truncate=120)


def _is_job(func: Command) -> bool:
    return func.__name__.startswith("run_")


def _is_query(func: Command) -> bool:
    has_query_signature = list(inspect.signature(func).parameters) == [
        "spark",
        "data_dir",
    ]
    return has_query_signature and not func.__name__.startswith(("_", "read_"))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name == "bool":
        parser.add_argument(flag, action="store_true")
        return
    converter = {"str": str, "int": int, "timedelta": duration}[type_name]
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(flag, type=converter, required=True)
    else:
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="(%(default)s)"
        )
