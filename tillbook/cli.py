"""Run the shop's analyses and jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import Any

from tillbook import catalog
from tillbook.session import build_session
from tillbook.sources.schemas import SchemaError
from tillbook.storage.folders import Folder
from tillbook.storage.publish import publish


def main(argv: Sequence[str] | None = None) -> int:
    """Parse ``argv``, run the command and return the exit status."""
    commands = catalog.discover_commands()
    args = _build_parser(commands).parse_args(argv)
    if args.command == "list":
        sys.stdout.write("".join(_format_command_list(commands)))
        return 0
    command = commands[args.command]
    settings = {name: getattr(args, name) for name in _default_settings(command)}
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        if catalog.writes_tables(command):
            result = command(spark, args.input, args.output, **settings)
        else:
            result = command(spark, args.input, **settings)
            if args.output:
                result = publish(result, Folder(spark, args.output) / args.command)
    except SchemaError as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
    result.show(args.show, truncate=60)
    return 0


def _build_parser(commands: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    subparsers.add_parser(
        "list", help="name the analyses and jobs; each has its own --help"
    )
    for name, command in commands.items():
        subparser = subparsers.add_parser(
            name,
            description=inspect.getdoc(command).replace("``", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the <table>.parquet tables"
        )
        subparser.add_argument(
            "--output",
            required=catalog.writes_tables(command),
            help="folder to store results in",
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        subparser.add_argument("--show", type=int, default=20, help="rows to print")
        for setting, default in _default_settings(command).items():
            subparser.add_argument(
                f"--{setting.replace('_', '-')}",
                default=default,
                type=str if isinstance(default, str) else json.loads,
                help=f"default: {json.dumps(default)}".replace("%", "%%"),
            )
    return parser


def _default_settings(command: Callable) -> dict[str, Any]:
    """Return the JSON-serializable defaults of a command's keyword-only parameters."""
    return {
        parameter.name: parameter.default
        for parameter in inspect.signature(command).parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY
        and isinstance(parameter.default, str | int | float | tuple | dict | None)
    }


def _format_command_list(commands: dict[str, Callable]) -> Iterator[str]:
    for module, members in groupby(
        commands.items(), key=lambda item: item[1].__module__
    ):
        yield f"{module}\n"
        for name, command in members:
            yield f"  {name:31}{catalog.summary(command)}\n"
