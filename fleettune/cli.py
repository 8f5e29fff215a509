"""The command line: list the commands, run one, or look at a stored table."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from fleettune.commands import discover_commands, writes_output
from fleettune.session import build_session
from fleettune.sources.formats import FORMATS, write_export
from fleettune.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and dispatch to the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.action(arguments, parser)
    except (AnalysisException, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleettune", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the commands").set_defaults(
        action=_list_commands
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print (default: 20)"
    )
    output_parser.add_argument(
        "--save",
        metavar="DIR",
        help="write the whole result to this new folder instead",
    )
    output_parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="the format for --save"
    )
    output_parser.add_argument(
        "--explain",
        action="store_true",
        help="print the result's physical plan instead",
    )

    run = subparsers.add_parser("run", parents=[output_parser], help="run a command")
    run.add_argument("command", help="a name from 'fleettune list'")
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument(
        "--output",
        metavar="DIR",
        help="the store in which the command keeps its tables",
    )
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option",
    )
    run.set_defaults(action=_run_command)

    show = subparsers.add_parser(
        "show",
        parents=[output_parser],
        help="list a store's tables and their folders, or show one",
    )
    show.add_argument("store", help="the --output folder of an earlier run")
    show.add_argument("table", nargs="?")
    show.set_defaults(action=_show_tables)
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    """Parse a ``NAME=VALUE`` pair, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list_commands(
    arguments: argparse.Namespace, parser: argparse.ArgumentParser
) -> None:
    for name, command in discover_commands().items():
        print(f"{name:32}{inspect.getdoc(command).splitlines()[0].replace('``', '')}")


def _run_command(
    arguments: argparse.Namespace, parser: argparse.ArgumentParser
) -> None:
    command = discover_commands().get(arguments.command)
    options = dict(arguments.set)
    if command is None:
        parser.error(f"there is no command {arguments.command}; see 'fleettune list'")
    if writes_output(command) != bool(arguments.output):
        parser.error(
            f"{arguments.command} {'takes no' if arguments.output else 'needs'} --output"
        )
    if arguments.output:
        options["output_dir"] = arguments.output
    _output_result(command(build_session(), arguments.data_dir, **options), arguments)


def _show_tables(
    arguments: argparse.Namespace, parser: argparse.ArgumentParser
) -> None:
    release = Store(build_session(), arguments.store).current()
    if not release.number:
        parser.error(f"nothing was published in {arguments.store}")
    if arguments.table is None:
        for name in release.table_names():
            print(name)
            for path in release.paths_in_use(name):
                print(f"    {path}")
    elif arguments.table in release:
        _output_result(release.read(arguments.table), arguments)
    else:
        parser.error(
            f"there is no table {arguments.table}; choose from {', '.join(release.table_names())}"
        )


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.explain:
        result_df.explain("formatted")
    elif arguments.save:
        write_export(result_df, arguments.save, arguments.format)
    else:
        result_df.show(arguments.rows, truncate=60)
