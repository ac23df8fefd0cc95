"""Command-line interface. Arguments for each command or query are derived from its function signature."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillbook.commands import COMMANDS
from tillbook.queries import discover_queries
from tillbook.session import build_session
from tillbook.sources.sandbox import discard_sandboxes
from tillbook.sources.warehouse import RETRY_SECONDS, Warehouse

PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on a warehouse, or a query on a data directory."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    function = options.pop("function")
    spark = build_session()
    if function in COMMANDS:
        warehouse = Warehouse(
            spark,
            options.pop("warehouse"),
            options.pop("database"),
            options.pop("retry_seconds"),
        )
        function(warehouse, **options)
    else:
        output_path = options.pop("output")
        try:
            _write_or_show(function(spark, **options), output_path)
        finally:
            discard_sandboxes()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillbook", description="Load, check and report on agents' payments."
    )
    command_subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = command_subparsers.add_parser(
            command.__name__.replace("_", "-"), **_get_help_texts(command)
        )
        subparser.add_argument(
            "warehouse", help="the folder that holds the tables and the landing files"
        )
        subparser.add_argument(
            "--database",
            default="tillbook",
            help="the warehouse's database in the catalog",
        )
        subparser.add_argument(
            "--retry-seconds",
            type=int,
            default=RETRY_SECONDS,
            help="the pause before a retry",
        )
        _add_parameters(subparser, command)
    query_parser = command_subparsers.add_parser(
        "query",
        help="Run a query on the tables of a data folder, without changing them.",
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, query in sorted(discover_queries().items()):
        subparser = query_subparsers.add_parser(name, **_get_help_texts(query))
        subparser.add_argument(
            "--output",
            help="a new folder to write the result to as Parquet, instead of showing it",
        )
        _add_parameters(subparser, query)
    return parser


def _get_help_texts(function: Callable) -> dict[str, str]:
    description = inspect.getdoc(function)
    return {
        "description": description,
        "help": description.splitlines()[0].replace("%", "%%"),
    }


def _add_parameters(parser: ArgumentParser, function: Callable) -> None:
    """Add a CLI argument for each parameter after the first. Booleans and parameters with defaults become options."""
    parser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=PARSERS[parameter.annotation])
        else:
            parse_value = PARSERS[parameter.annotation]
            parser.add_argument(
                option,
                type=parse_value,
                default=parameter.default,
                help="default: %(default)s",
            )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
