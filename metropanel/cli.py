"""Command-line interface: ``metropanel COMMAND --option value ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from metropanel.commands import COMMANDS, QUERIES, STREAMS
from metropanel.forecasting import DEFAULTS, ForecastSettings
from metropanel.session import build_session
from metropanel.warehouse import ConstraintViolation, Warehouse

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 20


def roster_size(text: str) -> int | None:
    """Parse a positive number of metros, returning None for ``all``."""
    if text == "all":
        return None
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def assignment(text: str) -> tuple[str, str]:
    """Parse ``name=value`` into a ``(name, value)`` tuple."""
    name, value = text.split("=", 1)
    return name, value


# Maps each command parameter to its CLI flag and extra argparse keyword arguments.
OPTIONS = {
    "warehouse": ("--warehouse", {"help": "folder of the warehouse"}),
    "data_dir": (
        "--data",
        {
            "help": "a warehouse, a folder with a NAME.parquet per table, or catalog:DATABASE"
        },
    ),
    "release_path": ("--release", {"help": "CSV files of the release"}),
    "home_values_path": (
        "--home-values",
        {"help": "CSV files of the home value release"},
    ),
    "rent_path": ("--rent", {"help": "CSV files of the rent release"}),
    "population_path": (
        "--population",
        {"help": "CSV files of the population release"},
    ),
    "responses_path": (
        "--responses",
        {"help": "files of series responses, by default JSON lines"},
    ),
    "observations_path": (
        "--observations",
        {"help": "files of landed observations, by default Parquet"},
    ),
    "updates_path": (
        "--updates",
        {"help": "files of home value updates, by default Parquet"},
    ),
    "file_format": (
        "--format",
        {
            "help": "json, parquet or orc; for responses also documents (a file for each)"
        },
    ),
    "roster_size": (
        "--roster-size",
        {
            "help": "number of metros, or all (default: %(default)s)",
            "type": roster_size,
        },
    ),
    "model_version": (
        "--model-version",
        {"help": "name of the forecast run (default: %(default)s)"},
    ),
    "database": ("--database", {"help": "name of the database in Spark's catalog"}),
    "buckets": (
        "--buckets",
        {"help": "rewrite the tables into this many files by metro", "type": int},
    ),
    "url": (
        "--url",
        {"help": "JDBC address of the database, instead of spark.metropanel.jdbc.url"},
    ),
    "renames": (
        "--rename",
        {
            "help": "columns named otherwise there, THEIRS=OURS",
            "type": assignment,
            "nargs": "+",
        },
    ),
    "folder": ("--to", {"help": "new folder to write to"}),
    "input_path": ("--input", {"help": "folder in which the files land"}),
    "every": (
        "--every",
        {
            "help": "keep running at this interval, such as '5 minutes', instead of ending"
        },
    ),
    "files_per_batch": (
        "--files-per-batch",
        {"help": "most files in one batch", "type": int},
    ),
    "edition": (
        "--edition",
        {"help": "name of the release whose files land (release-files only)"},
    ),
    "model_path": (
        "--model",
        {"help": "saved model to use instead of the weighted lags (next-month only)"},
    ),
    "table": ("table", {"help": "name of the table"}),
    "query": (
        "query",
        {
            "help": "as listed by the queries command",
            "choices": sorted(QUERIES),
            "metavar": "NAME",
        },
    ),
    "stream": (
        "stream",
        {"help": "one of: %(choices)s", "choices": list(STREAMS), "metavar": "NAME"},
    ),
}

# Forecast settings exposed as CLI options, with their types.
MODEL_OPTIONS = {
    "horizon": int,
    "trees": int,
    "max_depth": int,
    "learning_rate": float,
    "seed": int,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 1 if rows violate a table constraint."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("metropanel").setLevel(logging.INFO)
    command = COMMANDS[args.command]
    try:
        result = command(
            **{
                name: _resolve_argument(name, args, spark)
                for name in inspect.signature(command).parameters
            }
        )
    except ConstraintViolation as exc:
        log.error("%s", exc)
        return 1
    _output_result(result, getattr(args, "output", None))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "metropanel", description="Load, check, analyse and forecast housing data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            command,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    signature = inspect.signature(command)
    for name, param in signature.parameters.items():
        if name == "settings":
            for setting, arg_type in MODEL_OPTIONS.items():
                flag = "--" + setting.replace("_", "-")
                parser.add_argument(
                    flag,
                    type=arg_type,
                    default=getattr(DEFAULTS, setting),
                    help="default: %(default)s",
                )
        elif name != "spark":
            flag, kwargs = OPTIONS[name]
            if flag != name:
                extra_kwargs = (
                    {"required": True}
                    if param.default is param.empty
                    else {"default": param.default}
                )
                kwargs = {**kwargs, **extra_kwargs, "dest": name}
            parser.add_argument(flag, **kwargs)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help=f"new folder for all rows as Parquet, instead of showing {MAX_DISPLAY_ROWS}",
        )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=assignment,
        help="a Spark setting, NAME=VALUE",
    )


def _resolve_argument(
    name: str, args: argparse.Namespace, spark: SparkSession | None
) -> object:
    if name == "spark":
        return spark or build_session(args.master, dict(args.conf))
    if name == "warehouse":
        return Warehouse(_resolve_argument("spark", args, spark), args.warehouse)
    if name == "settings":
        return ForecastSettings(
            **{setting: getattr(args, setting) for setting in MODEL_OPTIONS}
        )
    return getattr(args, name)


def _output_result(result: object, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    elif isinstance(result, list):
        for line in result:
            print(line)
    elif result is not None:
        print(result)
