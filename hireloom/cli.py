"""Command-line interface: ``hireloom JOB LOCATION [options]``. Options map to the job function's keyword arguments."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame

from hireloom.errors import (
    AmbiguousDeliveryError,
    TableNotFoundError,
    UnreadableDateError,
)
from hireloom.plans import (
    audits,
    breakdowns,
    codes,
    conflicts,
    copies,
    corrections,
    duplicates,
    estimates,
    exports,
    forecasts,
    imports,
    load_steps,
    peer_groups,
    quality,
    releases,
    repairs,
    report_steps,
    reports,
    timelines,
)
from hireloom.session import build_session
from hireloom.sources.database import Database, database_at
from hireloom.streaming import ingestion, live_reports, monitors, uploads

_JOB_MODULES = (
    imports,
    releases,
    reports,
    exports,
    copies,
    audits,
    conflicts,
    repairs,
    corrections,
    quality,
    duplicates,
    breakdowns,
    timelines,
    estimates,
    forecasts,
    codes,
    peer_groups,
    uploads,
    ingestion,
    live_reports,
    monitors,
    load_steps,
    report_steps,
)

_LOCATION_HELP = {
    "source": "a folder of CSV files, or one that holds them packed as bucket_objects.parquet",
    "tables": "a folder of stored tables, a JDBC URL, or catalog:DATABASE",
}

_USER_INPUT_ERRORS = (
    AmbiguousDeliveryError,
    TableNotFoundError,
    UnreadableDateError,
    FileNotFoundError,
    FileExistsError,
)

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Database: {"type": database_at, "metavar": "JDBC_URL"},
}


def jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    option_type = option.annotation
    if isinstance(option_type, UnionType):
        (option_type,) = set(get_args(option_type)) - {NoneType}
    if option_type in _ARGPARSE_KWARGS_BY_TYPE:
        flag = "--" + option.name.replace("_", "-")
        parser.add_argument(
            flag,
            default=option.default,
            help="default: %(default)s",
            **_ARGPARSE_KWARGS_BY_TYPE[option_type],
        )


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="hireloom", description="Load hiring records and report on them."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        _, location, *options = inspect.signature(job).parameters.values()
        subparser.add_argument(
            location.name,
            help=_LOCATION_HELP.get(location.name, "a folder, as a path or URI"),
        )
        for option in options:
            _add_option(subparser, option)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="result rows to print (default: 20)",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="also write the whole result to a new Parquet folder",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run one job from the given modules, print the first rows of its result and return the exit code."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    n_rows = options.pop("show")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        result_df = job(spark, **options)
    except _USER_INPUT_ERRORS as error:
        print(f"hireloom: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show(n_rows, truncate=60)
    return 0
