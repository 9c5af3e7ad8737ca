"""Run a marketplace analytics job, or query or validate a warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.catalog import Job, all_jobs
from tallyhouse.period import Period
from tallyhouse.session import build_session
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.warehouse.loading import LoadRefused
from tallyhouse.warehouse.store import Warehouse, query_warehouse
from tallyhouse.warehouse.validation import validate_warehouse

log = logging.getLogger(__name__)

# Maps the type of a parameter's default value to its argparse converter and metavar.
_OPTION_TYPES = {
    Period: (Period.parse, "FIRST..LAST"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    int: (int, "N"),
}


def _add_subcommand(subparsers: argparse._SubParsersAction, job: Job) -> None:
    """Add a job's subcommand. Required parameters become positional arguments, the rest options."""
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            subparser.add_argument(parameter.name)
        elif isinstance(default, bool):
            subparser.add_argument(option, action="store_true")
        else:
            converter, metavar = _OPTION_TYPES.get(type(default), (str, None))
            help_text = None if default is None else f"default: {default}"
            subparser.add_argument(
                option, type=converter, default=default, metavar=metavar, help=help_text
            )
    if any(parameter.name == "source" for parameter in parameters):
        help_text = (
            "the source is a warehouse: run on its loaded rows instead of on exports"
        )
        subparser.add_argument("--from-warehouse", action="store_true", help=help_text)
    result_group = subparser.add_argument_group("result")
    result_group.add_argument(
        "--show", type=int, default=40, metavar="N", help="rows to print"
    )
    result_group.add_argument(
        "--save",
        metavar="PATH",
        help="a new folder to write to instead: CSV if it ends in .csv",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in (*all_jobs().values(), query_warehouse, validate_warehouse):
        _add_subcommand(subparsers, job)
    return parser


def _output_result(df: DataFrame, num_rows: int, output_path: str | None) -> None:
    if not output_path:
        df.show(num_rows, truncate=60)
    elif output_path.endswith(".csv"):
        write_csv(df, output_path)
    else:
        df.write.parquet(output_path)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 if an input is missing or a strict load fails."""
    options = vars(_build_parser().parse_args(argv))
    job, num_rows, output_path = (options.pop(name) for name in ("job", "show", "save"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session()
    try:
        if options.pop("from_warehouse", False):
            options["source"] = Warehouse.open(spark, options["source"]).as_exports()
        _output_result(job(spark, **options), num_rows, output_path)
    except (FileNotFoundError, LoadRefused) as error:
        log.error("%s", error)
        return 1
    return 0
