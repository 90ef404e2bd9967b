"""Command-line interface: ``python -m orderlens JOB DATA_DIR [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
import typing
from collections.abc import Mapping, Sequence

from orderlens import plans
from orderlens.loading.order_files import ChangedFilesError
from orderlens.plans.job import JOBS, Job
from orderlens.publishing.reports import LowQualityError
from orderlens.session import build_session
from orderlens.sources.tables import MissingColumnsError


def all_jobs() -> dict[str, Job]:
    """Discover and return all built-in jobs, keyed by name."""
    for module in pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}."):
        if not module.name.endswith("_sql"):
            importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword parameter."""
    parser = argparse.ArgumentParser(
        "orderlens", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder that holds each table as <name>.parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save", help="new folder to write the whole result to, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a job (an order job by default), print a result preview and return the exit code."""
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name, num_rows, output_path = (options.pop(key) for key in ("job", "show", "save"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)

    spark = build_session(f"orderlens {name}")
    try:
        result_df = jobs[name](spark, **options)
    except (ChangedFilesError, LowQualityError, MissingColumnsError) as error:
        print(f"orderlens: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    if "rank" in result_df.columns:
        result_df = result_df.orderBy("rank")
    result_df.show(num_rows, truncate=60)
    return 0


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if value_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    nargs = "+" if typing.get_origin(parameter.annotation) is Sequence else None
    parser.add_argument(
        flag,
        type=value_type,
        nargs=nargs,
        default=parameter.default,
        help="default: %(default)s",
    )
