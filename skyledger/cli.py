"""Command-line interface with one subcommand per job and one argument per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame

from skyledger.jobs.catalog import all_jobs
from skyledger.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the selected job and save or preview its result. `jobs` defaults to the booking database jobs."""
    jobs = jobs or all_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    job_name, save_path, num_rows = (args.pop(name) for name in ("job", "save", "show"))
    result_df = jobs[job_name](build_session(), **args)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=40)


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Data jobs for Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print if it is not saved",
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = (get_args(parameter.annotation) or (parameter.annotation,))[0]
    converter = datetime.fromisoformat if param_type is datetime else param_type
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=converter)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )
