"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tocsin.jobs import JOBS, JOBS_BY_TOPIC
from tocsin.session import build_session


def get_job_summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    job_listing = "\n\n".join(
        "\n".join(
            [
                f"{topic}:",
                *(f"  {job.__name__}\n      {get_job_summary(job)}" for job in jobs),
            ]
        )
        for topic, jobs in JOBS_BY_TOPIC.items()
    )
    raw_formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="tocsin", epilog=job_listing, formatter_class=raw_formatter
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), formatter_class=raw_formatter
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write a resulting table to a new path"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "json"], default="parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = parameter.annotation
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        options = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(arg_type) is Sequence:
        options = {"nargs": "+", "type": typing.get_args(arg_type)[0]}
    else:
        options = {"type": arg_type}
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **options
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print or save its result."""
    arguments = vars(build_parser().parse_args(argv))
    job_name, path, file_format, rows_to_show = map(
        arguments.pop, ("job", "save", "format", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tocsin").setLevel(logging.INFO)

    result = JOBS[job_name](build_session(), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not isinstance(result, DataFrame):
        print(result)
    elif path:
        result.write.save(path, format=file_format, ignoreNullFields=False)
    else:
        result.show(rows_to_show, truncate=60)
