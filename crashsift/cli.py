"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import dataclasses
import inspect
import logging
import sys
import typing
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from types import UnionType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from crashsift.catalog import JOBS, Jobs
from crashsift.errors import InputError
from crashsift.session import get_spark_session
from crashsift.sources.outputs import OutputFolder


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run one job, print the first rows of its result, and return the exit code."""
    options = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("crashsift").setLevel(logging.INFO)
    try:
        _run_job(get_spark_session(), jobs[options.job], options).show(
            options.show, truncate=40
        )
    except (InputError, AnalysisException) as error:
        print(f"{options.job}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, job: Callable, options: Namespace) -> DataFrame:
    kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if dataclasses.is_dataclass(parameter.default):
            cli_values = {
                field: getattr(options, field) for field in vars(parameter.default)
            }
            overrides = {
                field: _list_to_tuple(value) for field, value in cli_values.items()
            }
            kwargs[name] = dataclasses.replace(parameter.default, **overrides)
        elif hasattr(options, name):
            kwargs[name] = getattr(options, name)
    if not options.output_dir:
        return job(spark, **kwargs)
    output = OutputFolder(
        spark, options.output_dir, options.job, apart_from=options.data_dir
    )
    result = job(spark, **kwargs)
    return result if output.holds(result) else output.write(options.job, result)


def _list_to_tuple(value: object) -> object:
    return tuple(value) if isinstance(value, list) else value


def _build_parser(jobs: Jobs) -> ArgumentParser:
    parser = ArgumentParser(
        prog="crashsift", description="Road-accident analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("`", "")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "data_dir", help="folder with the input tables, or a CSV export"
        )
        command.add_argument(
            "output_dir", nargs="?", help="folder for the job's tables and result"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        _add_job_options(command, job)
    return parser


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                _add_option(
                    parser,
                    field.name,
                    field.type,
                    getattr(parameter.default, field.name),
                )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(parser, name, parameter.annotation, parameter.default)


def _add_option(
    parser: ArgumentParser, name: str, annotation: type, default: object
) -> None:
    """Add an option for a simple type. Complex types, such as search grids, need the Python API."""
    flag = f"--{name.replace('_', '-')}"
    origin = typing.get_origin(annotation)
    value_type = (
        typing.get_args(annotation)[0] if origin in (tuple, UnionType) else annotation
    )
    if value_type is bool:
        parser.add_argument(flag, action="store_true")
    elif value_type in (int, float, str):
        nargs = "+" if origin is tuple else None
        help_text = f"default: {default}"
        parser.add_argument(
            flag, type=value_type, nargs=nargs, default=default, help=help_text
        )
