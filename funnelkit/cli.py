"""Command-line interface: one subcommand per job, with an option for each supported parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from enum import StrEnum
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from funnelkit.catalog import JOBS, JOBS_BY_TOPIC
from funnelkit.session import build_session
from funnelkit.sheets.grid import CellRange
from funnelkit.sources.store import Store

_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    int: int,
    float: float,
    str: str,
    CellRange: CellRange.parse,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using their docstrings as help text."""
    overview = [
        f"{topic}:\n"
        + "\n".join(f"  {job.__name__}\n      {_get_job_summary(job)}" for job in jobs)
        for topic, jobs in JOBS_BY_TOPIC.items()
    ]
    parser_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        "funnelkit", epilog="\n\n".join(overview), **parser_kwargs
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), **parser_kwargs
        )
        parameters = list(inspect.signature(job, eval_str=True).parameters.values())
        subparser.add_argument("source", metavar=parameters[1].name.upper())
        subparser.add_argument(
            "out_dir", metavar="OUT_DIR", help="gets one subfolder per table"
        )
        for parameter in parameters:
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def run(
    spark: SparkSession, job: str, source: str, out_dir: str, **options: object
) -> DataFrame:
    """Run a job by name. If it takes no ``out_dir``, write its result to a table named after the job."""
    if "out_dir" in inspect.signature(JOBS[job]).parameters:
        return JOBS[job](spark, source, out_dir, **options)
    return Store(spark, out_dir).replace(job, JOBS[job](spark, source, **options))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job, and show the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("funnelkit").setLevel(logging.INFO)
    with build_session(f"funnelkit {args['job']}") as spark:
        run(spark, **args).show()


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter. Unsupported types, such as KPI definitions, are Python-only."""
    if argument_options := _get_argument_options(parameter.annotation):
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=is_required,
            default=argparse.SUPPRESS,
            help=None if is_required else f"default: {parameter.default}",
            **argument_options,
        )


def _get_argument_options(annotation: object) -> dict | None:
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is UnionType:
        return _get_argument_options(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if origin is Sequence:
        element_options = _get_argument_options(type_args[0])
        return element_options and {**element_options, "nargs": "+"}
    if annotation is bool:
        return {"action": "store_true"}
    if issubclass(annotation, StrEnum):
        return {"type": annotation, "choices": [member.value for member in annotation]}
    return (
        {"type": _ARGUMENT_PARSERS[annotation]}
        if annotation in _ARGUMENT_PARSERS
        else None
    )
