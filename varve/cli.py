"""Run a lakehouse job and print or save its result."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from varve.bots import jobs as bot_jobs
from varve.operators.rules import RuleViolation
from varve.plans import (
    audits,
    bronze,
    exploration,
    extraction,
    gold,
    inherited,
    maintenance,
    notifications,
    quality,
    reports,
    runs,
    silver,
    views,
)
from varve.session import build_session
from varve.streaming import capture, change_feed, counts, feed, histories

JOB_MODULES = (
    *(extraction, runs, bronze, silver, gold, views),
    *(feed, change_feed, histories, counts, capture),
    *(
        quality,
        audits,
        inherited,
        reports,
        notifications,
        exploration,
        maintenance,
        bot_jobs,
    ),
)
JOB_FOLDERS = ("source_dir", "landing_dir", "lake_dir")


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose first two parameters are `spark` and one of `JOB_FOLDERS`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2]
        in (["spark", dir_param] for dir_param in JOB_FOLDERS)
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter after `spark`."""
    parser = argparse.ArgumentParser(prog="varve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the whole result to this new parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            help="rows to print without --output (default: 40)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    options = vars(build_parser(modules).parse_args(argv))
    job, output_path, num_rows = (
        options.pop(name) for name in ("job", "output", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result_df = job(build_session(), **options)
    except RuleViolation as violation:
        print(f"varve: {violation}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=120)
    return 0


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": datetime.fromisoformat if param_type is datetime else param_type
        }
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
