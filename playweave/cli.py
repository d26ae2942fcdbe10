"""Command-line interface: ``playweave JOB --data-dir FOLDER``, with an option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from playweave.plans import (
    content,
    dashboard,
    evaluation,
    factors,
    features,
    hybrid,
    ingest,
    listeners,
    matrix,
    monitoring,
    popularity,
    serving,
    store,
    training,
    tuning,
)
from playweave.session import session_builder
from playweave.sources.tables import Table
from playweave.streaming import expiry, feedback, folding, freshness, live, service

JOB_MODULES = (
    ingest,
    matrix,
    features,
    content,
    factors,
    hybrid,
    dashboard,
    listeners,
    popularity,
    evaluation,
    tuning,
    training,
    serving,
    store,
    monitoring,
    feedback,
    freshness,
    folding,
    expiry,
    service,
    live,
)
Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and inspect.getmodule(job) is module
        and name[0] != "_"
    }


JOBS = discover_jobs(*JOB_MODULES)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job, optionally save its result, and show it. Exit non-zero on failure."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result_dir")
    spark = session_builder(job_name).getOrCreate()
    result_df = jobs[job_name](spark, **options)
    if result_dir is not None:
        result_df = Table(spark, result_dir).replace(result_df)
    result_df.show()


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playweave", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        subparser.add_argument(
            "--result-dir", help="store the returned rows as a table here"
        )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Derive ``add_argument`` options from a job parameter's default and type annotation."""
    if parameter.default is parameter.empty:
        return {"required": True}
    options = {"default": parameter.default, "help": f"default: {parameter.default}"}
    arg_type = parameter.annotation
    if get_origin(arg_type) is UnionType:
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    if arg_type is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if get_origin(arg_type) is Sequence:
        return options | {"nargs": "+", "type": get_args(arg_type)[0]}
    return options | {
        "type": arg_type.fromisoformat if arg_type in (date, datetime) else arg_type
    }
