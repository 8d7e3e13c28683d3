"""Command-line interface: ``growthmart JOB DATA_DIR [options]``, for a shell, ``spark-submit`` or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType, NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from growthmart.plans.dashboard import jobs as dashboard
from growthmart.plans.follow_up import jobs as follow_up
from growthmart.plans.loading import jobs as loading
from growthmart.plans.maps import jobs as maps
from growthmart.plans.models import jobs as models
from growthmart.plans.prevalence import jobs as prevalence
from growthmart.plans.quality import jobs as quality
from growthmart.plans.refresh import jobs as refresh
from growthmart.plans.uploads import jobs as uploads
from growthmart.session import build_session
from growthmart.sources.zone import Zone
from growthmart.streaming import jobs as streaming

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    loading,
    refresh,
    dashboard,
    maps,
    uploads,
    quality,
    prevalence,
    follow_up,
    models,
    streaming,
)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="growthmart", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save-result",
            metavar="DIR",
            help=f"replace the table {name} in DIR by the result",
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            arg_options = _get_argument_options(parameter.annotation)
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **arg_options,
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job and save its result, or show the first rows if ``--save-result`` is not set."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("save_result")
    spark = build_session()
    result_df = jobs[job_name](spark, **options)
    if result_dir:
        Zone(spark, result_dir).replace(job_name, result_df)
    else:
        result_df.show(truncate=40)


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return ``add_argument`` kwargs for a type. Mappings are parsed as JSON; optional ints accept ``all`` for None."""
    value_type, *other_types = get_args(annotation) or [annotation]
    if get_origin(annotation) is Sequence:
        return {"type": value_type, "nargs": "*"}
    if Mapping in (get_origin(annotation), get_origin(value_type)):
        return {"type": json.loads}

    def parse_value(text: str) -> Any:
        if value_type is int and NoneType in other_types and text == "all":
            return None
        return date.fromisoformat(text) if value_type is date else value_type(text)

    return (
        {"action": argparse.BooleanOptionalAction}
        if value_type is bool
        else {"type": parse_value}
    )
