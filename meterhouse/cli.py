"""Run one job of the taxi trip warehouse, and show or save its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from meterhouse.operators.lineage import checkpoint
from meterhouse.plans.fleet import jobs as fleet
from meterhouse.plans.geo import jobs as geo
from meterhouse.plans.landing import jobs as landing
from meterhouse.plans.models import jobs as models
from meterhouse.plans.quality import jobs as quality
from meterhouse.plans.reports import jobs as reports
from meterhouse.plans.warehouse import jobs as warehouse
from meterhouse.services import SERVICES, Service
from meterhouse.session import start_session
from meterhouse.settings import now
from meterhouse.streaming import jobs as streaming

log = logging.getLogger(__name__)

# Exit code when `--fail-if` matches rows. Unhandled exceptions exit with 1 and usage errors with 2.
ALERT_EXIT_CODE = 3

_JOB_MODULES = (landing, warehouse, quality, reports, geo, fleet, models, streaming)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run the job specified on the command line and return the exit code."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)

    job = args.function
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    result_df = job(start_session(), args.data_dir, **job_kwargs)
    if args.fail_if:
        result_df = checkpoint(result_df)
    _save_or_show(result_df, args)

    if args.fail_if and (failure_count := result_df.filter(args.fail_if).count()):
        log.error(
            "%d rows of %s meet the condition: %s",
            failure_count,
            args.job,
            args.fail_if,
        )
        return ALERT_EXIT_CODE
    return 0


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the `jobs` modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
    prog: str = "meterhouse",
    description: str = __doc__,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Options are derived from the job's signature to keep them in sync."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        job_doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        job_parser.set_defaults(function=job)
        job_parser.add_argument("data_dir", help="the folder to read")
        for parameter in _get_job_parameters(job):
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_kwargs(parameter),
            )

        output_group = job_parser.add_argument_group("what to do with the result")
        output_group.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to show (default: %(default)s)",
        )
        output_group.add_argument(
            "--save",
            metavar="FOLDER",
            help="write all rows into this new folder instead",
        )
        output_group.add_argument(
            "--format",
            choices=("parquet", "csv", "json"),
            default="parquet",
            help="how to save them",
        )
        output_group.add_argument(
            "--fail-if",
            metavar="SQL",
            help=f"exit with {ALERT_EXIT_CODE} if any row meets the condition",
        )
    return parser


def day_or_month(text: str) -> date:
    """Parse YYYY-MM-DD as a date, or YYYY-MM as the first day of that month."""
    return date.fromisoformat(f"{text}-01" if len(text) == len("YYYY-MM") else text)


def service_name(text: str) -> Service:
    """Look up a service by name."""
    services_by_name = {service.name: service for service in SERVICES}
    if text not in services_by_name:
        raise argparse.ArgumentTypeError(
            f"{text!r} isn't one of {', '.join(services_by_name)}"
        )
    return services_by_name[text]


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    default = parameter.default
    is_list = get_origin(annotation) is Sequence
    if default is parameter.empty:
        kwargs = {"required": True}
    elif parameter.name == "as_of":
        kwargs = {"default": now(), "help": "default: the clock"}
    else:
        kwargs = {
            "default": default,
            "help": f"default: {' '.join(map(str, default)) if is_list else default}",
        }
    if annotation is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}

    value_type = next(iter(get_args(annotation)), annotation)
    converters = {
        date: day_or_month,
        datetime: datetime.fromisoformat,
        Service: service_name,
    }
    return {
        **kwargs,
        "type": converters.get(value_type, value_type),
        "nargs": "*" if is_list else None,
    }


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.format(args.format).option("header", True).save(args.save)
    else:
        df.show(args.rows, truncate=False)
