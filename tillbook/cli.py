"""Run a job from the command line. A job's parameters are its options."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from importlib import import_module
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from tillbook.quality.checks import ChecksFailed
from tillbook.session import build_session
from tillbook.sources import SourceError, in_catalog, in_folder
from tillbook.storage.table import ColumnMismatch

JOB_PACKAGES = (
    "plans",
    "models",
    "quality",
    "incremental",
    "streaming",
    "analytics",
    "learning",
)


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions defined in the ``jobs`` modules, keyed by name."""
    modules = [import_module(f"tillbook.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _moment(text: str) -> datetime | None:
    return None if text == "now" else datetime.fromisoformat(text)


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


# ``add_argument`` kwargs per type annotation. Any other type is used as its own converter.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    str | None: {"type": str},
    Callable[..., DataFrame]: {"type": resolve_name, "metavar": "MODULE:FUNCTION"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    timedelta: {"type": _days, "metavar": "DAYS"},
    datetime | None: {"type": _moment, "metavar": "TIME|now"},
    Sequence[datetime | None]: {"type": _moment, "metavar": "TIME|now", "nargs": "+"},
}

# Scheduled runs must use the current time, so these override a job's default as-of timestamp.
_NOW_VALUES_BY_TYPE = {datetime | None: None, Sequence[datetime | None]: [None]}


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        location_group = subparser.add_mutually_exclusive_group(required=True)
        location_group.add_argument(
            "--folder", help="folder that holds the source tables"
        )
        location_group.add_argument(
            "--catalog", help="catalog namespace that holds the source tables"
        )
        subparser.add_argument(
            "--format", default="parquet", help="file format of the sources"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; default: show some rows"
        )
        for option in _get_job_options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=_NOW_VALUES_BY_TYPE.get(option.annotation, option.default),
                help=(
                    "default: now"
                    if option.annotation in _NOW_VALUES_BY_TYPE
                    else "default: %(default)s"
                ),
                **_ARGPARSE_KWARGS_BY_TYPE.get(
                    option.annotation, {"type": option.annotation}
                ),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. Return 0 on success, or 1 on a source error, schema mismatch or failed check."""
    args = _build_parser().parse_args(argv)
    location = (
        in_catalog(args.catalog)
        if args.catalog
        else in_folder(args.folder, args.format)
    )
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    try:
        result = args.job(build_session(), location, **options)
    except (ChecksFailed, ColumnMismatch, SourceError) as error:
        print(error, file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    return 0
