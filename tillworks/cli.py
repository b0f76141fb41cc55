"""Command-line interface to list jobs, run a job, or query the source tables with SQL."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from tillworks.plans import AREAS, get_area_jobs
from tillworks.session import build_session
from tillworks.sources import formats
from tillworks.sources.inputs import SOURCE_FORMATS
from tillworks.views import register_views

_OPTION_PARSERS = {int: int, date: date.fromisoformat}


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="folder that holds the source tables")
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    common.add_argument(
        "--format",
        choices=SOURCE_FORMATS,
        default="parquet",
        help="file format for --save",
    )
    common.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(
        prog="tillworks", description="Retail data jobs on Spark."
    )
    subparsers = parser.add_subparsers(
        dest="command", required=True, metavar="list | sql | JOB"
    )
    subparsers.add_parser("list", description="List the jobs.")
    subparsers.add_parser(
        "sql", parents=[common], description="Query the source tables."
    ).add_argument("query")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, parents=[common], description=inspect.getdoc(job)
        )
        for option in _get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=_OPTION_PARSERS.get(type(option.default), str),
                default=option.default,
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    areas: Mapping[str, Mapping[str, Callable]] | None = None,
) -> None:
    """Run the command in ``argv``, defaulting to the process arguments. ``areas`` overrides the retail jobs."""
    areas = areas or {area: get_area_jobs(area) for area in AREAS}
    jobs = {
        name: job for area_jobs in areas.values() for name, job in area_jobs.items()
    }
    args = _build_parser(jobs).parse_args(argv)
    if args.command == "list":
        for area, area_jobs in areas.items():
            print(area)
            for name, job in area_jobs.items():
                print(f"  {name:30} {_get_job_summary(job)}")
        return

    spark = build_session(f"tillworks {args.command}")
    if args.command == "sql":
        register_views(spark, args.data_dir)
        result_df = spark.sql(args.query)
    else:
        job = jobs[args.command]
        result_df = job(
            spark,
            args.data_dir,
            *[getattr(args, option.name) for option in _get_job_options(job)],
        )
    if args.save:
        formats.create_writer(result_df, args.format).save(args.save)
    else:
        result_df.show(args.rows, truncate=False)
