"""The command line: run or check job files, and generate test users."""

import argparse
import json
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rowferry import __version__
from rowferry.errors import JobRefused
from rowferry.jobs.samples.queries import populate_user_table
from rowferry.plans.job import load_job
from rowferry.plans.report import EXIT_STATUS
from rowferry.plans.runner import run_files
from rowferry.session import create_local_session
from rowferry.sources.synthetic import DEFAULT_USER_COUNT

log = logging.getLogger(__name__)

_LOG_LEVELS = ("debug", "info", "warning", "error")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowferry").setLevel(options.log_level.upper())
    try:
        return options.command(options)
    except JobRefused as error:
        log.error("%s", error)
        return EXIT_STATUS["invalid"]


def _run_jobs(options: argparse.Namespace) -> int:
    spark = _get_spark_session(options)
    variables = _resolve_variables(options)
    reports = run_files(
        spark, options.jobs, variables, options.work_dir, options.at_once
    )
    for report in reports:
        print(
            json.dumps(
                {**report.summary(), "hooks": [hook._asdict() for hook in report.hooks]}
            )
        )
    return next((report.exit_status for report in reports if report.exit_status), 0)


def _check_jobs(options: argparse.Namespace) -> int:
    exit_status = 0
    for path in options.jobs:
        try:
            load_job(path, _resolve_variables(options))
            print(f"{path}: valid")
        except JobRefused as error:
            print(f"{path}: {error}")
            exit_status = EXIT_STATUS["invalid"]
    return exit_status


def _generate_data(options: argparse.Namespace) -> int:
    populate_user_table(
        _get_spark_session(options), options.table, options.count, options.seed
    )
    return 0


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    if options.local:
        return create_local_session(options.local)
    return SparkSession.builder.appName("rowferry").getOrCreate()


def _resolve_variables(options: argparse.Namespace) -> dict[str, str]:
    return {**os.environ, **dict(options.set)}


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowferry", description=__doc__)
    parser.add_argument(
        "--version", action="version", version=f"%(prog)s {__version__}"
    )
    parser.add_argument(
        "--local", metavar="CORES", help="run on this machine, not the cluster"
    )
    parser.add_argument("--log-level", default="info", choices=_LOG_LEVELS)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run = subparsers.add_parser(
        "run", help="run job files and print one JSON report for each"
    )
    run.set_defaults(command=_run_jobs)
    run.add_argument(
        "--work-dir", help="keeps quarantines and restart records; reuse it to resume"
    )
    run.add_argument(
        "--at-once", type=int, default=1, help="how many jobs run at the same time"
    )
    check = subparsers.add_parser(
        "check", help="validate job files without starting Spark"
    )
    check.set_defaults(command=_check_jobs)
    for subparser in (run, check):
        subparser.add_argument("jobs", nargs="+", metavar="JOB.json")
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parse_assignment,
            metavar="NAME=VALUE",
            help="the value of ${NAME} in the files; the environment supplies the others",
        )

    generate = subparsers.add_parser(
        "generate", help="fill a stored table with synthetic users"
    )
    generate.set_defaults(command=_generate_data)
    generate.add_argument("table", metavar="PATH")
    generate.add_argument("--count", type=int, default=DEFAULT_USER_COUNT)
    generate.add_argument("--seed", type=int, default=0)
    return parser
