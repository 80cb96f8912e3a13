"""Command-line interface: `cuadre JOB --source FOLDER [--output FOLDER] [job options]`.

Job options are derived from the job's keyword-only parameters. The exit code is 0 on success, 1 on job failure
and 2 on a usage error.
"""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal, InvalidOperation
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from cuadre.catalog import JOBS
from cuadre.plans.chat.guard import StatementError
from cuadre.session import build_session
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.tables import SOURCE_SETTING, resolve_source_location
from cuadre.sources.workspace import OUTPUT_SETTING, resolve_job_folder, scratch_scope

log = logging.getLogger("cuadre")


def amount(text: str) -> Decimal:
    """Parse a monetary argument as a Decimal."""
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


def setting(text: str) -> tuple[str, str]:
    """Parse a NAME=VALUE argument."""
    name, value = text.split("=", 1)
    return name, value


def _job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    if param.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=param.default
        )
        return
    types = get_args(param.annotation) or (param.annotation,)
    converter = next(
        (
            fn
            for type_, fn in ((int, int), (float, float), (Decimal, amount))
            if type_ in types
        ),
        str,
    )
    if param.default is param.empty:
        parser.add_argument(flag, type=converter, required=True)
    else:
        parser.add_argument(
            flag, type=converter, default=param.default, help="default: %(default)s"
        )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="cuadre", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.add_argument(
            "--source", help=f"folder or JDBC URL to read (default: {SOURCE_SETTING})"
        )
        command.add_argument(
            "--output", help=f"folder to publish in (default: {OUTPUT_SETTING})"
        )
        command.add_argument(
            "--conf", type=setting, action="append", default=[], metavar="NAME=VALUE"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default: 20)",
        )
        for param in _job_options(job):
            _add_option(command, param)
    return parser


def run_job(
    spark: SparkSession,
    job: Callable,
    source: str | None,
    output: str | None,
    /,
    **options: object,
) -> DataFrame:
    """Run a job. If it has no `output` parameter, publish its result when an output location is configured."""
    source = resolve_source_location(spark, source)
    if "output" in inspect.signature(job).parameters:
        return job(spark, source, output, **options)
    result = job(spark, source, **options)
    if not (output or spark.conf.get(OUTPUT_SETTING, None)):
        return result
    with VersionedDataset(
        spark, resolve_job_folder(spark, output, job.__name__)
    ).replace() as version:
        return version.write("rows", result)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options = {
        param.name: getattr(args, param.name) for param in _job_options(jobs[args.job])
    }
    start_time = time.monotonic()
    try:
        spark = build_session(f"cuadre {args.job}", settings=dict(args.conf))
        with scratch_scope(spark):
            result = run_job(spark, jobs[args.job], args.source, args.output, **options)
            if args.show:
                result.show(args.show, truncate=False, vertical=args.job == "ask")
    except Exception as error:
        log.error(
            "%s failed: %s",
            args.job,
            error,
            exc_info=not isinstance(error, (ValueError, StatementError)),
        )
        return 1
    log.info("%s finished in %.1f s", args.job, time.monotonic() - start_time)
    return 0
