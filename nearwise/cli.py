"""Command-line interface. Each job is a subcommand whose keyword-only parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from nearwise.jobs import JOBS
from nearwise.plans.workspace import temporary_steps
from nearwise.session import build_session
from nearwise.sources.tables import Output


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("input")
    out_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("nearwise").setLevel(logging.INFO)
    job = jobs[job_name]
    spark = build_session(f"nearwise {job_name}")
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = out_dir
    with temporary_steps():
        report = Output(spark, out_dir).write("report", job(spark, data_dir, **options))
    report.show(10, truncate=40)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nearwise", description="Vector search and vector analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="folder with one <table>.parquet per input table",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the job's tables and for its `report`",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                default = parameter.default
                subparser.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help=f"default: {default}",
                )
    return parser
