"""Command-line interface: ``python -m shoplens <job> --input <folder> [--output <folder>]``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import get_args

from shoplens.catalog import Job, get_jobs
from shoplens.functions.dates import Period
from shoplens.session import build_session
from shoplens.sources.reports import OutputFolder


def yes_or_no(answer: str) -> bool:
    """Parse a ``yes`` or ``no`` option value as a boolean."""
    return bool(["no", "yes"].index(answer))


_OPTION_TYPES = {
    bool: (yes_or_no, "yes|no"),
    str: (str, "TEXT"),
    int: (int, "N"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    Period: (Period.parse, "YEAR|FIRST..LAST"),
}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add ``--input``, ``--output`` and one option for each additional job parameter."""
    parser.add_argument("--input", required=True, help="folder of the raw tables")
    parser.add_argument(
        "--output", help="folder to write to; without it, some rows are shown"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in ("spark", "folder", "output"):
            param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
            converter, metavar = _OPTION_TYPES[param_type]
            option = "--" + name.replace("_", "-")
            parser.add_argument(
                option, type=converter, metavar=metavar, default=parameter.default
            )


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoplens", description="Analytics for online shops."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.set_defaults(job=job)
        _add_job_arguments(job_parser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run one job. Unless it writes its own outputs, its result is saved under the job name."""
    options = vars(_build_parser(offered or get_jobs()).parse_args(argv))
    job = options.pop("job")
    folder = options.pop("input")
    output = options.pop("output")
    writes_outputs = "output" in inspect.signature(job).parameters
    if writes_outputs:
        options["output"] = output

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"shoplens {job.__name__}")
    result_df = job(spark, folder, **options)
    if output is None:
        result_df.show(truncate=40)
    elif not writes_outputs:
        OutputFolder(spark, output).table(job.__name__, result_df)
