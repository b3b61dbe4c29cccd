"""Command-line interface: ``python -m tablemend JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from typing import get_args, get_origin, get_type_hints

from tablemend.catalog import JOB_PACKAGES, Job, discover_jobs
from tablemend.errors import DataError
from tablemend.session import build_session
from tablemend.sources.scratch import materialize

# Exit code for a job that completed but whose result matches the --fail-if condition.
EXIT_CONDITION_MET = 3


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    """Run a job from ``packages`` and print the first rows of its result."""
    jobs = discover_jobs(packages)
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir, show_limit, fail_if = map(
        options.pop, ("result_dir", "show", "fail_if")
    )

    spark = build_session()
    try:
        result = job(spark, **options)
    except DataError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    # Materialize the full result so that errors outside the displayed rows still surface.
    if result_dir:
        result.write.parquet(result_dir)
        result = spark.read.parquet(result_dir)
    else:
        result = materialize(result, "result")
    result.show(show_limit, truncate=60)
    print(f"{result.count()} rows")
    if fail_if and not result.where(fail_if).isEmpty():
        parser.exit(
            EXIT_CONDITION_MET, f"{parser.prog}: the result has rows where {fail_if}\n"
        )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tablemend", description="Audit and repair related tables."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        help_text = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        command.add_argument("data_dir", help="the folder that holds the input tables")
        _add_job_options(command, job)
        command.add_argument(
            "--result-dir", help="a new folder to save the result in, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        command.add_argument(
            "--fail-if",
            metavar="SQL",
            help=f"exit with status {EXIT_CONDITION_MET} if this condition is true of any result row",
        )
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Job) -> None:
    """Add an option for each extra job parameter, or a positional argument if it is required."""
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if parameter.default is parameter.empty:
            command.add_argument(name, help="the folder to compare with")
            continue
        type_ = (*get_args(hints[name]), hints[name])[0]
        flag = "--" + name.replace("_", "-")
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if type_ is bool
            else {"type": type_}
        )
        if get_origin(hints[name]) is Sequence:
            kwargs["nargs"] = "+"
        command.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )
