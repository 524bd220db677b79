"""Command-line interface for running a job on a data directory."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException

from routebook.catalog import JOBS_BY_SUBJECT
from routebook.run import DEFAULT_RUN, Run
from routebook.schemas import InputError
from routebook.session import build_session

Catalog = Mapping[str, Sequence[Callable]]


def main(argv: Sequence[str] | None = None, catalog: Catalog = JOBS_BY_SUBJECT) -> int:
    """Run the ``catalog`` job named in ``argv`` and return the exit code."""
    jobs = {
        job.__name__: job for subject_jobs in catalog.values() for job in subject_jobs
    }
    parser = _build_parser(jobs, _format_job_list(catalog))
    args = parser.parse_args(argv)
    job = jobs[args.job]
    job_params = inspect.getfullargspec(job).kwonlyargs

    job_kwargs = dict(args.set)
    for name in sorted(job_kwargs.keys() - job_params):
        parser.error(f"{args.job} has no setting {name!r}")
    if ("output_dir" in job_params) != (args.output is not None):
        parser.error(
            f"{args.job} "
            + ("needs --output" if "output_dir" in job_params else "takes no --output")
        )
    if "output_dir" in job_params:
        job_kwargs["output_dir"] = args.output
    if "run" in job_params:
        run_time = args.run_time or datetime.now().replace(microsecond=0)
        try:
            job_kwargs["run"] = Run(run_time, args.lookback_days, args.history_start)
        except ValueError as error:
            parser.error(str(error))

    try:
        result_df = job(build_session(args.master), args.data_dir, **job_kwargs)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show()
    except (InputError, AnalysisException) as error:
        print(f"{parser.prog}: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def _build_parser(names: Collection[str], job_list: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="routebook",
        description="Run one job on a data folder.",
        epilog=job_list,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=names, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the job's input"
    )
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="where a job that writes keeps its files and tables",
    )
    parser.add_argument(
        "--save",
        metavar="DIR",
        help="write the result to this new Parquet folder, not the screen",
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="local time of the run (default: now)",
    )
    parser.add_argument(
        "--lookback-days",
        type=int,
        default=DEFAULT_RUN.lookback_days,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--history-start",
        type=date.fromisoformat,
        default=DEFAULT_RUN.history_start,
        help="first day of the first cycle on record (default: %(default)s)",
    )
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a keyword argument of the job",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    return parser


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError as error:
        raise argparse.ArgumentTypeError(
            f"expected NAME=JSON, such as single_file=true, not {text!r}"
        ) from error


def _format_job_list(catalog: Catalog) -> str:
    lines = []
    for subject, jobs in catalog.items():
        lines.append(f"\n{subject}:")
        lines.extend(
            f"  {job.__name__}\n      {inspect.getdoc(job).splitlines()[0]}"
            for job in jobs
        )
    return "\n".join(lines)
