"""Run one job from the command line, or list them all."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import datetime

from millgauge.catalog import discover_jobs
from millgauge.session import build_session
from millgauge.sources.warehouse import Warehouse


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millgauge", description=__doc__)
    parser.add_argument(
        "job", nargs="?", help="the job to run; leave it out to list the jobs"
    )
    parser.add_argument("--data", help="the folder of the input tables")
    parser.add_argument(
        "--warehouse",
        help="where the job keeps its tables and models (default: a scratch folder)",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: print its first rows)",
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="repeat it to resume a run (default: now)",
    )
    parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the requested job, or list all jobs if none is given."""
    parser, jobs = _build_parser(), discover_jobs()
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job}")
    if args.data is None:
        parser.error("a job needs --data")
    job, options = jobs[args.job], dict(args.set)
    job_params = inspect.signature(job).parameters
    if unknown_options := options.keys() - job_params.keys():
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown_options))}")

    spark = build_session()
    if "warehouse" in job_params and args.warehouse:
        options["warehouse"] = Warehouse(spark, args.warehouse)
    if "run_time" in job_params:
        options["run_time"] = args.run_time or datetime.now().replace(microsecond=0)
    result_df = job(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
