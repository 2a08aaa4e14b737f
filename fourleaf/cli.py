"""Run any job from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from fourleaf import plans, streaming
from fourleaf.session import build_session
from fourleaf.workspace import scratch

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find the public functions in `plans` and `streaming` that take (spark, data_dir), excluding loaders."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module.name
                    and not name.startswith(("_", "load_"))
                ):
                    jobs[name] = function
    return jobs


def _parameter(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fourleaf", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "--result",
        help="store the job's result as Parquet here instead of showing its first rows",
    )
    run_parser.add_argument(
        "--master", help="such as 'local[8]'; leave it out under spark-submit"
    )
    run_parser.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """List the available jobs or run one."""
    parser, jobs = _build_parser(), discover_jobs()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}\n"
                for name, job in jobs.items()
            ),
            end="",
        )
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'fourleaf list'")
    job, job_params = jobs[args.job], dict(args.set)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if not job_params.keys() <= set(accepted_params):
        parser.error(
            f"{args.job} takes only these parameters: {', '.join(accepted_params) or 'none'}"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fourleaf").setLevel(logging.INFO)
    spark = build_session(args.master)
    with scratch(spark):
        result_df = job(spark, args.data_dir, **job_params)
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show()
