"""Command-line interface for running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from hiremart import (
    load,
    lookups,
    maintenance,
    matching,
    models,
    quality,
    reports,
    streaming,
)
from hiremart.session import get_session
from hiremart.sources.feed import FILE_FORMATS, read_postings
from hiremart.sources.scratch import release_scratch

PACKAGES = (load, quality, maintenance, lookups, reports, models, matching, streaming)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}


def _format_job_list() -> str:
    lines = []
    for package in PACKAGES:
        lines.append(f"\n{package.__name__}")
        lines += [
            f"  {name:34}{JOBS[name].__doc__.splitlines()[0]}"
            for name in package.__all__
        ]
    return "\n".join(lines)


def _setting(text: str) -> tuple[str, Any]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hiremart",
        description="Run one job of the job-posting warehouse.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=JOBS, metavar="JOB", help="one of the jobs below")
    add(
        "folder",
        nargs="?",
        help="the warehouse or feed folder; leave out to describe the job",
    )
    add("--output", help="the folder under which the job publishes its tables")
    add("--feed", help="a file or folder of flat postings to use as the feed")
    add("--feed-format", choices=FILE_FORMATS, default="parquet")
    add(
        "--set",
        type=_setting,
        action="append",
        default=[],
        help="a job argument, as NAME=VALUE",
    )
    add(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_intermixed_args(argv)
    job = JOBS[options.job]
    if not (options.folder or options.feed):
        print(f"{options.job}{inspect.signature(job)}\n\n{inspect.getdoc(job)}")
        return

    job_args = [options.folder] if options.folder else []
    flags = {"output_dir": options.output, "feed": options.feed}
    job_kwargs = dict(options.set) | {
        name: value for name, value in flags.items() if value
    }
    try:
        inspect.signature(job).bind(None, *job_args, **job_kwargs)
    except TypeError as error:
        parser.error(f"{options.job}: {error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hiremart").setLevel(logging.INFO)
    spark = get_session(f"hiremart {options.job}")
    if options.feed:
        job_kwargs["feed"] = read_postings(spark, options.feed, options.feed_format)
    try:
        result = job(spark, *job_args, **job_kwargs)
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show(50, truncate=40)
    finally:
        release_scratch(spark)
