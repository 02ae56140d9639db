"""Run a predefined retailer job by name, or list the available jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from buyerscope.plans import (
    clusters,
    full_runs,
    intake,
    marketing,
    scores,
    segments,
    streams,
    timeline,
)
from buyerscope.session import command_session
from buyerscope.sources.files import publish_table

JOB_MODULES = (
    full_runs,
    intake,
    scores,
    segments,
    clusters,
    timeline,
    marketing,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and publish its result to ``results/<job>.parquet`` in the output directory."""
    jobs = all_jobs()
    parser = argparse.ArgumentParser(
        prog="python -m buyerscope.plans", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument(
            "data_dir", help="folder with one <table>.parquet per table"
        )
        subparser.add_argument(
            "output_dir", help="folder for the result and any other outputs"
        )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    writes_outputs = "output_dir" in inspect.signature(job).parameters
    job_args = [args.data_dir, args.output_dir] if writes_outputs else [args.data_dir]
    with command_session(spark) as session:
        results_dir = join(args.output_dir, "results")
        publish_table(job(session, *job_args), results_dir, f"{args.job}.parquet").show(
            10
        )
