"""Run one job of the weather application, or list them all."""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from weirhouse.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

# Modules that define jobs, in pipeline order.
JOB_MODULES = "control runs producers ingest refine merges repairs drills live health reports series forecasts models".split()


def jobs() -> dict[str, Job]:
    """Discover the public functions in ``JOB_MODULES`` whose only required parameters are ``spark`` and ``data_dir``."""
    modules = [
        importlib.import_module(f"weirhouse.weather.{module_name}")
        for module_name in JOB_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named on the command line, and show its result or write it as Parquet."""
    jobs_by_name = jobs()
    summaries = "\n".join(
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs_by_name.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m weirhouse.weather",
        description=__doc__,
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder that holds the platform's tables")
    parser.add_argument(
        "--output",
        help="a new folder for the result, as Parquet; without it the first rows are shown",
    )
    args = parser.parse_args(argv)

    result_df = jobs_by_name[args.job](spark or build_session(args.job), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
