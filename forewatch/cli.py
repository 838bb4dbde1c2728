"""Run any job from the command line: `python -m forewatch JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from forewatch.plans import (
    evaluation,
    features,
    monitoring,
    recordings,
    scoring,
    series,
    signals,
    streams,
    training,
    windows,
)
from forewatch.sources.scratch import scratch_scope

JOB_MODULES = (
    training,
    series,
    recordings,
    signals,
    windows,
    features,
    scoring,
    evaluation,
    monitoring,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options."""
    parser = argparse.ArgumentParser(prog="forewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        job_doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--save", help="write the result to this new folder, as Parquet"
        )
        for parameter in inspect.signature(job).parameters.values():
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if parameter.name == "out_dir":
                command.add_argument(
                    option, help="where the job keeps its tables and reports"
                )
            elif default is False:
                command.add_argument(option, action="store_true")
            elif isinstance(default, int | float | str):
                command.add_argument(
                    option, type=type(default), help=f"default: {default}"
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job, log its reports, and save its result or show the first rows."""
    args = vars(build_parser(modules).parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("save")
    options = {name: value for name, value in args.items() if value is not None}
    logging.basicConfig(format="%(message)s")
    logging.getLogger("forewatch").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"forewatch {job.__name__}").getOrCreate()
    with scratch_scope(spark):
        result = job(spark, **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(truncate=40)
