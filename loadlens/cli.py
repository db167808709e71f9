"""Run any job from the command line: ``python -m loadlens JOB --data FOLDER --output FOLDER``."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from loadlens import plans, streaming
from loadlens.runtime import SESSION_SETTINGS
from loadlens.sources.outputs import Outputs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def get_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public ``(spark, data_dir, ...) -> DataFrame`` functions, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and _is_job(job)
    }


def discover_jobs() -> dict[str, Callable]:
    """Return the jobs from all batch and streaming modules, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return dict(sorted(jobs.items()))


def _option(assignment: str) -> tuple[str, object]:
    name, _, value = assignment.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(known: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadlens", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in known.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables or files"
        )
        subparser.add_argument(
            "--output",
            help="folder for the results (default: a new one under spark.checkpoint.dir)",
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_option,
            metavar="NAME=VALUE",
            help="another argument of the job",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, known: dict[str, Callable] | None = None
) -> None:
    """Run a job, write its DataFrame as ``result`` in the output folder, and show the first rows."""
    known = known or discover_jobs()
    parser = _build_parser(known)
    args = parser.parse_args(argv)
    job, options = known[args.job], dict(args.set)
    try:
        inspect.signature(job).bind(None, args.data, **options)
    except TypeError as error:
        parser.error(f"{args.job} {error}")

    spark = (
        SparkSession.builder.appName(f"loadlens {args.job}")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    outputs = Outputs.at(spark, args.output, args.job)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = outputs.folder
    outputs.store("result", job(spark, args.data, **options)).show()
    print(f"Results are in {outputs.folder}")
