"""Command-line interface: ``forecourt JOB DATA_DIR [options]`` runs a job and prints its result."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from forecourt.models.designs import FULL_BUDGET, QUICK_BUDGET, Budget
from forecourt.models.trees import TreeSettings
from forecourt.plans import (
    descriptions,
    evaluation,
    exploration,
    ingest,
    photos,
    preparation,
    pricing,
    reuse,
    training,
)
from forecourt.session import build_session
from forecourt.sources.storage import delete_intermediates, load_table, table_path
from forecourt.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MODULES = (
    ingest,
    exploration,
    preparation,
    descriptions,
    photos,
    pricing,
    training,
    reuse,
    evaluation,
    streams,
)
# Map parameter annotations to the argparse type and, for multi-value options, to nargs.
_OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    str | Column: str,
    tuple[int, int]: int,
    Sequence[int]: int,
    Sequence[str]: str,
}
_OPTION_COUNTS = {tuple[int, int]: 2, Sequence[int]: "+", Sequence[str]: "+"}


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public ``(spark, data_dir, ...)`` functions, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per parameter of a supported type."""
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Price used-car listings."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result as JOB.parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by ``args``, optionally save its result, and print it."""
    options = dict(vars(args))
    job_name, output_dir, num_rows = (
        options.pop(key) for key in ("job", "save", "show")
    )
    result = discover_jobs()[job_name](spark, **options)
    if output_dir:
        result.write.parquet(table_path(output_dir, job_name))
        result = load_table(spark, output_dir, job_name)
    result.show(num_rows, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in its own Spark session and delete its intermediate tables afterwards."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run(spark, args)
        finally:
            delete_intermediates(spark)


def _budget(text: str) -> Budget:
    if preset := {"full": FULL_BUDGET, "quick": QUICK_BUDGET}.get(text):
        return preset
    try:
        overrides = json.loads(Path(text).read_text("utf-8"))
        return Budget(
            **overrides | {"trees": TreeSettings(**overrides.get("trees", {}))}
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    required = parameter.default is parameter.empty
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif annotation is Budget:
        help_text = (
            "full (the default), quick, or a JSON file of changes to the full budget"
        )
        parser.add_argument(flag, type=_budget, default="full", help=help_text)
    elif annotation in _OPTION_TYPES:
        parser.add_argument(
            flag,
            type=_OPTION_TYPES[annotation],
            nargs=_OPTION_COUNTS.get(annotation),
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else f"default: {parameter.default}",
        )
