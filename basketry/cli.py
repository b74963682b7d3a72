"""Run a job by name: ``python -m basketry JOB --source FOLDER [--output FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from basketry.plans import (
    catalogue,
    exploration,
    features,
    flows,
    ingestion,
    purchases,
    recommendations,
    segmentation,
    sentiment,
    serving,
)
from basketry.session import build_session
from basketry.sources.store import Store
from basketry.streaming import aggregates, exports
from basketry.streaming import recommendations as live_recommendations

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    flows,
    ingestion,
    exploration,
    purchases,
    features,
    sentiment,
    segmentation,
    catalogue,
    recommendations,
    serving,
    exports,
    aggregates,
    live_recommendations,
)


def discover_jobs() -> dict[str, Job]:
    """Return public functions whose first parameters are ``spark`` and ``source``, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketry", description="Run a job and show its result."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        command.add_argument("--output", help="folder to store results in")
        for option, parameter in list(inspect.signature(job).parameters.items())[2:]:
            flag = f"--{option.replace('_', '-')}"
            default = parameter.default
            if default is parameter.empty:
                command.add_argument(flag, required=True)
            elif parameter.annotation == "int | None":
                command.add_argument(flag, type=int)
            elif parameter.annotation == "Sequence[str] | None":
                command.add_argument(flag, nargs="+")
            elif isinstance(default, int | float):
                command.add_argument(
                    flag, type=type(default), default=default, help=f"[{default}]"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job. With ``--output``, save its result unless the job writes its own output."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("basketry").setLevel(logging.INFO)

    spark = build_session()
    job = discover_jobs()[name]
    if "output" in inspect.signature(job).parameters:
        result = job(spark, output=output, **options)
    else:
        result = job(spark, **options)
        if output:
            result = Store(spark, f"{output}/{name}").replace(result)
    result.show(truncate=40)
