"""Command-line interface: ``python -m ticketlens JOB --data-dir FOLDER``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from ticketlens.errors import TicketLensError
from ticketlens.plans import (
    analysis,
    comparison,
    customers,
    dashboards,
    enrichment,
    imports,
    kpis,
    landing,
    loading,
    ratings,
    requests,
    sentiment,
    streams,
    text,
)
from ticketlens.runtime import build_session

JOB_MODULES = (
    analysis,
    landing,
    imports,
    enrichment,
    loading,
    ratings,
    text,
    kpis,
    dashboards,
    requests,
    sentiment,
    customers,
    comparison,
    streams,
)


def jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the runnable jobs (public functions defined in ``modules``), keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per optional job parameter."""
    parser = argparse.ArgumentParser(
        prog="ticketlens", description="Help-desk analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the raw tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; else its start is shown"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="SPARK_SETTING=VALUE"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=(
                        _list_or_null
                        if isinstance(parameter.default, tuple)
                        else _json_or_text
                    ),
                    default=argparse.SUPPRESS,
                    help=f"text or JSON (default: {json.dumps(parameter.default):.60})",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job and return the process exit code."""
    options = vars(build_parser(modules).parse_args(argv))
    job = jobs(modules)[options.pop("job")]
    output_path = options.pop("output")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("ticketlens")
    logger.setLevel(logging.INFO)
    try:
        result_df = job(build_session(settings=spark_conf), **options)
    except TicketLensError as error:
        logger.error("%s", error)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=60)
    return 0


def _json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except ValueError:
        return value


def _list_or_null(value: str) -> list | None:
    parsed = _json_or_text(value)
    return parsed if parsed is None or isinstance(parsed, list) else [parsed]
