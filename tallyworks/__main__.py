"""Command-line interface. See ``python -m tallyworks --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallyworks.config import parse_config, parse_settings
from tallyworks.errors import ConfigError, TallyworksError
from tallyworks.jobs import JOBS
from tallyworks.plans.refresh import full_refresh
from tallyworks.plans.storage import open_model
from tallyworks.session import build_session
from tallyworks.sources.store import TableStore

log = logging.getLogger("tallyworks")


def _run_refresh(arguments: argparse.Namespace) -> None:
    config = parse_config(arguments.config.read_text(encoding="utf-8"))
    full_refresh(build_session(arguments.master), config)


def _run_sql(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    open_model(TableStore(spark, arguments.store))
    _output_result(spark.sql(arguments.query), arguments)


def _run_job(arguments: argparse.Namespace) -> None:
    job, options = JOBS[arguments.job], {}
    if arguments.target:
        options["target"] = arguments.target
    if arguments.settings:
        options["settings"] = parse_settings(
            arguments.settings.read_text(encoding="utf-8")
        )
    for option in options.keys() - inspect.signature(job).parameters.keys():
        raise ConfigError(f"{arguments.job} takes no --{option}")
    _output_result(
        job(build_session(arguments.master), arguments.folder, **options), arguments
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:27} {inspect.getdoc(job).splitlines()[0]}")


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Accounting analytics on Spark"
    )
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit doesn't set one"
    )
    commands = parser.add_subparsers(required=True)

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    refresh = commands.add_parser(
        "refresh", help="rebuild the model from a bookkeeping export"
    )
    refresh.add_argument("config", type=Path, help="YAML configuration file")
    refresh.set_defaults(command=_run_refresh)

    sql = commands.add_parser("sql", parents=[output], help="query a stored model")
    sql.add_argument("store", help="the folder that a refresh has as model.target")
    sql.add_argument("query", help="Spark SQL over the model's tables and reports")
    sql.set_defaults(command=_run_sql)

    run = commands.add_parser("run", parents=[output], help="run a ready-made job")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those that 'jobs' lists"
    )
    run.add_argument(
        "folder", help="a folder of feed or book tables, or a stored model"
    )
    run.add_argument("--target", help="the store that the job writes to")
    run.add_argument(
        "--settings", type=Path, help="YAML file with filters, KPIs and reports"
    )
    run.set_defaults(command=_run_job)

    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 0 only if it succeeded."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (TallyworksError, AnalysisException, OSError) as error:
        log.error("%s", error)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
