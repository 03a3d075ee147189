"""Command-line interface: run or preview the syncs in a setup file, discover its source, or run a built-in job."""

from __future__ import annotations

import argparse
import inspect
import json
import os
import signal
import threading
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tableferry.database import Database
from tableferry.jobs.registry import get_all_jobs
from tableferry.plans.journal import Journal
from tableferry.plans.preview import DEFAULT_PREVIEW_ROWS, preview
from tableferry.plans.request import SyncRequest
from tableferry.plans.sync import Replicator, StopSignal
from tableferry.session import build_session
from tableferry.sinks.base import Target
from tableferry.sinks.jdbc import DatabaseTarget
from tableferry.sinks.parquet import Warehouse
from tableferry.sources.base import Source, discover
from tableferry.sources.files import CatalogSource, FolderSource
from tableferry.sources.jdbc import DatabaseSource
from tableferry.sources.log_files import LogSource


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = argparse.ArgumentParser(
        prog="tableferry", description="Replicate and transform tables with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    for name, action in {
        "sync": _sync,
        "preview": _preview,
        "discover": _discover,
    }.items():
        add_command(name, action).add_argument(
            "setup",
            type=_read_setup,
            help="a JSON file with source, target, journal and syncs",
        )
    subparsers.choices["preview"].add_argument(
        "--limit", type=int, default=DEFAULT_PREVIEW_ROWS
    )
    add_command("jobs", _list_jobs)
    job_parser = add_command("job", _run_job)
    job_parser.add_argument("name", choices=get_all_jobs(), metavar="name")
    job_parser.add_argument("data_dir", help="the folder that holds the input tables")
    job_parser.add_argument(
        "--output",
        help="a new folder for the result, as Parquet; without it the first rows are shown",
    )
    options = parser.parse_args(argv)
    return options.action(options) or 0


def _read_setup(path: str) -> dict[str, Any]:
    """Load the setup file and parse its syncs into requests, so invalid ones fail before Spark starts."""
    try:
        setup = json.loads(Path(path).read_text(encoding="utf-8"))
        return {
            **setup,
            "syncs": [SyncRequest(**options) for options in setup.get("syncs", ())],
        }
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _sync(options: argparse.Namespace) -> int:
    """Run every sync of the setup and print one JSON report for each."""
    spark, setup = build_session(), options.setup
    replicator = Replicator(
        _source(spark, setup["source"]),
        _build_target(spark, setup["target"]),
        Journal(spark, setup["journal"]),
    )
    stop_signal = StopSignal(spark)
    previous_handlers = {
        signum: signal.signal(
            signum, lambda *_: threading.Thread(target=stop_signal.stop).start()
        )
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        reports = replicator.run_all(
            setup["syncs"], at_once=setup.get("at_once", 1), stop=stop_signal
        )
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    for report in reports:
        print(json.dumps(asdict(report)))
    return int(any(report.error for report in reports))


def _preview(options: argparse.Namespace) -> None:
    """Show the first rows that each sync of the setup would write."""
    source = _source(build_session(), options.setup["source"])
    for request in options.setup["syncs"]:
        transform_options = {
            name: getattr(request, name)
            for name in ("drop_columns", "column_map", "transform", "sql_types")
        }
        result = preview(
            source, request.stream, limit=options.limit, **transform_options
        )
        print(
            f"{request.stream}: {result.total} rows with the columns {result.columns}"
        )
        result.rows.show(result.total)


def _discover(options: argparse.Namespace) -> None:
    """Print the catalog of the setup's source."""
    print(discover(_source(build_session(), options.setup["source"])))


def _list_jobs(_options: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in get_all_jobs().items():
        print(f"{name:29}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a ready-made job."""
    result = get_all_jobs()[options.name](build_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _source(spark: SparkSession, config: Mapping[str, Any]) -> Source:
    match config:
        case {"folder": folder, **options}:
            return FolderSource(spark, folder, **options)
        case {"catalog": database, **options}:
            return CatalogSource(spark, database, **options)
        case {"log": path}:
            return LogSource(spark, path)
        case {"database": settings, **options}:
            return DatabaseSource(_database(spark, settings), **options)
    raise ValueError("A source needs a folder, a catalog, a log or a database.")


def _build_target(spark: SparkSession, config: Mapping[str, Any]) -> Target:
    match config:
        case {"folder": folder}:
            return Warehouse(spark, folder)
        case {"database": settings, **options}:
            return DatabaseTarget(_database(spark, settings), **options)
    raise ValueError("A target needs a folder or a database.")


def _database(spark: SparkSession, settings: Mapping[str, Any]) -> Database:
    """Build a ``Database``. ``password_variable`` names an environment variable, keeping the password out of the file."""
    if "password_variable" in settings:
        settings = {**settings, "password": os.environ[settings["password_variable"]]}
    return Database.from_settings(spark, settings, settings.get("type"))
