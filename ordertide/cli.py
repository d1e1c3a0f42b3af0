"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from ordertide.plans import (
    backfill,
    datasets,
    demand,
    forecasts,
    ingestion,
    monitoring,
    publishing,
    runner,
    scoring,
    store_forecasts,
    training,
)
from ordertide.plans.configuration import COLUMN_STYLES, load_database, load_jobs
from ordertide.session import build_session
from ordertide.sources.database import DatabaseTable
from ordertide.sources.inputs import read_archive
from ordertide.sources.tables import Table
from ordertide.streaming import closed_days, overruns, retraining, revisions, series

_FORECASTING_MODULES = (forecasts, runner, backfill, store_forecasts, scoring, training)
_DATA_MODULES = (datasets, ingestion, publishing, monitoring, demand)
_STREAMING_MODULES = (series, closed_days, revisions, overruns, retraining)
_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    str: str,
    type(None): str,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on a data directory, keyed by name."""
    return {
        name: function
        for module in (*_FORECASTING_MODULES, *_DATA_MODULES, *_STREAMING_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
        and inspect.signature(function).return_annotation == "DataFrame"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand. Any failure exits with an error."""
    parser = argparse.ArgumentParser(
        prog="ordertide", description="Order-demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    forecast = subparsers.add_parser(
        "forecast", help="run or resume the forecast jobs of a configuration file"
    )
    forecast.add_argument(
        "config",
        type=Path,
        help="TOML file with the sources, targets and connection settings",
    )
    forecast.add_argument(
        "names", nargs="*", help="the jobs to run, in order (default: all)"
    )
    forecast.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    forecast.add_argument(
        "--generated-at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    forecast.set_defaults(command=_forecast)

    run = subparsers.add_parser("run", help="run one job or report on a data folder")
    run.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the list command"
    )
    run.add_argument("data", help="folder with the input tables as <name>.parquet")
    run.add_argument(
        "options",
        nargs="*",
        metavar="option=value",
        help="such as output=PATH or run_date=2025-09-03",
    )
    run.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run.set_defaults(command=_run)

    publish = subparsers.add_parser(
        "publish",
        help="replace a database table with the newest archived store forecasts",
    )
    publish.add_argument("data", help="folder with forecast_archive.parquet")
    publish.add_argument(
        "config", type=Path, help="TOML file with the connection settings"
    )
    publish.add_argument("database", help="the database's name in that file")
    publish.add_argument("table")
    publish.add_argument(
        "--allow-empty", action="store_true", help="replace the table even with no rows"
    )
    publish.add_argument(
        "--staging",
        metavar="TABLE",
        help="an existing staging table, so that none is created",
    )
    publish.add_argument(
        "--columns",
        choices=COLUMN_STYLES,
        default="database",
        help="how the table names its columns",
    )
    publish.add_argument(
        "--after",
        type=date.fromisoformat,
        help="instead, all current forecasts after this day",
    )
    publish.set_defaults(command=_publish)

    unused = subparsers.add_parser(
        "unused", help="list the folders that a written table no longer needs"
    )
    unused.add_argument("table", help="the table's folder")
    unused.set_defaults(command=_unused)

    subparsers.add_parser(
        "list", help="list the jobs and reports that run on a data folder"
    ).set_defaults(command=_list)

    parsed = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordertide").setLevel(logging.INFO)
    parsed.command(parsed)


def _forecast(parsed: argparse.Namespace) -> None:
    spark = build_session()
    jobs, state = load_jobs(
        spark, parsed.config, parsed.names, parsed.run_date, parsed.generated_at
    )
    attempts = runner.run_jobs(spark, jobs, list(jobs), state, parsed.run_date)
    runner.build_run_report(jobs, attempts).show(truncate=False)


def _run(parsed: argparse.Namespace) -> None:
    job, options = discover_jobs()[parsed.name], {}
    for name, _, raw_value in (option.partition("=") for option in parsed.options):
        if name not in _get_option_parsers(job):
            raise SystemExit(
                f"{parsed.name} has no option {name!r}; it has: {', '.join(_get_option_parsers(job)) or 'none'}"
            )
        options[name] = _get_option_parsers(job)[name](raw_value)
    result_df = job(build_session(), parsed.data, **options)
    if parsed.save:
        result_df.write.parquet(parsed.save)
    else:
        result_df.show()


def _publish(parsed: argparse.Namespace) -> None:
    spark = build_session()
    database = load_database(parsed.config, parsed.database)
    target = DatabaseTable(
        spark, database, parsed.table, COLUMN_STYLES[parsed.columns], parsed.staging
    )
    if parsed.after:
        publishing.publish_upcoming(
            read_archive(spark, parsed.data), target, parsed.after, parsed.allow_empty
        )
    else:
        publishing.publish_newest_run(
            read_archive(spark, parsed.data), target, parsed.allow_empty
        )


def _unused(parsed: argparse.Namespace) -> None:
    for folder in Table(build_session(), parsed.table).unused_folders():
        print(folder)


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(
            " ".join([name, *(f"[{option}=]" for option in _get_option_parsers(job))])
        )
        print(f"    {inspect.getdoc(job).splitlines()[0]}")


def _get_option_parsers(
    job: Callable[..., DataFrame],
) -> dict[str, Callable[[str], object]]:
    """Map each job parameter that can be set from the command line to its parser."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: _PARSERS[type(default)]
        for name, default in defaults.items()
        if type(default) in _PARSERS
    }
