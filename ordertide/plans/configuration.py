"""Load forecast jobs from a TOML config file. See ``examples/forecasts.toml`` for all settings."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import SparkSession

from ordertide.operators.features import DAILY, WEEKLY, Holidays
from ordertide.plans.forecasts import ForecastJob, Target
from ordertide.settings import (
    DATABASE_COLUMN_NAMES,
    ORDER_STATUS_CODES,
    SHEET_COLUMN_NAMES,
    SUMMARY_STATUS_CODES,
    ForestSettings,
    OrderMapping,
    StatusCodes,
)
from ordertide.sources.database import Database, DatabaseTable
from ordertide.sources.exports import Export
from ordertide.sources.holidays import argentine_holidays
from ordertide.sources.inputs import SCHEMAS, conform_to_schema, scan_files
from ordertide.sources.plain_tables import PlainTable
from ordertide.sources.summaries import (
    RawOrders,
    SummarySource,
    SummaryTable,
    SummaryWorkbooks,
)
from ordertide.sources.workbooks import read_workbook_folder

GRAINS = {"daily": DAILY, "weekly": WEEKLY}
COLUMN_STYLES = {
    "database": DATABASE_COLUMN_NAMES,
    "sheet": SHEET_COLUMN_NAMES,
    "plain": {},
}


def load_jobs(
    spark: SparkSession,
    path: Path,
    names: Sequence[str],
    run_date: date,
    generated_at: datetime,
) -> tuple[dict[str, ForecastJob], str]:
    """Return the named jobs (all jobs if ``names`` is empty) and the state directory that tracks their completion.

    An unknown job or setting raises an error, so a typo cannot silently fall back to a default.
    """
    config = _Configuration(
        spark, run_date, generated_at, **tomllib.loads(path.read_text(encoding="utf-8"))
    )
    return {
        name: config.job(**_get_choice(config.jobs, name, "job"))
        for name in names or config.jobs
    }, config.state


def load_database(path: Path, name: str) -> Database:
    """Load the named database's connection settings from a config file."""
    return _resolve_database(
        tomllib.loads(path.read_text(encoding="utf-8")).get("databases", {}), name
    )


@dataclass(frozen=True)
class _Configuration:
    spark: SparkSession
    run_date: date
    generated_at: datetime
    state: str
    holidays: Mapping[str, Any]
    jobs: Mapping[str, Mapping[str, Any]]
    databases: Mapping[str, Mapping[str, Any]] = field(default_factory=dict, repr=False)

    def job(
        self,
        source: dict,
        target: dict,
        reports: str,
        grain: str = "daily",
        future_only: bool = False,
        forest: dict | None = None,
    ) -> ForecastJob:
        source_builders = {
            "orders": self._orders,
            "summary": self._summary,
            "workbooks": self._workbooks,
        }
        target_builders = {
            "table": self._table,
            "database": self._database_table,
            "export": self._export,
        }
        return ForecastJob(
            _build_component(source_builders, "source", **source),
            self._holidays(**self.holidays),
            _get_choice(GRAINS, grain, "grain"),
            _build_component(target_builders, "target", **target),
            reports,
            self.generated_at,
            self.run_date if future_only else None,
            ForestSettings(**forest or {}),
        )

    def _orders(
        self,
        path: str | None = None,
        format: str = "parquet",
        database: str | None = None,
        table: str | None = None,
        codes: dict | None = None,
        **columns: Any,
    ) -> SummarySource:
        orders = (
            scan_files(self.spark, path, format)
            if path
            else self._database_table(database, table, "plain")
        )
        return RawOrders(
            orders,
            OrderMapping(
                codes=StatusCodes(**codes) if codes else ORDER_STATUS_CODES, **columns
            ),
        )

    def _summary(
        self,
        path: str,
        format: str = "parquet",
        codes: dict | None = None,
        date_format: str | None = None,
    ) -> SummarySource:
        summary = scan_files(self.spark, path, format)
        return SummaryTable(
            summary,
            StatusCodes(**codes) if codes else SUMMARY_STATUS_CODES,
            date_format,
        )

    def _workbooks(
        self, path: str, format: str = "xlsx", codes: dict | None = None
    ) -> SummarySource:
        uploads = (
            read_workbook_folder(self.spark, path)
            if format == "xlsx"
            else scan_files(self.spark, path, format)
        )
        return SummaryWorkbooks(
            uploads, StatusCodes(**codes) if codes else SUMMARY_STATUS_CODES
        )

    def _table(self, path: str) -> Target:
        return PlainTable(self.spark, path)

    def _database_table(
        self,
        database: str,
        table: str,
        columns: str = "database",
        staging: str | None = None,
    ) -> Target:
        column_names = _get_choice(COLUMN_STYLES, columns, "column style")
        return DatabaseTable(
            self.spark,
            _resolve_database(self.databases, database),
            table,
            column_names,
            staging,
        )

    def _export(self, path: str, format: str = "xlsx") -> Target:
        return Export(self.spark, path, format)

    def _holidays(
        self,
        path: str | None = None,
        format: str = "parquet",
        yearly: Sequence[Sequence[int]] | None = None,
        decreed: Sequence[date] = (),
    ) -> Holidays:
        if path:
            return conform_to_schema(
                scan_files(self.spark, path, format), SCHEMAS["holiday_calendar"], path
            )
        if yearly is not None:
            return [(month, day) for month, day in yearly]
        return argentine_holidays(self.spark, self.run_date.year + 1, decreed)


def _resolve_database(
    databases: Mapping[str, Mapping[str, Any]], name: str
) -> Database:
    """Build the named ``Database``, expanding ``$NAME`` environment variables so passwords stay out of the file."""
    raw_settings = _get_choice(databases, name, "database")
    settings = {
        key: Template(str(value)).substitute(os.environ)
        for key, value in raw_settings.items()
    }
    url = settings.pop("url")
    connections = int(settings.pop("connections", Database.connections))
    return Database(url, settings, connections)


def _build_component(
    builders: Mapping[str, Any], component_name: str, kind: str, **settings: Any
) -> Any:
    return _get_choice(builders, kind, f"kind of {component_name}")(**settings)


def _get_choice(choices: Mapping[str, Any], name: str, description: str) -> Any:
    if name not in choices:
        raise ValueError(
            f"unknown {description} {name!r}; choose from {', '.join(choices)}"
        )
    return choices[name]
