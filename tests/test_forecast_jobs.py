"""End-to-end tests for the network forecast jobs, run standalone and through the job runner."""

import logging
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from types import SimpleNamespace

import duckdb
import numpy as np
import pandas as pd
import pytest
from ordertide.plans import runner
from ordertide.plans.ingestion import ingest_summary_workbooks
from ordertide.plans.snapshot import GENERATED_AT, RUN_DATE
from ordertide.settings import METRICS
from ordertide.sources.inputs import read_summary
from tests.support import query_pandas, root_mean_square

SUMMARY_READERS = {"workbooks": "ingest_summary_workbooks", "summary": "read_summary"}


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def order_days(data):
    sql = """SELECT ordered_at::DATE AS period, count(*) AS total, count_if(status = 'ENTREGADO')::INT AS delivered,
        count_if(status = 'CANCELADO')::INT AS cancelled
        FROM order_facts WHERE lower(status) IN ('entregado', 'cancelado') AND period IS NOT NULL
        GROUP BY 1 ORDER BY 1"""
    return query_pandas(data, sql).set_index("period")


def week_ending_monday(day):
    return day + timedelta(-day.weekday() % 7)


def assert_forecast_fits(forecast, series, future_periods):
    forecast = forecast.set_index("period").sort_index()
    assert list(forecast.index) == [*series.index, *future_periods]
    assert (forecast.generated_at == GENERATED_AT).all()
    for metric in METRICS:
        assert (
            forecast[f"{metric}_forecast"]
            .between(series[metric].min(), series[metric].max())
            .all()
        )
    assert (
        root_mean_square(forecast.total_forecast[series.index] - series.total)
        < 0.6 * series.total.std()
    )


class SpyJob:
    def __init__(self, name, calls, fails=()):
        self.name, self.calls, self.fails, self.target, self.location = (
            name,
            calls,
            set(fails),
            self,
            name,
        )

    def check(self):
        if "check" in self.fails:
            raise ValueError("column is missing")

    def run(self):
        self.calls.append(self.name)
        if "run" in self.fails:
            self.fails.clear()
            raise OSError("write failed")
        return SimpleNamespace(isEmpty=lambda: False)


def test_restart_skips_completed_jobs(spark, folder):
    calls = []
    jobs = {
        "a": SpyJob("a", calls),
        "b": SpyJob("b", calls, ["run"]),
        "c": SpyJob("c", calls),
    }
    run_jobs = partial(runner.run_jobs, spark, jobs, list(jobs), folder)
    with pytest.raises(OSError, match="write failed"):
        run_jobs(RUN_DATE)
    assert run_jobs(RUN_DATE) == run_jobs(RUN_DATE) == {"a": 1, "b": 2, "c": 2}
    assert calls == ["a", "b", "b", "c"]
    assert run_jobs(RUN_DATE + timedelta(1)) == {"a": 1, "b": 1, "c": 1}
    jobs["a"].location = "elsewhere"
    with pytest.raises(ValueError, match="already ran"):
        run_jobs(RUN_DATE)


@pytest.mark.parametrize(
    ("names", "message"),
    [(["a", "z"], "unknown job 'z'"), (["a", "b"], "column is missing")],
)
def test_invalid_run_fails_validation_before_writing(spark, tmp_path, names, message):
    calls = []
    jobs = {"a": SpyJob("a", calls), "b": SpyJob("b", calls, ["check"])}
    with pytest.raises(ValueError, match=message):
        runner.run_jobs(spark, jobs, names, str(tmp_path), RUN_DATE)
    assert not calls and not list(tmp_path.iterdir())
