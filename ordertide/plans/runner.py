"""Run forecast jobs sequentially, recording progress so that an interrupted run can resume."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ordertide.folders import HadoopDirectory
from ordertide.plans.forecasts import (
    ForecastJob,
    daily_orders_job,
    daily_workbooks_job,
    weekly_workbooks_job,
)
from ordertide.plans.snapshot import GENERATED_AT, RUN_DATE
from ordertide.session import new_scratch_path

log = logging.getLogger(__name__)


def run_jobs(
    spark: SparkSession,
    jobs: Mapping[str, ForecastJob],
    names: Sequence[str],
    state: str,
    run_date: date,
    stop_after: int | None = None,
) -> dict[str, int]:
    """Run up to ``stop_after`` of the named jobs that have not yet finished for this run date.

    Returns the attempt number in which each finished job completed. The inputs of all pending jobs are
    validated before anything is written. A job is recorded in the ``state`` directory after it publishes. If it
    is interrupted between those steps it runs again, which is safe because it overwrites its target. A job with
    nothing to publish stays pending and is retried on a later attempt.
    """
    if unknown := [name for name in names if name not in jobs]:
        raise ValueError(f"unknown job {unknown[0]!r}; choose from {', '.join(jobs)}")
    state_dir = HadoopDirectory(spark, f"{state}/{run_date}")
    finished = {
        name: state_dir.read_record(f"finished/{name}")
        for name in state_dir.names("finished")
        if name in names
    }
    for name, record in finished.items():
        if record["target"] != jobs[name].target.location:
            raise ValueError(
                f"{name} already ran for {run_date} into {record['target']}; use another state folder"
            )
    pending = [name for name in dict.fromkeys(names) if name not in finished]
    for name in pending:
        jobs[name].check()
    if pending:
        attempt = len(state_dir.names("starts")) + 1
        state_dir.create_record(f"starts/{attempt}", {"pending": pending})
        for name in pending[:stop_after]:
            log.info("running %s (start %d)", name, attempt)
            if not jobs[name].run().isEmpty():
                finished[name] = {
                    "attempt": attempt,
                    "target": jobs[name].target.location,
                }
                state_dir.create_record(f"finished/{name}", finished[name])
    return {name: finished[name]["attempt"] for name in names if name in finished}


def build_run_report(
    jobs: Mapping[str, ForecastJob], attempts: Mapping[str, int]
) -> DataFrame:
    """Report the row count and period range of each job's target. ``attempt`` is null for unfinished jobs."""
    job_summaries = (
        job.target.read().agg(
            lit(name).alias("job"),
            count("*").alias("row_count"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            lit(attempts.get(name)).cast("int").alias("attempt"),
        )
        for name, job in jobs.items()
    )
    return reduce(DataFrame.unionByName, job_summaries)


def build_standard_jobs(
    spark: SparkSession,
    data: str,
    output: str,
    run_date: date = RUN_DATE,
    generated_at: datetime = GENERATED_AT,
) -> dict[str, ForecastJob]:
    """Build the three network forecast jobs for a data directory, each with its own target under ``output``."""
    return {
        "forecast_daily_from_orders": daily_orders_job(
            spark, data, f"{output}/daily_orders", run_date, generated_at
        ),
        "forecast_daily_from_workbooks": daily_workbooks_job(
            spark, data, f"{output}/daily_workbooks", generated_at
        ),
        "forecast_weekly_from_workbooks": weekly_workbooks_job(
            spark, data, f"{output}/weekly_workbooks", generated_at
        ),
    }


def run_forecast_jobs(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
    generated_at: datetime = GENERATED_AT,
) -> DataFrame:
    """Run the three network forecasts in two attempts: stop after publishing the main forecast, then resume."""
    output = output or new_scratch_path(spark, "forecast-run")
    jobs = build_standard_jobs(spark, data, output, run_date, generated_at)
    run_jobs(spark, jobs, list(jobs), f"{output}/state", run_date, stop_after=1)
    return build_run_report(
        jobs, run_jobs(spark, jobs, list(jobs), f"{output}/state", run_date)
    )
