"""Tests for backfilling the main forecast over past run dates."""

from datetime import date
from functools import partial
from pathlib import Path

import duckdb
import pytest
from ordertide.plans.backfill import backfill, backfill_forecast_runs
from ordertide.settings import ForestSettings
from tests.support import collect_sorted_rows


def test_restart_skips_completed_runs_and_redo_overwrites_only_its_partition(
    spark, folder
):
    orders = spark.range(90, numPartitions=1).selectExpr(
        "TIMESTAMP_NTZ '2025-01-01 12:00:00' + make_dt_interval(int(id / 3)) AS ordered_at",
        "ordered_at AS loaded_at",
        "if(id % 3 = 0 AND id > 20, 'CANCELADO', 'ENTREGADO') AS status",
    )
    run_backfill = partial(
        backfill, holidays=[], target=folder, forest=ForestSettings(trees=3)
    )
    first_date = date(2025, 1, 20)
    second_date = date(2025, 2, 1)
    skipped = [
        (date(2025, 1, 1), "no_orders"),
        (date(2025, 1, 5), "no_cancelled"),
        (date(2026, 1, 1), "stale"),
    ]

    def list_partition_files(run_date):
        return set(Path(folder, "history", f"run_date={run_date}").iterdir())

    assert (
        run_backfill(orders, run_dates=[run_date for run_date, _ in skipped]).collect()
        == []
    )
    run_backfill(orders, run_dates=[first_date])
    first_run_files = list_partition_files(first_date)
    run_backfill(orders, run_dates=[first_date, second_date])
    run_backfill(
        orders.union(orders), run_dates=[first_date, second_date], redo=[second_date]
    )
    assert (
        list_partition_files(first_date) == first_run_files
        and collect_sorted_rows(spark.read.parquet(f"{folder}/skipped")) == skipped
    )
    sql = f"SELECT run_date, known_orders, count(*) FROM '{folder}/history/**/*.parquet' GROUP BY ALL ORDER BY 1"
    assert duckdb.sql(sql).fetchall() == [
        (first_date, 57, 180),
        (second_date, 180, 179),
    ]
