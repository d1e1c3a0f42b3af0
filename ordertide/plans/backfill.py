"""Backfill the main forecast for past run dates, using only the orders loaded before each date."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from ordertide.folders import HadoopDirectory
from ordertide.functions.dates import timestamp_to_date
from ordertide.operators.features import DAILY, Holidays
from ordertide.operators.forecasting import pivot_predictions, predict_series
from ordertide.operators.holdout import holdout_rmse
from ordertide.operators.series import (
    select_countable_orders,
    daily_series,
    skip_reason,
    sum_metrics,
)
from ordertide.plans.snapshot import FIRST_BACKFILL_DATE, RUN_DATE
from ordertide.session import materialize, new_scratch_path
from ordertide.settings import DEFAULT_FOREST, ORDER_STATUS_CODES, ForestSettings
from ordertide.sources.inputs import conform_to_schema, read_holidays, read_orders
from ordertide.sources.plain_tables import PlainTable

_RUN_HISTORY_SCHEMA = """generated_at TIMESTAMP_NTZ, period DATE, known_days BIGINT, known_orders BIGINT, last_known_day DATE,
    total_forecast BIGINT, delivered_forecast BIGINT, cancelled_forecast BIGINT, total_rmse DOUBLE, run_date DATE"""
_RUN_KEYS = ("run_date",)


def backfill(
    orders: DataFrame,
    holidays: Holidays,
    target: str,
    run_dates: Collection[date],
    redo: Collection[date] = (),
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Add missing runs to ``target/history``, recompute those in ``redo``, and return the full history.

    The history is plain Parquet partitioned by ``run_date``. Each partition is staged and moved into place once complete.
    ``target/skipped`` lists the run dates that produced no rows, with the reason; the next backfill retries them.
    """
    spark = orders.sparkSession
    target_dir = HadoopDirectory(orders.sparkSession, target)
    pending_dates = sorted(
        {
            *redo,
            *(
                day
                for day in run_dates
                if not target_dir.has(f"history/run_date={day}")
            ),
        }
    )
    if pending_dates:
        series = materialize(build_series_as_of(orders, pending_dates))
        runs = materialize(_describe_runs(series, pending_dates))
        with target_dir.draft() as staging_dir:
            forecasts = _forecast_runs(
                series, runs.filter("reason IS NULL"), holidays, forest
            )
            forecasts.repartition(*_RUN_KEYS).write.partitionBy(*_RUN_KEYS).parquet(
                target_dir.path(staging_dir)
            )
            for partition in (f"run_date={day}" for day in pending_dates):
                if target_dir.has(f"{staging_dir}/{partition}"):
                    target_dir.swap_in(
                        f"{staging_dir}/{partition}", f"history/{partition}"
                    )
                else:
                    target_dir.set_aside(f"history/{partition}")
        _record_skipped_runs(
            PlainTable(spark, target_dir.path("skipped")), runs, pending_dates
        )
    if not target_dir.has("history"):
        return spark.createDataFrame([], _RUN_HISTORY_SCHEMA).drop(*_RUN_KEYS)
    return (
        spark.read.schema(_RUN_HISTORY_SCHEMA)
        .parquet(target_dir.path("history"))
        .drop(*_RUN_KEYS)
    )


def build_series_as_of(orders: DataFrame, run_dates: list[date]) -> DataFrame:
    """Build a point-in-time daily network series for each ``run_date`` from the orders loaded before that day.

    Orders are scanned once and pre-aggregated by order date and load date, then exploded across the later run dates.
    """
    countable_orders = select_countable_orders(orders, ()).withColumn(
        "load_day", timestamp_to_date("loaded_at")
    )
    later_runs = F.filter(lit(run_dates), lambda run_date: run_date > col("load_day"))
    by_load_day = daily_series(
        countable_orders, ["load_day"], ORDER_STATUS_CODES
    ).withColumn("run_date", explode(later_runs))
    return by_load_day.groupBy(*_RUN_KEYS, "period").agg(*sum_metrics())


def backfill_forecast_runs(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    first: date = FIRST_BACKFILL_DATE,
    last: date = RUN_DATE,
    redo: str | None = None,
) -> DataFrame:
    """Backfill the daily order forecast as of the first of each month; ``redo`` is a run date to recompute."""
    month_starts = (
        date(year, month, 1)
        for year in range(first.year, last.year + 1)
        for month in range(1, 13)
    )
    run_dates = [day for day in month_starts if first <= day <= last]
    orders = read_orders(spark, data, "loaded_at")
    target = output or new_scratch_path(spark, "backfill")
    return backfill(
        orders,
        read_holidays(spark, data),
        target,
        run_dates,
        [date.fromisoformat(redo)] if redo else [],
    )


def _describe_runs(series: DataFrame, run_dates: list[date]) -> DataFrame:
    """Summarize the data available to each run, with a skip ``reason`` if it cannot produce a forecast."""
    runs = series.sparkSession.range(1).select(
        explode(lit(run_dates)).alias("run_date")
    )
    insufficient_data_reason = skip_reason(
        *map(count, ("period", "delivered", "cancelled"))
    )
    stale_reason = when(DAILY.horizon_end(F.max("period")) <= col("run_date"), "stale")
    return (
        runs.join(series, "run_date", "left")
        .groupBy(*_RUN_KEYS)
        .agg(
            count("period").alias("known_days"),
            F.sum("total").alias("known_orders"),
            F.max("period").alias("last_known_day"),
            coalesce(insufficient_data_reason, stale_reason).alias("reason"),
        )
    )


def _forecast_runs(
    series: DataFrame, runs: DataFrame, holidays: Holidays, forest: ForestSettings
) -> DataFrame:
    """Forecast each run as a separate series, so the forests for all runs train in parallel."""
    eligible_series = series.join(runs, "run_date", "left_semi")
    scored = predict_series(
        eligible_series,
        holidays,
        DAILY,
        _RUN_KEYS,
        replace(forest, holdout_by_date=True, shared=False),
    )
    scored = materialize(scored.drop("tree_predictions"))
    errors = holdout_rmse(scored.filter("metric = 'total'"), _RUN_KEYS).select(
        *_RUN_KEYS, col("rmse").alias("total_rmse")
    )
    forecasts = pivot_predictions(
        scored.filter("period > run_date"), [*_RUN_KEYS, "period"]
    )
    enriched = (
        forecasts.join(runs, "run_date")
        .join(errors, "run_date")
        .withColumn("generated_at", col("run_date"))
    )
    return conform_to_schema(enriched, _RUN_HISTORY_SCHEMA, "the forecasts")


def _record_skipped_runs(
    table: PlainTable, runs: DataFrame, attempted_dates: list[date]
) -> None:
    skipped = runs.filter("reason IS NOT NULL").select(*_RUN_KEYS, "reason")
    if table.exists():
        skipped = skipped.unionByName(
            table.read().filter(~col("run_date").isin(attempted_dates))
        )
    table.replace(skipped)
