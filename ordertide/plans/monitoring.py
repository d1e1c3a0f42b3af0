"""Reports on input data quality and the accuracy of published forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import accuracy, missed_orders, quality, runs
from ordertide.operators.series import compute_daily_totals, build_order_series
from ordertide.plans.snapshot import LAST_COMPLETE_DAY, RECENT_START_DATE, RUN_DATE
from ordertide.sources.inputs import (
    read_archive,
    read_holidays,
    read_orders,
    read_summary,
    read_table,
)


def status_spellings(spark: SparkSession, data: str) -> DataFrame:
    """Profile the raw status values in both sources and the metric each maps to, exposing orders that forecasts miss."""
    return quality.profile_status_values(
        read_orders(spark, data), read_summary(spark, data)
    )


def series_readiness(
    spark: SparkSession, data: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check whether each store's series has every metric and is recent enough to forecast."""
    return quality.check_series_readiness(
        build_order_series(read_orders(spark, data)),
        read_table(spark, data, "stores"),
        run_date,
    )


def series_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Find each store's gaps of three or more consecutive days without orders."""
    return quality.find_series_gaps(
        build_order_series(read_orders(spark, data)), read_holidays(spark, data)
    )


def compare_summary_with_orders(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile store-reported counts with the order table by month."""
    return quality.compare_summary_with_orders(
        read_summary(spark, data), read_orders(spark, data)
    )


def approx_load_delay(spark: SparkSession, data: str) -> DataFrame:
    """Estimate order ingestion latency, which shows how many recent days are too incomplete to train on."""
    return quality.measure_load_delay(read_orders(spark, data, "loaded_at"))


def forecast_accuracy_by_store(
    spark: SparkSession, data: str, last_day: date = LAST_COMPLETE_DAY
) -> DataFrame:
    """Compare the current forecasts with actuals, per store and metric."""
    current_forecasts = runs.current_forecasts(read_archive(spark, data))
    return accuracy.accuracy_by_store(
        current_forecasts, build_order_series(read_orders(spark, data)), last_day
    )


def forecast_error_by_lead(
    spark: SparkSession, data: str, last_day: date = LAST_COMPLETE_DAY
) -> DataFrame:
    """Measure each run's forecast error by lead time."""
    all_runs = runs.without_retries(read_archive(spark, data))
    return accuracy.error_by_lead_time(
        all_runs, build_order_series(read_orders(spark, data)), last_day
    )


def forecast_revisions(spark: SparkSession, data: str) -> DataFrame:
    """Measure how much each store's forecast changed between consecutive runs."""
    return runs.forecast_revisions(read_archive(spark, data))


def orders_missed_by_runs(spark: SparkSession, data: str) -> DataFrame:
    """Count the orders available to each past run and the late-arriving orders it missed."""
    return missed_orders.count_orders_missed_by_runs(
        read_archive(spark, data), read_orders(spark, data, "loaded_at")
    )


def baseline_backtest(spark: SparkSession, data: str) -> DataFrame:
    """Backtest two naive baselines from weekly origins in each store's history, giving the error any model must beat."""
    return accuracy.backtest_baselines(compute_daily_totals(read_orders(spark, data)))


def demand_drift(
    spark: SparkSession, data: str, recent_from: date = RECENT_START_DATE
) -> DataFrame:
    """Measure drift between each store's recent daily demand and the history that models were trained on."""
    return accuracy.measure_demand_drift(
        compute_daily_totals(read_orders(spark, data)), recent_from
    )
