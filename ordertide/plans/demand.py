"""Reports on the geographic distribution, seasonality and drivers of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import fallbacks, seasonality, zones
from ordertide.operators.series import (
    select_countable_orders,
    compute_daily_totals,
    build_order_series,
)
from ordertide.sources.inputs import read_holidays, read_orders, read_table


def weekly_demand_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Roll up weekly orders by zone, region and network, with year-over-year growth."""
    stores = read_table(spark, data, "stores")
    return zones.weekly_demand_rollup(
        read_orders(spark, data), stores, read_table(spark, data, "zones")
    )


def cancellation_spikes(spark: SparkSession, data: str) -> DataFrame:
    """Find daily spikes in each zone's cancellation rate, which distort the cancelled-orders model."""
    return zones.cancellation_spikes(
        build_order_series(read_orders(spark, data)), read_table(spark, data, "stores")
    )


def approx_demand_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate typical and peak daily store demand by zone and weekday, for staffing."""
    return zones.demand_quantiles(
        build_order_series(read_orders(spark, data)), read_table(spark, data, "stores")
    )


def approx_active_customers(spark: SparkSession, data: str) -> DataFrame:
    """Estimate distinct customers per zone for each week and for the trailing three and seven weeks."""
    return zones.active_customers(
        read_orders(spark, data, "customer_id"), read_table(spark, data, "stores")
    )


def calendar_profile(spark: SparkSession, data: str) -> DataFrame:
    """Profile each store's demand by weekday, day of month and month."""
    return seasonality.build_calendar_profile(
        compute_daily_totals(read_orders(spark, data))
    )


def holiday_effect(spark: SparkSession, data: str) -> DataFrame:
    """Measure each holiday's effect on each store's demand, relative to the same weekday in nearby weeks."""
    return seasonality.measure_holiday_effect(
        compute_daily_totals(read_orders(spark, data)), read_holidays(spark, data)
    )


def calendar_regression(spark: SparkSession, data: str) -> DataFrame:
    """Fit a small, interpretable regression per store with trend, weekend and holiday terms."""
    return fallbacks.fit_calendar_regression(
        compute_daily_totals(read_orders(spark, data)), read_holidays(spark, data)
    )


def store_demand_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Cluster stores into five groups by weekly demand profile, each of which could share a model."""
    return seasonality.cluster_stores_by_demand(
        select_countable_orders(read_orders(spark, data))
    )
