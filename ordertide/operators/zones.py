"""Demand by zone and region. Orders are pre-aggregated per store before the join with the stores table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    weekday,
)

from ordertide.functions.dates import week_ending
from ordertide.functions.numbers import coalesce_zero, approx_quantiles, to_decimal
from ordertide.functions.predicates import all_not_null
from ordertide.operators.series import (
    select_countable_orders,
    daily_series,
    day_range_window,
    sum_metrics,
)
from ordertide.settings import METRICS, ORDER_STATUS_CODES, STORE_KEYS, STORE_DAY_KEYS

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error below 1%.
SKETCH_BITS = 14


def join_store_zones(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``zone_id``, dropping rows whose store is missing from ``stores`` or has no zone."""
    return df.join(
        stores.filter(all_not_null("zone_id")).select(*STORE_KEYS, "zone_id"),
        "store_id",
    )


def weekly_demand_rollup(
    orders: DataFrame, stores: DataFrame, zones: DataFrame
) -> DataFrame:
    """Roll up weekly orders by zone, region and network, with year-over-year (52-week) growth.

    Orders with no matching zone or region go to the area "unknown", so every level sums to the same totals.
    """
    orders_with_week = select_countable_orders(orders, keys=()).withColumn(
        "period", week_ending("period")
    )
    areas = {
        "zone": col("zone_id").cast("string"),
        "region": col("region_name"),
        "all": lit("all"),
    }
    levels = [
        struct(lit(level).alias("level"), coalesce(area, lit("unknown")).alias("area"))
        for level, area in areas.items()
    ]
    return (
        daily_series(orders_with_week, STORE_KEYS, ORDER_STATUS_CODES)
        .join(stores, "store_id", "left")
        .join(zones, "zone_id", "left")
        .select(
            inline(array(*levels)),
            "period",
            *(coalesce_zero(metric).alias(metric) for metric in METRICS),
        )
        .groupBy("level", "area", "period")
        .agg(*sum_metrics())
        .withColumn(
            "total_last_year",
            F.max("total").over(day_range_window(["level", "area"], -364, -364)),
        )
        .withColumn(
            "growth", (col("total") - col("total_last_year")) / col("total_last_year")
        )
    )


def cancellation_spikes(
    series: DataFrame,
    stores: DataFrame,
    factor: int = 3,
    prior_days: int = 28,
    min_cancelled: int = 3,
    min_prior_total: int = 20,
) -> DataFrame:
    """Find days when a zone's cancellation rate exceeded ``factor`` times its rate over the previous ``prior_days``."""
    prior_window = day_range_window(["zone_id"], -prior_days, -1)
    # Cross-multiply to compare the two rates exactly.
    is_spike = to_decimal("cancelled") * to_decimal("prior_total") > to_decimal(
        factor * col("prior_cancelled")
    ) * to_decimal("total")
    return (
        join_store_zones(series, stores)
        .groupBy("zone_id", "period")
        .agg(
            F.sum("total").alias("total"),
            coalesce_zero(F.sum("cancelled")).alias("cancelled"),
            count("cancelled").alias("stores_affected"),
        )
        .select(
            "zone_id",
            "period",
            "total",
            "cancelled",
            F.sum("total").over(prior_window).alias("prior_total"),
            F.sum("cancelled").over(prior_window).alias("prior_cancelled"),
            (col("cancelled") / col("total")).alias("cancel_rate"),
            "stores_affected",
        )
        .filter(
            (col("cancelled") >= min_cancelled)
            & (col("prior_total") >= min_prior_total)
            & is_spike
        )
    )


def demand_quantiles(series: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the maximum and sketch-based approximate quantiles of daily store orders by zone and weekday."""
    return (
        join_store_zones(series, stores)
        .groupBy("zone_id", weekday("period").alias("weekday"))
        .agg(
            count("*").alias("store_days"),
            F.max("total").alias("max_total"),
            *approx_quantiles("total", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        )
    )


def active_customers(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate distinct customers per zone and week, and over the trailing three and seven weeks.

    One HyperLogLog sketch is built per store and week. Zones and trailing windows merge those sketches, so
    customer ids are never shuffled and orders are scanned only once.
    """

    def estimate_trailing_customers(weeks: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(
                day_range_window(["zone_id"], 7 - 7 * weeks, 0)
            )
        )

    store_sketches = (
        select_countable_orders(orders)
        .withColumn("period", week_ending("period"))
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            count("*").alias("total"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        join_store_zones(store_sketches, stores)
        .groupBy("zone_id", "period")
        .agg(F.sum("total").alias("total"), hll_union_agg("sketch").alias("sketch"))
        .select(
            "zone_id",
            "period",
            "total",
            hll_sketch_estimate("sketch").alias("customers"),
            estimate_trailing_customers(3).alias("customers_3_weeks"),
            estimate_trailing_customers(7).alias("customers_7_weeks"),
        )
    )
