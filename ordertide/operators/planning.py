"""Reconciliation, allocation and rollups of published forecasts for planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    inline,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
)

from ordertide.functions.dates import timestamp_to_date, month_start, week_ending
from ordertide.functions.numbers import divide_half_even, floor_divide, to_decimal
from ordertide.functions.predicates import all_not_null
from ordertide.operators.joins import lookup_join
from ordertide.operators.selection import narrow_to_position
from ordertide.operators.series import select_countable_orders
from ordertide.session import materialize
from ordertide.settings import FORECAST_COLUMNS, STORE_KEYS, STORE_DAY_KEYS

# Bit shifts for radix selection on store IDs, so that no pass ranks more than about four million values.
_ID_SHIFTS = (42, 21, 0)


def reconcile_metrics(forecasts_df: DataFrame) -> DataFrame:
    """Rescale delivered and cancelled so that they sum to the total. ``mismatch`` is the original difference."""
    total, delivered, cancelled = map(col, FORECAST_COLUMNS)
    component_sum = to_decimal(delivered) + to_decimal(cancelled)
    rescaled = when(
        component_sum > 0,
        divide_half_even(to_decimal(total) * to_decimal(cancelled), component_sum),
    ).otherwise(0)
    return forecasts_df.withColumn("rescaled", rescaled).select(
        *STORE_DAY_KEYS,
        total,
        (total - col("rescaled")).alias("delivered_forecast"),
        col("rescaled").alias("cancelled_forecast"),
        (total - delivered - cancelled).alias("mismatch"),
    )


def compute_store_weights(
    orders_df: DataFrame, archive_df: DataFrame, lookback_days: int
) -> DataFrame:
    """Compute each store's ``weight``: its countable orders in the ``lookback_days`` before the latest run date."""
    run_date = archive_df.agg(F.max(timestamp_to_date("generated_at"))).first()[0]
    start, end = (
        date_sub(lit(run_date), offset).cast("timestamp_ntz")
        for offset in (lookback_days, 0)
    )
    recent_df = orders_df.filter(
        (col("ordered_at") >= start) & (col("ordered_at") < end)
    )
    return (
        select_countable_orders(recent_df)
        .groupBy(*STORE_KEYS)
        .agg(count("*").alias("weight"))
    )


def allocate_to_stores(network_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Allocate each period's ``network_forecast`` to stores as integers, using the largest remainder method.

    Every store gets the floor of its quota. The remaining orders go to the largest remainders, with ties broken
    by lowest store ID. Ranking all stores for a day would put them in a single task, so stores of equal weight
    are ranked as one group and only those tied at the cutoff are ranked by ID. The number of groups is small:
    n orders yield at most sqrt(2n) distinct weights.
    """
    weights_df = materialize(weights_df)
    weight_groups_df = weights_df.groupBy("weight").agg(count("*").alias("stores"))
    weight_sum = lit(weights_df.agg(F.sum("weight")).first()[0]).cast("long")
    # The network forecast has one row per calendar day, so it is small enough to pass as a scalar subquery.
    daily_forecasts = materialize(
        network_df.agg(collect_list(struct("period", "network_forecast")).alias("days"))
    ).scalar()

    def with_quotas(df: DataFrame) -> DataFrame:
        numerator = to_decimal("network_forecast") * to_decimal("weight")
        return (
            df.withColumn("days", daily_forecasts)
            .select(*df.columns, inline("days"))
            .withColumn("rounded_down", floor_divide(numerator, weight_sum))
            .withColumn("priority", -pmod(numerator, weight_sum).cast("long"))
        )

    base_allocated = F.sum(col("rounded_down") * col("stores")).over(
        Window.partitionBy("period")
    )
    group_quotas_df = with_quotas(weight_groups_df).withColumns(
        {"position": col("network_forecast") - base_allocated, "weight": col("stores")}
    )
    # ``cutoff_df`` identifies the last store to get an extra order, refined on each pass. It has at most one row per day.
    cutoff_df = narrow_to_position(group_quotas_df, ["period"], "priority")
    rank_cols = ["priority"]
    id_prefixes = {f"id_{shift}": shiftright("store_id", shift) for shift in _ID_SHIFTS}
    cutoff_groups_df = (
        with_quotas(weight_groups_df)
        .join(broadcast(cutoff_df), ["period", "priority"])
        .select("period", "priority", "weight")
    )
    candidates_df = materialize(
        lookup_join(weights_df, materialize(cutoff_groups_df), ["weight"])
    ).withColumns(id_prefixes)
    for prefix_col in id_prefixes:
        tied_df = candidates_df.join(
            broadcast(cutoff_df), ["period", *rank_cols]
        ).withColumn("weight", lit(1))
        cutoff_df = narrow_to_position(tied_df, ["period", *rank_cols], prefix_col)
        rank_cols = [*rank_cols, prefix_col]

    cutoff_rank_df = cutoff_df.select("period", struct(*rank_cols).alias("last_served"))
    extra_order = when(struct(*rank_cols) <= col("last_served"), 1).otherwise(0)
    store_quotas_df = with_quotas(weights_df).withColumns(id_prefixes)
    return store_quotas_df.join(broadcast(cutoff_rank_df), "period", "left").select(
        *STORE_DAY_KEYS,
        "weight",
        "network_forecast",
        (col("rounded_down") + extra_order).alias("allocated"),
    )


def aggregate_by_zone_month(
    run_df: DataFrame, stores_df: DataFrame, zones_df: DataFrame
) -> DataFrame:
    """Sum one run's forecasts by zone and month, and find each month's peak day (the earliest on ties)."""
    sum_exprs = [F.sum(name).alias(name) for name in FORECAST_COLUMNS]
    # Counting each store only on its first day of the month gives a distinct count without a second pass.
    is_first_in_month = (
        row_number().over(
            Window.partitionBy(*STORE_KEYS, "month_start").orderBy("period")
        )
        == 1
    )
    peak = F.min(
        struct((-col("total_forecast")).alias("rank"), "period", "total_forecast")
    )
    return (
        run_df.withColumn("month_start", month_start("period"))
        .join(stores_df.filter(all_not_null("zone_id")), "store_id")
        .withColumn("opens_month", is_first_in_month)
        .groupBy("zone_id", "month_start", "period")
        .agg(count_if("opens_month").alias("store_count"), *sum_exprs)
        .groupBy("zone_id", "month_start")
        .agg(F.sum("store_count").alias("store_count"), *sum_exprs, peak.alias("peak"))
        .join(zones_df, "zone_id", "left")
        .select(
            "zone_id",
            "month_start",
            "region_name",
            "store_count",
            *FORECAST_COLUMNS,
            col("peak.period").alias("peak_day"),
            col("peak.total_forecast").alias("peak_total"),
        )
    )


def compare_grains(daily_df: DataFrame, weekly_df: DataFrame) -> DataFrame:
    """Roll up a daily forecast to weeks and compare it with the weekly forecast of the same series.

    Totals are excluded: the daily total covers every status, the weekly total only delivered and cancelled.
    """
    metric_names = {
        "delivered_forecast": "delivered",
        "cancelled_forecast": "cancelled",
    }
    combined_df = daily_df.withColumn("is_weekly", lit(False)).unionByName(
        weekly_df.withColumn("is_weekly", lit(True))
    )
    is_weekly = col("is_weekly")
    forecast = col("forecast")
    return (
        combined_df.withColumnsRenamed(metric_names)
        .unpivot(
            ["period", "is_weekly"], list(metric_names.values()), "metric", "forecast"
        )
        .groupBy(week_ending("period").alias("period"), "metric")
        .agg(
            count_if(~is_weekly).cast("int").alias("day_count"),
            bool_or(is_weekly).alias("in_weekly"),
            F.sum(when(~is_weekly, forecast)).alias("daily_sum"),
            F.sum(when(is_weekly, forecast)).alias("weekly_forecast"),
        )
        .withColumn("gap", col("daily_sum") - col("weekly_forecast"))
    )
