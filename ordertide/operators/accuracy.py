"""Forecast accuracy evaluation against actuals.

Orders are always aggregated per store and day before being joined to forecasts, so high-volume stores cause no skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    datediff,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    percentile,
    struct,
    try_divide,
    weekday,
    when,
)

from ordertide.functions.dates import timestamp_to_date
from ordertide.functions.numbers import error_metrics, coalesce_zero, rmse
from ordertide.operators.series import series_window
from ordertide.settings import METRICS, STORE_KEYS, STORE_DAY_KEYS


def with_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left join actuals to forecasts by store and day. Orders before the first forecast period are never aggregated."""
    first_period = forecasts.agg(F.min("period")).scalar()
    return forecasts.join(
        actuals.filter(col("period") >= first_period), list(STORE_DAY_KEYS), "left"
    )


def accuracy_by_store(
    forecasts: DataFrame, actuals: DataFrame, cutoff_date: date
) -> DataFrame:
    """Compute forecast error per store and metric through ``cutoff_date``. Days without orders count as 0."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col(f"{metric}_forecast").alias("forecast"),
            actual.alias("actual"),
        )
        for metric, actual in ((metric, coalesce_zero(metric)) for metric in METRICS)
    ]
    error = col("forecast") - col("actual")
    return (
        with_actuals(forecasts.filter(col("period") <= cutoff_date), actuals)
        .select(*STORE_KEYS, inline(array(*metric_structs)))
        .groupBy(*STORE_KEYS, "metric")
        .agg(
            count("*").alias("day_count"),
            F.sum("forecast").alias("forecast_sum"),
            F.sum("actual").alias("actual_sum"),
            *error_metrics(error),
            try_divide(F.sum(F.abs(error)), F.sum("actual")).alias("wape"),
        )
    )


def error_by_lead_time(
    runs: DataFrame, actuals: DataFrame, cutoff_date: date
) -> DataFrame:
    """Compute the forecast error of ``total`` per run and lead time in weeks."""
    lead_days = datediff("period", timestamp_to_date("generated_at"))
    return (
        with_actuals(
            runs.filter((lead_days > 0) & (col("period") <= cutoff_date)), actuals
        )
        .groupBy("generated_at", ceil(lead_days / 7).cast("int").alias("lead_week"))
        .agg(
            count("*").alias("forecast_count"),
            F.sum(coalesce_zero("total")).alias("actual_sum"),
            *error_metrics(col("total_forecast") - coalesce_zero("total")),
        )
    )


def calibrate_prediction_intervals(
    forecasts: DataFrame,
    actuals: DataFrame,
    cutoff_date: date,
    level: float = 0.95,
    min_errors: int = 40,
) -> DataFrame:
    """Compute prediction intervals for forecasts after ``cutoff_date`` from percentiles of each store's past errors.

    Unlike the spread across trees, these reflect observed errors. Bounds are null with fewer than ``min_errors`` errors.
    """
    store_window = Window.partitionBy(*STORE_KEYS)
    is_past = col("period") <= cutoff_date
    error = when(is_past, coalesce_zero("total") - col("total_forecast"))

    def interval_bound(tail_index: int) -> Column:
        bound = col("total_forecast") + get("tails", tail_index)
        return when(col("error_count") >= min_errors, greatest(bound, lit(0.0)))

    return (
        with_actuals(forecasts, actuals)
        .withColumns(
            {
                "error_count": count(error).over(store_window),
                "tails": percentile(error, [(1 - level) / 2, (1 + level) / 2]).over(
                    store_window
                ),
            }
        )
        .filter(~is_past)
        .withColumns(
            {"lower_bound": interval_bound(0), "upper_bound": interval_bound(1)}
        )
        .select(
            *STORE_DAY_KEYS,
            "total_forecast",
            "error_count",
            "lower_bound",
            "upper_bound",
        )
    )


def backtest_baselines(totals: DataFrame, lead_weeks: int = 4) -> DataFrame:
    """Backtest two naive baselines on gap-free totals, using each Monday that ends a full week as a forecast origin.

    The seasonal baseline repeats that week and the flat baseline repeats its mean. Each day gets its forecasts
    through window functions, which avoids joining origins to forecast days.
    """
    daily_window = series_window()
    trailing_week = daily_window.rowsBetween(-6, 0)
    is_origin = (weekday("period") == 0) & (count("*").over(trailing_week) == 7)
    forecasts = [
        struct(
            lit(week).alias("lead_week"),
            lag("total", 7 * week).over(daily_window).alias("seasonal"),
            lag("latest_origin_mean", 7 * (week - 1)).over(daily_window).alias("flat"),
        )
        for week in range(1, lead_weeks + 1)
    ]
    return (
        totals.withColumn(
            "origin_mean", when(is_origin, avg("total").over(trailing_week))
        )
        .withColumn(
            "latest_origin_mean",
            F.max("origin_mean").over(daily_window.rowsBetween(-7, -1)),
        )
        .withColumn("forecasts", array(*forecasts))
        .select(*STORE_KEYS, "total", inline("forecasts"))
        .filter(col("flat").isNotNull())
        .groupBy(*STORE_KEYS, "lead_week")
        .agg(
            count("*").alias("forecast_count"),
            *(
                rmse(col(name) - col("total")).alias(f"{name}_rmse")
                for name in ("seasonal", "flat")
            ),
        )
    )


def measure_demand_drift(
    totals: DataFrame, recent_from: date, min_days: int = 28
) -> DataFrame:
    """Compute each store's Kolmogorov-Smirnov ``distance`` between daily totals before and since ``recent_from``."""
    is_recent = col("period") >= recent_from
    cumulative_window = Window.partitionBy(*STORE_KEYS).orderBy("total")
    store_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    samples = ("earlier", "recent")
    earlier_cdf, recent_cdf = (
        try_divide(F.sum(s).over(cumulative_window), F.sum(s).over(store_window))
        for s in samples
    )
    return (
        totals.groupBy(*STORE_KEYS, "total")
        .agg(count_if(~is_recent).alias("earlier"), count_if(is_recent).alias("recent"))
        .withColumn("difference", F.abs(earlier_cdf - recent_cdf))
        .groupBy(*STORE_KEYS)
        .agg(
            *(F.sum(sample).alias(f"{sample}_days") for sample in samples),
            *(
                try_divide(F.sum(col(sample) * col("total")), F.sum(sample)).alias(
                    f"{sample}_mean"
                )
                for sample in samples
            ),
            F.max("difference").alias("distance"),
        )
        .filter(least("earlier_days", "recent_days") >= min_days)
    )
