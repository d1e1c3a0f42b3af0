"""Core forecasting pipeline shared by the daily and weekly jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, months_between, when

from ordertide.functions.dates import timestamp_ntz_literal
from ordertide.functions.numbers import error_metrics, coalesce_zero, round_forecast
from ordertide.operators import series_forests, shared_forests
from ordertide.operators.features import (
    Grain,
    Holidays,
    append_future_periods,
    unpivot_metrics,
    with_calendar_features,
    with_moving_averages,
)
from ordertide.operators.holdout import split_holdout
from ordertide.settings import DEFAULT_FOREST, FORECAST_COLUMNS, METRICS, ForestSettings


def split_history(
    series_df: DataFrame, keys: Sequence[str], settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Return one row per series, period and metric with its moving averages, label and holdout flag."""
    history_df = with_moving_averages(unpivot_metrics(series_df, keys), keys)
    return split_holdout(history_df, keys, settings).drop("series_rows", "holdout_rows")


def predict_series(
    series_df: DataFrame,
    holidays: Holidays,
    grain: Grain,
    keys: Sequence[str],
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit a forest per metric, and predict every historical and future period of each series.

    Returns one row per series, period and metric. Forests are fitted on the training split only and
    are never refitted to include the holdout.
    """
    features_df = with_calendar_features(
        append_future_periods(split_history(series_df, keys, settings), grain, keys),
        holidays,
        grain.calendar,
    )
    if not settings.shared:
        return series_forests.fit_and_score(features_df, keys, grain.features, settings)
    features = (*grain.features, shared_forests.SERIES_LEVEL)
    return shared_forests.fit_and_score(
        shared_forests.with_series_level(features_df, keys), keys, features, settings
    )


def pivot_predictions(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot the predictions into one column per metric, rounded to whole orders.

    The metrics are predicted independently, so delivered and cancelled may not sum to the total.
    """
    forecast_cols = [
        F.max(when(col("metric") == metric, round_forecast("prediction"))).alias(name)
        for metric, name in zip(METRICS, FORECAST_COLUMNS)
    ]
    return scored_df.groupBy(*keys).agg(*forecast_cols)


def build_forecast_table(
    scored_df: DataFrame, keys: Sequence[str], generated_at: datetime
) -> DataFrame:
    """Return one row per series and period, with the same ``generated_at`` on historical and future rows."""
    pivoted_df = pivot_predictions(scored_df, [*keys, "period", "is_future"])
    return pivoted_df.withColumn("generated_at", timestamp_ntz_literal(generated_at))


def filter_after_run_date(forecast_df: DataFrame, run_date: date) -> DataFrame:
    """Keep periods strictly after the run date. A series that ended six or more months ago returns no rows."""
    return forecast_df.filter(col("period") > run_date)


def backtest_horizon(
    series_df: DataFrame,
    holidays: Holidays,
    grain: Grain,
    cutoff: date,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Backtest a single series using data before ``cutoff``, and report the error by metric and lead month.

    Holdout error is a poor estimate of horizon error because future moving averages are unknown. This evaluates
    both imputation strategies, reported in ``future_means`` as "zero" or "recursive".
    """
    history_df = series_df.filter(col("period") < cutoff)
    zero_filled_df, recursive_df = (
        predict_series(
            history_df,
            holidays,
            grain,
            (),
            replace(settings, recursive=strategy == "recursive"),
        )
        .filter("is_future")
        .select(
            lit(strategy).alias("future_means"),
            "metric",
            "period",
            round_forecast("prediction").alias("forecast"),
        )
        for strategy in ("zero", "recursive")
    )
    lead_month = floor(months_between("period", lit(cutoff))).cast("int") + 1
    return (
        zero_filled_df.unionByName(recursive_df)
        .join(unpivot_metrics(series_df, ()), ["metric", "period"])
        .groupBy("future_means", "metric", lead_month.alias("lead_month"))
        .agg(
            count("*").alias("period_count"),
            avg(coalesce_zero("label")).alias("actual_mean"),
            *error_metrics(col("forecast") - coalesce_zero("label")),
        )
    )
