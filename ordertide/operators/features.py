"""Feature engineering: calendar fields, holidays, moving averages, lags and forecast horizon rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    col,
    date_add,
    datediff,
    dayofmonth,
    explode,
    format_string,
    inline,
    lag,
    lead,
    lit,
    raise_error,
    sequence,
    struct,
    when,
)

from ordertide.functions.dates import CALENDAR_FIELDS
from ordertide.functions.numbers import coalesce_zero
from ordertide.operators.series import daily_series, series_window, weekly_series
from ordertide.session import repartition_for_compute
from ordertide.settings import METRICS, STORE_KEYS, StatusCodes

# A DataFrame with a ``holiday_date`` column, or (month, day) pairs for holidays that recur every year.
Holidays = DataFrame | Sequence[tuple[int, int]]

# Moving average feature names and their trailing window sizes in rows.
MOVING_AVERAGE_WINDOWS = {"ma_3": 3, "ma_7": 7}


@dataclass(frozen=True)
class Grain:
    """A time granularity: its period length, series builder, calendar features and forecast horizon."""

    step_days: int
    series: Callable[[DataFrame, Sequence[str], StatusCodes], DataFrame]
    calendar: tuple[str, ...]
    horizon_months: int = 0
    horizon_weeks: int = 0

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.calendar, *MOVING_AVERAGE_WINDOWS)

    def horizon_end(self, last_period: Column | str) -> Column:
        """Return the last date of the forecast horizon, clamped to month end if the final month is too short."""
        return date_add(
            add_months(last_period, self.horizon_months), 7 * self.horizon_weeks
        )


DAILY = Grain(
    1,
    daily_series,
    ("weekday", "is_weekend", "day_of_month", "month", "year", "is_holiday"),
    horizon_months=6,
)
WEEKLY = Grain(
    7,
    weekly_series,
    ("year", "iso_week", "weekday", "is_weekend", "is_holiday"),
    horizon_weeks=26,
)


class Lookback(NamedTuple):
    """A window to average over, from ``farthest`` to ``nearest`` rows before the current row."""

    farthest: int
    nearest: int = 1


# Daily features without target leakage: none depends on the order count of the current or a later day.
LAGGED_CALENDAR_FEATURES = ("weekday", "day_of_month", "month", "is_holiday")
LOOKBACKS = {
    **{f"lag_{days}": Lookback(days, days) for days in (1, 7, 14)},
    **{f"prior_mean_{days}": Lookback(days) for days in (3, 7, 28)},
}
LAGGED_FEATURES = (*LAGGED_CALENDAR_FEATURES, *LOOKBACKS)


def flag_holidays(df: DataFrame, holidays: Holidays) -> DataFrame:
    """Add an ``is_holiday`` column. Duplicate dates in the calendar do not duplicate rows.

    If the calendar has ``covered_from`` and ``covered_through`` columns, a period outside that range raises an error.
    """
    if not isinstance(holidays, DataFrame):
        month_and_day = 100 * F.month("period") + dayofmonth("period")
        return df.withColumn(
            "is_holiday",
            month_and_day.isin([100 * month + day for month, day in holidays]),
        )
    # There are at most 366 distinct dates per year regardless of calendar size, so they are safe to broadcast.
    holiday_dates_df = broadcast(holidays.select("holiday_date").distinct())
    is_holiday = col("holiday_date").isNotNull()
    if "covered_from" in holidays.columns:
        first, last = holidays.agg(
            F.min("covered_from"), F.max("covered_through")
        ).first()
        message = f"the holiday calendar covers {first} to {last}, but not %s; give a calendar table that does"
        coverage_error = raise_error(
            format_string(message, col("period").cast("string"))
        )
        is_holiday = when(
            ~col("period").between(first, last), coverage_error
        ).otherwise(is_holiday)
    joined_df = df.join(holiday_dates_df, col("period") == col("holiday_date"), "left")
    return joined_df.withColumn("is_holiday", is_holiday).drop("holiday_date")


def with_calendar_features(
    df: DataFrame, holidays: Holidays, feature_names: Sequence[str]
) -> DataFrame:
    """Add the named calendar features of ``period`` in the given order. The names may include ``is_holiday``."""
    calendar_cols = {
        name: CALENDAR_FIELDS[name]("period")
        for name in feature_names
        if name != "is_holiday"
    }
    return (
        flag_holidays(df, holidays)
        .withColumns(calendar_cols)
        .select(*df.columns, *feature_names)
    )


def moving_averages(value_col: str, keys: Sequence[str]) -> dict[str, Column]:
    """Return trailing moving averages that ignore nulls. Windows are measured in rows, not days.

    The windows include the current row, which leaks the label into the features and makes the holdout error
    optimistic. ``with_lagged_features`` is the leak-free alternative.
    """
    return {
        name: avg(value_col).over(series_window(keys).rowsBetween(1 - size, 0))
        for name, size in MOVING_AVERAGE_WINDOWS.items()
    }


def build_feature_table(
    series_df: DataFrame,
    holidays: Holidays,
    grain: Grain,
    keys: Sequence[str] = STORE_KEYS,
) -> DataFrame:
    """Return the series in wide format with calendar features and each metric's moving averages."""
    average_cols = {
        f"{metric}_{name}": average
        for metric in METRICS
        for name, average in moving_averages(metric, keys).items()
    }
    return with_calendar_features(series_df, holidays, grain.calendar).withColumns(
        average_cols
    )


def unpivot_metrics(
    series_df: DataFrame,
    keys: Sequence[str] = STORE_KEYS,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Unpivot to one row per series, period and ``metric``, with the metric's value as ``label``.

    Feature generation, the holdout split, horizon expansion and the models all operate within a series and metric,
    so this is the only shuffle between a series and its predictions. A single series (no keys) is partitioned by
    metric instead.
    """
    metric_structs = (
        struct(lit(metric).alias("metric"), col(metric).alias("label"))
        for metric in metrics
    )
    columns = [*keys, "period", inline(array(*metric_structs))]
    return (
        repartition_for_compute(series_df, *keys).select(columns)
        if keys
        else repartition_for_compute(series_df.select(columns), "metric")
    )


def with_moving_averages(
    labels_df: DataFrame, keys: Sequence[str] = STORE_KEYS
) -> DataFrame:
    """Add moving averages to the output of ``unpivot_metrics``. Nulls are filled with 0 only after averaging."""
    average_cols = moving_averages("label", [*keys, "metric"])
    filled_cols = (
        coalesce_zero(value).alias(name)
        for name, value in {**average_cols, "label": "label"}.items()
    )
    return labels_df.select(*keys, "period", "metric", *filled_cols)


def training_matrix(
    labels_df: DataFrame,
    holidays: Holidays,
    grain: Grain,
    keys: Sequence[str] = STORE_KEYS,
) -> DataFrame:
    """Add all features to the output of ``unpivot_metrics``, in model input order. The result has no nulls."""
    features_df = with_calendar_features(
        with_moving_averages(labels_df, keys), holidays, grain.calendar
    )
    return features_df.select(*keys, "period", "metric", *grain.features, "label")


def get_last_periods(
    series_df: DataFrame, keys: Sequence[str] = STORE_KEYS
) -> DataFrame:
    """Return each series' ``last_period``, which is its forecast origin."""
    return series_df.groupBy(*keys).agg(F.max("period").alias("last_period"))


def explode_horizon(df: DataFrame, grain: Grain) -> DataFrame:
    """Explode each row into one row per forecast ``period`` after its ``last_period``."""
    day_offsets = sequence(
        lit(grain.step_days),
        datediff(grain.horizon_end("last_period"), "last_period"),
        lit(grain.step_days),
    )
    exploded_df = df.withColumn("lead_days", explode(day_offsets))
    return exploded_df.withColumn("period", date_add("last_period", "lead_days"))


def build_horizon_features(
    series_df: DataFrame,
    holidays: Holidays,
    grain: Grain,
    keys: Sequence[str] = STORE_KEYS,
) -> DataFrame:
    """Return only future periods, with calendar features and moving averages set to 0 as in ``append_future_periods``."""
    future_df = explode_horizon(get_last_periods(series_df, keys), grain).select(
        *keys, "period", "last_period"
    )
    return with_calendar_features(future_df, holidays, grain.calendar).withColumns(
        {name: lit(0.0) for name in MOVING_AVERAGE_WINDOWS}
    )


def append_future_periods(
    history_df: DataFrame, grain: Grain, keys: Sequence[str] = STORE_KEYS
) -> DataFrame:
    """Append the horizon's rows, flagged ``is_future``, by exploding the last row of each series and metric.

    Their moving averages are set to 0 and their other values are null. A forest interprets the zeros as very low
    demand, which biases forecasts downward; recursive forecasts feed their own predictions back instead.
    """
    series_keys = [*keys, "metric"]
    is_last = lead("period").over(series_window(series_keys)).isNull()
    is_future = col("lead_days") > 0
    future_defaults = {
        name: 0.0 if name in MOVING_AVERAGE_WINDOWS else None
        for name in history_df.columns
        if name not in (*series_keys, "period")
    }
    return (
        history_df.withColumn(
            "reach",
            when(is_last, datediff(grain.horizon_end("period"), "period")).otherwise(0),
        )
        .withColumn(
            "lead_days", explode(sequence(lit(0), "reach", lit(grain.step_days)))
        )
        .select(
            *series_keys,
            date_add("period", "lead_days").alias("period"),
            is_future.alias("is_future"),
            *(
                when(is_future, value).otherwise(col(name)).alias(name)
                for name, value in future_defaults.items()
            ),
        )
    )


def with_lagged_features(totals_df: DataFrame, holidays: Holidays) -> DataFrame:
    """Add leak-free features to gap-free daily store totals. A lookback entirely before a store's first day is null."""
    window = series_window()
    return with_calendar_features(
        totals_df, holidays, LAGGED_CALENDAR_FEATURES
    ).withColumns(
        {
            name: (
                lag("total", farthest).over(window)
                if farthest == nearest
                else avg("total").over(window.rowsBetween(-farthest, -nearest))
            )
            for name, (farthest, nearest) in LOOKBACKS.items()
        }
    )


def feature_array(feature_names: Sequence[str]) -> Column:
    """Combine the named features into an array of doubles. Booleans are cast to 0 or 1."""
    return array(*(col(name).cast("double") for name in feature_names))
