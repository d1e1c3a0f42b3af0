"""Lightweight fallback models for when a forest is too expensive, too hard to interpret, or lacks training history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    get,
    greatest,
    grouping,
    lit,
    median,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    weekday,
)

from ordertide.functions.dates import is_weekend
from ordertide.functions.numbers import coalesce_zero
from ordertide.operators.features import DAILY, Holidays, flag_holidays, explode_horizon
from ordertide.operators.joins import lookup_join
from ordertide.operators.seasonality import WEEKDAYS, count_orders_by_weekday
from ordertide.operators.series import select_countable_orders, series_window
from ordertide.session import materialize
from ordertide.settings import STORE_KEYS, STORE_DAY_KEYS


def fit_calendar_regression(
    totals_df: DataFrame, holidays: Holidays, l2_penalty: float = 1.0
) -> DataFrame:
    """Fit a per-store ridge regression of gap-free daily totals on elapsed years, weekend and holiday.

    A single aggregation computes the centred cross-products, and the 3x3 normal equations are solved by
    Cramer's rule. The L2 penalty, which excludes the intercept, keeps the system non-singular for every store.
    """
    regressors = {
        "yearly_trend": (row_number().over(series_window()) - 1) / 365,
        "weekend_effect": is_weekend("period"),
        "holiday_effect": col("is_holiday").cast("int"),
    }
    variables = [*regressors, "total"]

    def cross_product(a: str, b: str) -> Column:
        return col("_by_".join(sorted([a, b]))) * col("day_count")

    moments_df = (
        flag_holidays(totals_df, holidays)
        .withColumns(regressors)
        .groupBy(*STORE_KEYS)
        .agg(
            count("*").alias("day_count"),
            *(avg(name).alias(f"mean_{name}") for name in variables),
            *(
                covar_pop(a, b).alias(f"{a}_by_{b}")
                for a in variables
                for b in variables
                if a <= b
            ),
        )
    )
    normal_matrix = {
        a: [cross_product(a, b) + (l2_penalty if a == b else 0) for b in regressors]
        for a in regressors
    }
    rhs = [cross_product(name, "total") for name in regressors]
    coefficients_df = moments_df.withColumn(
        "determinant", _determinant(*normal_matrix.values())
    ).withColumns(
        {
            name: _determinant(*{**normal_matrix, name: rhs}.values())
            / col("determinant")
            for name in regressors
        }
    )
    intercept = col("mean_total") - sum(
        col(name) * col(f"mean_{name}") for name in regressors
    )
    explained_ss = sum(
        col(name) * (cross_product(name, "total") + l2_penalty * col(name))
        for name in regressors
    )
    rmse = sqrt(
        greatest(cross_product("total", "total") - explained_ss, lit(0.0))
        / col("day_count")
    )
    return coefficients_df.select(
        *STORE_KEYS,
        "day_count",
        intercept.alias("intercept"),
        *regressors,
        rmse.alias("rmse"),
    )


def _determinant(a: list[Column], b: list[Column], c: list[Column]) -> Column:
    return sum(a[i] * (b[i - 2] * c[i - 1] - b[i - 1] * c[i - 2]) for i in range(3))


def smoothing_forecast(
    totals_df: DataFrame,
    level_gain: float = 0.1,
    trend_gain: float = 0.01,
    season_gain: float = 0.1,
    damping: float = 0.9,
    min_days: int = 14,
) -> DataFrame:
    """Forecast six months per store using exponential smoothing with a damped trend and weekly seasonality.

    The first week initializes the level and seasonal terms. The remaining days are processed sequentially in
    the JVM, with the seven seasonal terms stored as a queue whose head is the next day's term. Each store's
    collected array has one element per calendar day, so its size is independent of order volume.
    """

    def build_state(level: Column, trend: Column, seasonals: list[Column]) -> Column:
        return struct(
            level.alias("level"),
            trend.alias("trend"),
            array(*seasonals).alias("seasons"),
        )

    def update_state(state: Column, total: Column) -> Column:
        predicted_level = state["level"] + damping * state["trend"]
        seasonal = state["seasons"][0]
        error = total - (predicted_level + seasonal)
        seasonals = [
            *(state["seasons"][day] for day in WEEKDAYS[1:]),
            seasonal + season_gain * error,
        ]
        return build_state(
            predicted_level + level_gain * error,
            damping * state["trend"] + trend_gain * error,
            seasonals,
        )

    first_week = [get("totals", day).cast("double") for day in WEEKDAYS]
    initial_state = build_state(
        col("first_mean"), lit(0.0), [total - col("first_mean") for total in first_week]
    )
    fitted_df = (
        totals_df.groupBy(*STORE_KEYS)
        .agg(
            F.max("period").alias("last_period"),
            sort_array(collect_list(struct("period", "total")))["total"].alias(
                "totals"
            ),
        )
        .filter(size("totals") >= min_days)
        .withColumn("first_mean", sum(first_week) / 7)
        .withColumn(
            "state",
            aggregate(
                F.slice("totals", 8, size("totals")), initial_state, update_state
            ),
        )
        .select(*STORE_KEYS, "last_period", "state")
    )
    lead_days = col("lead_days")
    trend = (
        col("state.trend") * damping * (1 - F.pow(damping, lead_days)) / (1 - damping)
    )
    forecast = col("state.level") + trend + get("state.seasons", (lead_days - 1) % 7)
    return explode_horizon(fitted_df, DAILY).select(
        *STORE_DAY_KEYS, greatest(forecast, lit(0.0)).alias("total_forecast")
    )


def new_store_forecast(
    orders_df: DataFrame,
    stores_df: DataFrame,
    last_day: date,
    new_weeks: int = 4,
    peer_weeks: int = 8,
) -> DataFrame:
    """Forecast stores that opened in the ``new_weeks`` weeks up to ``last_day``, or have not opened yet.

    Each weekday's forecast is the median daily order volume of established stores in the same category over the
    last ``peer_weeks`` weeks, falling back to all established stores if the category has none. Spark's exact
    median stores one count per distinct value and merges them across tasks, so its state stays small for any
    category size.
    """
    first_day = last_day - timedelta(7 * peer_weeks - 1)
    start, end = (
        lit(day).cast("timestamp_ntz") for day in (first_day, last_day + timedelta(1))
    )
    recent_orders_df = select_countable_orders(
        orders_df.filter((col("ordered_at") >= start) & (col("ordered_at") < end))
    )
    weekday_medians = array(
        *(median(get("by_weekday", day)) / peer_weeks for day in WEEKDAYS)
    )
    profiles_df = materialize(
        count_orders_by_weekday(recent_orders_df)
        .join(stores_df.filter(col("opened_on") < first_day), "store_id")
        .rollup("category")
        .agg(
            (grouping("category") == 1).alias("is_everyone"),
            struct(count("*").alias("count"), weekday_medians.alias("levels")).alias(
                "peers"
            ),
        )
    )
    global_profile = profiles_df.filter("is_everyone").select("peers").scalar()
    is_new = col("opened_on") > last_day - timedelta(7 * new_weeks)
    new_stores_df = lookup_join(
        stores_df.filter(is_new), profiles_df, ["category"], "left"
    ).withColumns(
        {"peers": coalesce("peers", global_profile), "last_period": lit(last_day)}
    )
    return (
        explode_horizon(new_stores_df, DAILY)
        .filter(col("period") >= col("opened_on"))
        .select(
            *STORE_DAY_KEYS,
            coalesce_zero("peers.count").alias("peer_count"),
            get("peers.levels", weekday("period")).alias("total_forecast"),
        )
    )
