"""Generate forecasts, intervals and explanations from a saved daily model without retraining.

The model is read from the data directory's ``forest_nodes`` table, unless ``model`` points to the output of
``train_and_save_forests``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, sqrt

from ordertide.operators import features
from ordertide.operators.features import DAILY, MOVING_AVERAGE_WINDOWS, Lookback
from ordertide.operators.forecasting import pivot_predictions, build_forecast_table
from ordertide.operators.recursion import forecast_recursively
from ordertide.operators.saved_forests import SavedForests, load_forests
from ordertide.operators.series import daily_series
from ordertide.plans.snapshot import GENERATED_AT
from ordertide.plans.training import read_saved_forests
from ordertide.session import new_scratch_path
from ordertide.settings import METRICS, STORE_KEYS, STORE_DAY_KEYS
from ordertide.sources.inputs import read_holidays, read_summary, read_table
from ordertide.sources.plain_tables import publish

# Feature groups whose contributions are summed when explaining a prediction.
CONTRIBUTION_GROUPS = {
    "from_week": ("weekday", "is_weekend"),
    "from_date": ("day_of_month", "month", "year"),
    "from_holiday": ("is_holiday",),
    "from_means": tuple(MOVING_AVERAGE_WINDOWS),
}


def _load(
    spark: SparkSession, data: str, model: str | None, metrics: Sequence[str] = METRICS
) -> SavedForests:
    nodes = (
        read_saved_forests(spark, model)
        if model
        else read_table(spark, data, "forest_nodes")
    )
    return load_forests(nodes, DAILY.features, metrics)


def _load_labels(
    spark: SparkSession, data: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    return features.unpivot_metrics(
        daily_series(read_summary(spark, data)), STORE_KEYS, metrics
    )


def _load_training_matrix(
    spark: SparkSession, data: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    return features.training_matrix(
        _load_labels(spark, data, metrics), read_holidays(spark, data), DAILY
    )


def forecast_with_saved_forest(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    model: str | None = None,
    generated_at: datetime = GENERATED_AT,
) -> DataFrame:
    """Publish each reporting store's fitted history and six-month forecast from the saved model."""
    output = output or new_scratch_path(spark, "saved-forest")
    periods = features.append_future_periods(
        features.with_moving_averages(_load_labels(spark, data)), DAILY
    )
    matrix = features.with_calendar_features(
        periods, read_holidays(spark, data), DAILY.calendar
    )
    scored = _load(spark, data, model).score(matrix)
    return publish(
        build_forecast_table(scored, STORE_KEYS, generated_at), f"{output}/forecast"
    )


def saved_forest_intervals(
    spark: SparkSession, data: str, model: str | None = None
) -> DataFrame:
    """Score all store history with the saved model, adding 95% intervals across trees and per-series RMSE."""
    squared_error = F.pow(col("prediction") - col("label"), 2)
    return (
        _load(spark, data, model)
        .score(_load_training_matrix(spark, data))
        .select(
            *STORE_DAY_KEYS,
            "metric",
            col("label").alias("actual"),
            "prediction",
            "lower_bound",
            "upper_bound",
            sqrt(
                avg(squared_error).over(Window.partitionBy(*STORE_KEYS, "metric"))
            ).alias("series_rmse"),
        )
    )


def saved_forest_contributions(
    spark: SparkSession, data: str, model: str | None = None
) -> DataFrame:
    """Decompose each day's predicted total into a base value and weekday, date, holiday and recent-demand contributions."""
    history = _load_training_matrix(spark, data, ["total"])
    contributions = {
        group: sum(get("credits", DAILY.features.index(name)) for name in feature_names)
        for group, feature_names in CONTRIBUTION_GROUPS.items()
    }
    explained = (
        _load(spark, data, model, ["total"]).explain(history).withColumns(contributions)
    )
    prediction = sum(map(col, CONTRIBUTION_GROUPS), col("base_value"))
    return explained.select(
        *STORE_DAY_KEYS,
        "base_value",
        *CONTRIBUTION_GROUPS,
        prediction.alias("prediction"),
    )


def recursive_forecast(
    spark: SparkSession, data: str, model: str | None = None
) -> DataFrame:
    """Forecast six months per reporting store, feeding each day's prediction into the next day's moving averages."""
    labels = _load_labels(spark, data)
    lookbacks = {
        name: Lookback(window_size)
        for name, window_size in MOVING_AVERAGE_WINDOWS.items()
    }
    forests = _load(spark, data, model)
    holidays = read_holidays(spark, data)
    return pivot_predictions(
        forecast_recursively(
            labels, holidays, forests, lookbacks, STORE_KEYS, whole=True
        ),
        STORE_DAY_KEYS,
    )
