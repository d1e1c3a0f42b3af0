"""Recursive multi-step forecasting, where each day's features include the preceding predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    date_add,
    first,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from ordertide.operators.features import (
    DAILY,
    Grain,
    Holidays,
    Lookback,
    feature_array,
    explode_horizon,
    with_calendar_features,
)
from ordertide.operators.saved_forests import SavedForests, roll_series_forward


def forecast_recursively(
    labels_df: DataFrame,
    holidays: Holidays,
    model: SavedForests,
    lookbacks: Mapping[str, Lookback],
    keys: Sequence[str],
    whole: bool,
    grain: Grain = DAILY,
) -> DataFrame:
    """Return a ``prediction`` for every series, metric and horizon period, given the output of ``unpivot_metrics``.

    Days within a series must be predicted sequentially, but series are independent. Each series is therefore
    packed into one row with its latest values and its horizon's calendar features, and each task forecasts its
    series as a batch. This takes one shuffle instead of the nearly 200 that a Spark job per day would need.
    """
    series_keys = [*keys, "metric"]
    calendar_features = [name for name in model.features if name not in lookbacks]
    max_lag = max(lookback.farthest for lookback in lookbacks.values())
    history = sort_array(
        collect_list(struct("period", col("label").cast("double").alias("label")))
    )["label"]
    padded_history = concat(array_repeat(lit(None).cast("double"), max_lag), history)
    history_df = labels_df.groupBy(*series_keys).agg(
        F.max("period").alias("last_period"),
        F.slice(padded_history, -max_lag, max_lag).alias("recent"),
    )
    horizon_features = sort_array(
        collect_list(struct("period", feature_array(calendar_features).alias("cells")))
    )["cells"]
    packed_df = (
        with_calendar_features(
            explode_horizon(history_df, grain), holidays, calendar_features
        )
        .withColumn("recent", when(col("lead_days") == grain.step_days, col("recent")))
        .groupBy(*series_keys, "last_period")
        .agg(
            first("recent", ignorenulls=True).alias("recent"),
            horizon_features.alias("days"),
        )
    )
    return (
        roll_series_forward(model, packed_df, lookbacks, whole)
        .select(
            *series_keys,
            "last_period",
            posexplode("forecasts").alias("step", "prediction"),
        )
        .withColumn("lead_days", (col("step") + 1) * grain.step_days)
        .select(
            *series_keys,
            date_add("last_period", "lead_days").alias("period"),
            "lead_days",
            "prediction",
        )
    )
