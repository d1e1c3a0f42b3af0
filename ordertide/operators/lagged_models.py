"""Leakage-free models of daily store totals, with out-of-time evaluation.

The output of ``with_lagged_features`` is scanned several times, so callers should materialize it first.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, rint, when

from ordertide.functions.dates import month_start
from ordertide.functions.numbers import coalesce_zero, rmse
from ordertide.operators.binned_forests import (
    BinnedForest,
    BinnedDataset,
    fit_gradient_boosting,
)
from ordertide.operators.features import LAGGED_FEATURES, LOOKBACKS, Holidays
from ordertide.operators.joins import lookup_join
from ordertide.operators.recursion import forecast_recursively
from ordertide.operators.saved_forests import load_forests
from ordertide.operators.shared_forests import (
    fit_forest,
    build_node_table,
    add_prediction,
    training_set,
)
from ordertide.session import run_concurrently, materialize, repartition_for_compute
from ordertide.settings import STORE_KEYS, ForestSettings

# Scaled daily counts are mostly noise around a few calendar effects, which shallow trees already capture.
SCALED_FOREST_SETTINGS = ForestSettings(max_depth=6)
SCALED_BINS = 32


def scale_by_store(df: DataFrame, cutoff: date = date.max) -> DataFrame:
    """Normalize the lookback features by each store's ``scale`` and add the normalized total as ``label``.

    This lets stores of any size share a model. The scale is the mean total before ``cutoff``, with a minimum
    of 1. Stores that opened later fall back to their trailing 28-day mean.
    """
    mean_total = avg(when(col("period") < cutoff, col("total"))).alias("scale")
    df = lookup_join(
        df, materialize(df.groupBy(*STORE_KEYS).agg(mean_total)), STORE_KEYS, "left"
    )
    scale = col("scale")
    return df.withColumn(
        "scale", greatest(coalesce(scale, "prior_mean_28"), lit(1.0))
    ).withColumns(
        {
            **{name: coalesce_zero(name) / scale for name in LOOKBACKS},
            # Multiples of 1/1024 sum exactly in floating point, so task completion order cannot affect tree splits.
            "label": rint(col("total") / scale * 1024) / 1024,
        }
    )


def _unscale_prediction(col_name: str) -> Column:
    return (when(col(col_name) < 0, 0.0).otherwise(col(col_name)) * col("scale")).alias(
        col_name
    )


def forecast_stores(
    df: DataFrame, holidays: Holidays, settings: ForestSettings = SCALED_FOREST_SETTINGS
) -> DataFrame:
    """Forecast six months per store with one shared forest, feeding predictions back into the lookback features."""
    scaled_df = scale_by_store(df)
    with training_set(
        scaled_df, STORE_KEYS, LAGGED_FEATURES, bins=SCALED_BINS
    ) as train:
        if train is None:
            return df.select(
                *STORE_KEYS,
                "period",
                lit(0).alias("lead_days"),
                lit(0.0).alias("total_forecast"),
            )
        nodes_df = build_node_table(
            df.sparkSession,
            fit_forest(train, settings, SCALED_BINS),
            "total",
            LAGGED_FEATURES,
        )
    model = load_forests(nodes_df, LAGGED_FEATURES, ["total"])
    labels_df = repartition_for_compute(
        scaled_df.select(
            *STORE_KEYS, "scale", "period", lit("total").alias("metric"), "label"
        ),
        *STORE_KEYS,
    )
    forecast_df = forecast_recursively(
        labels_df, holidays, model, LOOKBACKS, [*STORE_KEYS, "scale"], whole=False
    )
    return forecast_df.select(
        *STORE_KEYS,
        "period",
        "lead_days",
        _unscale_prediction("prediction").alias("total_forecast"),
    )


def backtest_months(
    df: DataFrame,
    origins: Sequence[date],
    settings: ForestSettings = SCALED_FOREST_SETTINGS,
) -> DataFrame:
    """Retrain on all data before each origin and make one-day-ahead predictions for the rest of that month.

    ``baseline`` is the seasonal naive forecast (same weekday of the previous week) that a model should outperform.
    """

    def backtest_origin(origin: date) -> DataFrame:
        scaled_df = scale_by_store(df, origin)
        with training_set(
            scaled_df.filter(col("period") < origin),
            STORE_KEYS,
            LAGGED_FEATURES,
            bins=SCALED_BINS,
        ) as train:
            model = None if train is None else fit_forest(train, settings, SCALED_BINS)
        test_df = scaled_df.filter(
            (col("period") >= origin) & (month_start("period") == origin.replace(day=1))
        )
        return add_prediction(model, test_df, LAGGED_FEATURES, "prediction").withColumn(
            "origin", lit(origin)
        )

    df = df.withColumn("baseline", coalesce_zero("lag_7"))
    fold_dfs = run_concurrently(
        df.sparkSession, *(partial(backtest_origin, origin) for origin in origins)
    )
    return reduce(DataFrame.unionByName, fold_dfs).select(
        *STORE_KEYS,
        "period",
        "origin",
        col("total").alias("actual"),
        "baseline",
        _unscale_prediction("prediction"),
    )


def compute_backtest_errors(backtest_df: DataFrame) -> DataFrame:
    """Compute the forest and baseline RMSE for each origin."""
    return backtest_df.groupBy("origin").agg(
        count("*").alias("row_count"),
        rmse(col("prediction") - col("actual")).alias("forest_rmse"),
        rmse(col("baseline") - col("actual")).alias("baseline_rmse"),
    )


def run_boosting_challenger(
    df: DataFrame, cutoff: date, settings: ForestSettings = SCALED_FOREST_SETTINGS
) -> DataFrame:
    """Train a forest and gradient-boosted trees on the days before ``cutoff`` and score the remaining days with both."""
    scaled_df = scale_by_store(df, cutoff)
    booster = GBTRegressor(
        maxIter=15,
        maxDepth=4,
        stepSize=0.3,
        minInstancesPerNode=20,
        maxBins=SCALED_BINS,
        seed=settings.seed,
    )
    forest_model = boosted_model = None
    with training_set(
        scaled_df.filter(col("period") < cutoff),
        STORE_KEYS,
        LAGGED_FEATURES,
        bins=SCALED_BINS,
    ) as train:
        if train is not None:
            forest_model, boosted_model = run_concurrently(
                df.sparkSession,
                partial(fit_forest, train, settings, SCALED_BINS),
                partial(_fit_booster, booster, train),
            )
    test_df = add_prediction(
        forest_model,
        scaled_df.filter(col("period") >= cutoff),
        LAGGED_FEATURES,
        "forest_prediction",
    )
    return add_prediction(
        boosted_model, test_df, LAGGED_FEATURES, "boosted_prediction"
    ).select(
        *STORE_KEYS,
        "period",
        col("total").alias("actual"),
        _unscale_prediction("forest_prediction"),
        _unscale_prediction("boosted_prediction"),
    )


def _fit_booster(
    booster: GBTRegressor, train: DataFrame | BinnedDataset
) -> GBTRegressionModel | BinnedForest:
    if not isinstance(train, BinnedDataset):
        return booster.fit(train)
    num_trees = booster.getMaxIter()
    max_depth = booster.getMaxDepth()
    return fit_gradient_boosting(
        train,
        num_trees,
        max_depth,
        booster.getMinInstancesPerNode(),
        booster.getStepSize(),
    )


def compare_champion_challenger(predictions_df: DataFrame) -> DataFrame:
    """Compare the RMSE of both models per store. The forest wins unless boosting is strictly better."""
    errors_df = predictions_df.groupBy(*STORE_KEYS).agg(
        *(
            rmse(col(f"{name}_prediction") - col("actual")).alias(f"{name}_rmse")
            for name in ("forest", "boosted")
        )
    )
    boosting_wins = col("boosted_rmse") < col("forest_rmse")
    return errors_df.withColumn(
        "winner", when(boosting_wins, "boosted").when(~boosting_wins, "forest")
    )
