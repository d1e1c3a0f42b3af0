"""Train, save, evaluate and tune models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    when,
    xxhash64,
)

from ordertide.operators import holdout, lagged_models, series_forests, shared_forests
from ordertide.operators.features import (
    DAILY,
    LAGGED_FEATURES,
    WEEKLY,
    with_calendar_features,
)
from ordertide.operators.forecasting import split_history
from ordertide.operators.saved_forests import load_forests
from ordertide.operators.series import build_order_series, weekly_series
from ordertide.operators.tuning import run_grid_search
from ordertide.plans.datasets import lagged_features
from ordertide.plans.snapshot import RECENT_START_DATE, RECENT_MONTHS
from ordertide.session import run_concurrently, new_scratch_path, stage_as_parquet
from ordertide.settings import (
    DEFAULT_FOREST,
    METRICS,
    SHARED_FOREST,
    STORE_KEYS,
    STORE_DAY_KEYS,
    ForestSettings,
)
from ordertide.sources.inputs import read_holidays, read_orders, read_summary
from ordertide.sources.plain_tables import publish
from ordertide.sources.tables import Table


def train_forest(
    matrix: DataFrame,
    metric: str,
    features: Sequence[str],
    table: Table,
    forest: ForestSettings,
) -> None:
    """Fit one metric's shared forest and save its nodes, feature order and settings.

    Training is skipped if the saved forest has the same input checksum, features and settings. A new forest is saved
    only after verifying that its node table reproduces the fitted model's predictions on the holdout rows.
    """
    metric_df = matrix.filter(col("metric") == metric)
    checksum = metric_df.agg(
        count("*"), bit_xor(xxhash64(*STORE_DAY_KEYS, *features, "label"))
    ).first()
    fingerprint = {
        "features": list(features),
        "settings": asdict(forest),
        "input": list(checksum),
    }
    if all(table.progress().get(name) == value for name, value in fingerprint.items()):
        return
    quantized_df = shared_forests.quantize_demand_features(
        metric_df.filter("NOT is_holdout")
    )
    with shared_forests.training_set(quantized_df, STORE_KEYS, features) as train_df:
        if train_df is None:
            raise ValueError(f'there are no rows to train "{metric}" on')
        model = shared_forests.fit_forest(train_df, forest)
        train_rows = train_df.count()
    nodes = shared_forests.build_node_table(
        matrix.sparkSession, model, metric, features
    )
    holdout_df = shared_forests.add_prediction(
        model, metric_df.filter("is_holdout"), features, "fitted"
    )
    is_mismatch = F.abs(col("prediction") - col("fitted")) > 1e-9 * (
        1 + F.abs("fitted")
    )
    if (
        load_forests(nodes, features, [metric])
        .score(holdout_df)
        .agg(count_if(is_mismatch))
        .first()[0]
    ):
        raise RuntimeError(
            f'the node table of "{metric}" does not predict like the fitted forest'
        )
    table.replace(nodes, train_rows=train_rows, **fingerprint)


def read_saved_forests(spark: SparkSession, path: str) -> DataFrame:
    """Read and union the node tables of the three forests that ``train_and_save_forests`` wrote to ``path``."""
    return reduce(
        DataFrame.unionByName,
        (Table(spark, f"{path}/{metric}").read() for metric in METRICS),
    )


def _load_store_day_features(
    spark: SparkSession, data: str, forest: ForestSettings
) -> DataFrame:
    history = split_history(
        build_order_series(read_orders(spark, data)), STORE_KEYS, forest
    )
    return with_calendar_features(history, read_holidays(spark, data), DAILY.calendar)


def train_and_save_forests(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    forest: ForestSettings = SHARED_FOREST,
) -> DataFrame:
    """Train and save one forest per metric on all stores' daily data, and return the feature importances.

    A rerun with the same ``output`` skips metrics already trained with the same data and settings.
    """
    output = output or new_scratch_path(spark, "forests")
    matrix = stage_as_parquet(_load_store_day_features(spark, data, forest))
    tables = {metric: Table(spark, f"{output}/{metric}") for metric in METRICS}
    training_tasks = (
        partial(train_forest, matrix, metric, DAILY.features, table, forest)
        for metric, table in tables.items()
    )
    run_concurrently(spark, *training_tasks)
    row_counts = (
        when(col("metric") == name, table.progress()["train_rows"])
        for name, table in tables.items()
    )
    train_rows = coalesce(*row_counts).cast("long")
    return shared_forests.feature_importance(
        read_saved_forests(spark, output), DAILY.features
    ).select(
        "metric",
        "feature",
        "feature_no",
        train_rows.alias("train_rows"),
        "tree_count",
        "importance",
    )


def holdout_intervals(
    spark: SparkSession, data: str, forest: ForestSettings = SHARED_FOREST
) -> DataFrame:
    """Fit shared forests and score all store history, adding a 95% interval across trees for holdout days."""
    scored = shared_forests.fit_and_score(
        _load_store_day_features(spark, data, forest),
        STORE_KEYS,
        DAILY.features,
        forest,
    )
    bounds = (
        when(col("is_holdout"), col(name)).alias(name)
        for name in ("lower_bound", "upper_bound")
    )
    return scored.select(
        *STORE_DAY_KEYS,
        "metric",
        col("label").alias("actual"),
        "is_holdout",
        "prediction",
        *bounds,
    )


def holdout_rmse(
    spark: SparkSession, data: str, forest: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Compute the holdout RMSE of the per-store weekly forests, alongside a training-mean baseline."""
    history = split_history(
        weekly_series(read_summary(spark, data)), STORE_KEYS, forest
    )
    matrix = with_calendar_features(
        history, read_holidays(spark, data), WEEKLY.calendar
    )
    scored = series_forests.fit_and_score(matrix, STORE_KEYS, WEEKLY.features, forest)
    return holdout.holdout_rmse(scored).filter(col("train_rows") > 0)


def lagged_store_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Forecast six months per store with a leakage-free shared forest, avoiding the low bias of zero-filled averages."""
    return lagged_models.forecast_stores(
        stage_as_parquet(lagged_features(spark, data)), read_holidays(spark, data)
    )


def lagged_forest_backtest(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    origins: Sequence[date] = RECENT_MONTHS,
) -> DataFrame:
    """Backtest one-day-ahead predictions, retraining at the start of each recent month, and write monthly errors."""
    output = output or new_scratch_path(spark, "backtest")
    predictions = lagged_models.backtest_months(
        stage_as_parquet(lagged_features(spark, data)), origins
    )
    predictions = publish(predictions, f"{output}/predictions")
    publish(lagged_models.compute_backtest_errors(predictions), f"{output}/errors")
    return predictions


def boosted_challenger(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    cutoff: date = RECENT_START_DATE,
) -> DataFrame:
    """Compare gradient-boosted trees with the forest on the recent months, and write the best model per store."""
    output = output or new_scratch_path(spark, "challenger")
    predictions = lagged_models.run_boosting_challenger(
        stage_as_parquet(lagged_features(spark, data)), cutoff
    )
    predictions = publish(predictions, f"{output}/predictions")
    publish(lagged_models.compare_champion_challenger(predictions), f"{output}/winners")
    return predictions


def tune_forest(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    cutoff: date = RECENT_START_DATE,
    depths: Sequence[int] = (4, 8, 12),
    leaf_sizes: Sequence[int] = (1, 20),
) -> DataFrame:
    """Grid search tree depth and leaf size, validating on the recent months, and save the best forest with its settings."""
    output = output or new_scratch_path(spark, "tuning")
    report, settings, nodes = run_grid_search(
        stage_as_parquet(lagged_features(spark, data)), cutoff, depths, leaf_sizes
    )
    if nodes is not None:
        Table(spark, f"{output}/best_forest").replace(
            nodes, features=LAGGED_FEATURES, settings=asdict(settings)
        )
    return report
