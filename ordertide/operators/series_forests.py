"""Train a separate random forest for each series and metric.

A series has at most one row per calendar day, so each model is cheap and the workload scales with the number
of series. Spark shuffles each series and metric to a task, which fits the forest, scores and discards it.
Nothing is collected to the driver and no model is serialized. One MLlib fit per series would instead take
several Spark jobs each, run sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ordertide.operators.batches import SCORES_SCHEMA, list_array_to_matrix, scores
from ordertide.operators.features import MOVING_AVERAGE_WINDOWS, feature_array
from ordertide.operators.trees import Forest, fit_forest, predict_per_tree
from ordertide.settings import ForestSettings


def fit_and_score(
    features_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    settings: ForestSettings,
) -> DataFrame:
    """Replace each row's features with its prediction and interval. Holdout rows also get per-tree predictions.

    Each forest trains on the rows where ``is_holdout`` is false; it is null for future rows. A series so
    short that all of it is held out falls back to training on the holdout rows.
    """
    passthrough_schema = features_df.drop(*features).schema
    output_schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(SCORES_SCHEMA)]
    )
    num_features = len(features)

    def fit_and_score_series(series: pa.Table) -> pa.Table:
        series = series.sort_by("period")
        rows = list_array_to_matrix(series["features"], num_features)
        labels = series["label"].to_numpy().astype(float)
        is_observed = series["is_holdout"].is_valid().to_numpy()
        is_holdout = series["is_holdout"].fill_null(False).to_numpy()
        is_train = (
            is_observed & ~is_holdout
            if np.any(is_observed & ~is_holdout)
            else is_observed
        )
        forest = fit_forest(rows[is_train], labels[is_train], settings)
        tree_predictions = predict_per_tree(
            forest,
            (
                _with_recursive_moving_averages(forest, rows, labels[is_observed])
                if settings.recursive
                else rows
            ),
        )
        columns = [
            *series.drop_columns("features").columns,
            *scores(tree_predictions, settings.interval_level, is_holdout).flatten(),
        ]
        return pa.table(columns, names=output_schema.names)

    assembled_df = features_df.select(
        *passthrough_schema.names, feature_array(features).alias("features")
    )
    return assembled_df.groupBy(*keys, "metric").applyInArrow(
        fit_and_score_series, output_schema
    )


def _with_recursive_moving_averages(
    forest: Forest, rows: np.ndarray, history: np.ndarray
) -> np.ndarray:
    """Set the last features of each future row to moving averages of the preceding labels and forecasts."""
    rows, values = rows.copy(), list(history)
    for row in rows[len(history) :]:
        row[-len(MOVING_AVERAGE_WINDOWS) :] = [
            np.mean(values[-window_size:])
            for window_size in MOVING_AVERAGE_WINDOWS.values()
        ]
        values.append(predict_per_tree(forest, row[None]).mean())
    return rows
