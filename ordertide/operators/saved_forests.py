"""Scoring with forests that are stored as a table of nodes.

Each node at depth 0 is the root of a tree for its ``metric``. Traversal follows ``left_id`` if the row's
``feature`` is at most ``threshold`` and ``right_id`` otherwise, and stops at the first node with no valid split or
child to follow. That node's ``node_value`` is the tree's prediction.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    collect_set,
    count,
    expr,
    lit,
    when,
)

from ordertide.operators.batches import (
    SCORES_SCHEMA,
    to_list_array,
    list_array_to_matrix,
    scores,
)
from ordertide.operators.features import Lookback, feature_array
from ordertide.operators.joined_forests import JoinBasedForests
from ordertide.operators.trees import (
    Forest,
    feature_contributions,
    predict_at_depths,
    roll_forward,
    predict_per_tree,
)
from ordertide.session import materialize
from ordertide.settings import INTERVAL_LEVEL, METRICS

# About 80 MB of arrays per Python worker.
MAX_BROADCAST_NODES = 2_000_000


def load_forests(
    nodes: DataFrame,
    features: Sequence[str],
    metrics: Sequence[str] = METRICS,
    max_nodes: int = MAX_BROADCAST_NODES,
) -> SavedForests:
    """Load a node table as a model for scoring rows with a ``metric`` column and the given ``features``.

    Models with up to ``max_nodes`` nodes are broadcast. Larger ones stay distributed and are traversed with joins,
    with the same results. Raises ``ValueError`` if any of the ``metrics`` has no tree.
    """
    feature_position = array_position(lit(list(features)), col("feature")).cast("int")
    nodes = nodes.select(
        "node_id",
        "metric",
        when(col("node_depth") == 0, col("metric")).alias("root_of"),
        "tree_no",
        when(
            (feature_position > 0) & col("threshold").isNotNull(), feature_position - 1
        ).alias("position"),
        "threshold",
        "left_id",
        "right_id",
        "node_value",
    )
    node_count, available_metrics = nodes.agg(
        count("*"), collect_set("root_of")
    ).first()
    for metric in metrics:
        if metric not in available_metrics:
            raise ValueError(f'the saved model has no tree for "{metric}"')
    return (
        BroadcastForests(nodes, features)
        if node_count <= max_nodes
        else JoinBasedForests(nodes, features, max_nodes)
    )


def roll_series_forward(
    model: SavedForests,
    series_df: DataFrame,
    lookbacks: Mapping[str, Lookback],
    whole: bool,
) -> DataFrame:
    """Run ``BroadcastForests.roll_forward`` with either a broadcast or a join-based model.

    Days must be predicted sequentially inside tasks, since joins would take thousands of Spark jobs. A model that is too
    large to broadcast at once is broadcast one metric at a time. Raises ``ValueError`` if a single forest is too large.
    """
    if isinstance(model, BroadcastForests):
        return model.roll_forward(series_df, lookbacks, whole)
    series_df = materialize(series_df)
    result_df = series_df.limit(0).withColumn(
        "forecasts", array().cast("array<double>")
    )
    for metric in series_df.agg(collect_set("metric")).first()[0]:
        nodes = model.nodes_of(metric)
        if nodes.count() > model.max_nodes:
            raise ValueError(
                f'the forest of "{metric}" has over {model.max_nodes} nodes, too many to send to tasks'
            )
        forest = BroadcastForests(nodes, model.features)
        metric_df = series_df.filter(col("metric") == metric)
        result_df = result_df.unionByName(
            materialize(forest.roll_forward(metric_df, lookbacks, whole))
        )
        forest.release()
    return result_df


class BroadcastForests:
    """A model broadcast to the executors as arrays, so that scoring needs no shuffle."""

    def __init__(self, nodes: DataFrame, features: Sequence[str]) -> None:
        self.features = tuple(features)
        self._model = nodes.sparkSession.sparkContext.broadcast(
            _nodes_to_arrays(nodes.toArrow())
        )

    def release(self) -> None:
        """Unpersist the broadcast model from the executors."""
        self._model.unpersist()

    def score(
        self, df: DataFrame, level: float = INTERVAL_LEVEL, detailed: str = "false"
    ) -> DataFrame:
        """Add the mean of the per-tree predictions as ``prediction``, and the bounds of their central ``level`` interval.

        Rows that match the SQL condition ``detailed`` also get ``tree_predictions``, in tree order.
        """
        model = self._model
        num_features = len(self.features)

        @arrow_udf(SCORES_SCHEMA)
        def score_udf(
            metrics: pa.Array, features: pa.Array, is_detailed: pa.Array
        ) -> pa.Array:
            feature_matrix, is_detailed = list_array_to_matrix(
                features, num_features
            ), is_detailed.fill_null(False).to_numpy(zero_copy_only=False)
            return _restore_row_order(
                (
                    indices,
                    scores(
                        predict_per_tree(forest, feature_matrix[indices]),
                        level,
                        is_detailed[indices],
                    ),
                )
                for forest, indices in _group_by_metric(model.value, metrics)
            )

        scored_df = df.withColumn(
            "scores", score_udf("metric", feature_array(self.features), expr(detailed))
        )
        return scored_df.select(*df.columns, "scores.*")

    def score_at_depths(self, df: DataFrame, depths: Sequence[int]) -> DataFrame:
        """Add ``predictions``: the mean prediction of the trees truncated at each depth, computed in one traversal."""
        model = self._model
        num_features = len(self.features)

        def predict_batch(forest: Forest, feature_matrix: np.ndarray) -> pa.Array:
            return to_list_array(
                predict_at_depths(forest, feature_matrix, depths),
                np.full(len(feature_matrix), len(depths)),
            )

        @arrow_udf("ARRAY<DOUBLE>")
        def predict_udf(metrics: pa.Array, features: pa.Array) -> pa.Array:
            feature_matrix = list_array_to_matrix(features, num_features)
            return _restore_row_order(
                (indices, predict_batch(forest, feature_matrix[indices]))
                for forest, indices in _group_by_metric(model.value, metrics)
            )

        return df.withColumn(
            "predictions",
            predict_udf.asNondeterministic()("metric", feature_array(self.features)),
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``base_value`` (the mean root value) and ``credits`` (each feature's contribution to the prediction)."""
        model = self._model
        num_features = len(self.features)

        def explain_batch(forest: Forest, feature_matrix: np.ndarray) -> pa.Array:
            base_values = np.full(
                len(feature_matrix), forest.value[forest.roots].mean()
            )
            contributions = to_list_array(
                feature_contributions(forest, feature_matrix),
                np.full(len(feature_matrix), num_features),
            )
            return pa.StructArray.from_arrays(
                [base_values, contributions], names=["base_value", "credits"]
            )

        @arrow_udf("base_value DOUBLE, credits ARRAY<DOUBLE>")
        def explain_udf(metrics: pa.Array, features: pa.Array) -> pa.Array:
            feature_matrix = list_array_to_matrix(features, num_features)
            return _restore_row_order(
                (indices, explain_batch(forest, feature_matrix[indices]))
                for forest, indices in _group_by_metric(model.value, metrics)
            )

        return df.withColumn(
            "parts", explain_udf("metric", feature_array(self.features))
        ).select(*df.columns, "parts.*")

    def roll_forward(
        self, series_df: DataFrame, lookbacks: Mapping[str, Lookback], whole: bool
    ) -> DataFrame:
        """Add recursive ``forecasts``, appending each prediction to the history used for the next step.

        Each row is an entire series: ``recent`` holds its latest values up to the maximum lag, oldest first,
        and ``days`` holds the calendar features of each day to forecast. The model's features must be the calendar
        features followed by the lookbacks. If ``whole`` is set, each forecast is rounded half to even.
        """
        model = self._model
        lag_ranges = [tuple(lookback) for lookback in lookbacks.values()]
        num_calendar_features = len(self.features) - len(lag_ranges)
        max_lag = max(lag_ranges)[0]

        def forecast_batch(
            forest: Forest, history: pa.Array, horizon_features: pa.Array
        ) -> pa.Array:
            lengths = horizon_features.value_lengths().to_numpy()
            horizon_mask = np.arange(lengths.max()) < lengths[:, None]
            calendar = np.zeros((*horizon_mask.shape, num_calendar_features))
            calendar[horizon_mask] = list_array_to_matrix(
                horizon_features.flatten(), num_calendar_features
            )
            return to_list_array(
                roll_forward(
                    forest,
                    list_array_to_matrix(history, max_lag),
                    calendar,
                    lag_ranges,
                    whole,
                )[horizon_mask],
                lengths,
            )

        @arrow_udf("ARRAY<DOUBLE>")
        def forecast_udf(
            metrics: pa.Array, history: pa.Array, horizon_features: pa.Array
        ) -> pa.Array:
            return _restore_row_order(
                (
                    indices,
                    forecast_batch(
                        forest, history.take(indices), horizon_features.take(indices)
                    ),
                )
                for forest, indices in _group_by_metric(model.value, metrics)
            )

        # Marked nondeterministic only to stop the optimizer from duplicating this expensive UDF call in a filter.
        return series_df.withColumn(
            "forecasts", forecast_udf.asNondeterministic()("metric", "recent", "days")
        )


def _nodes_to_arrays(
    nodes: pa.Table,
) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, ...]]:
    """Convert a node table to root indices per metric and the remaining ``Forest`` fields, shared by all metrics."""
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_id", "ascending")])
    node_indices = np.arange(len(nodes))
    is_split = nodes["position"].is_valid().to_numpy()
    child_indices = (
        pc.index_in(nodes[name], nodes["node_id"]).fill_null(-1).to_numpy()
        for name in ("left_id", "right_id")
    )
    children = np.column_stack(
        [
            np.where(is_split & (child >= 0), child, node_indices)
            for child in child_indices
        ]
    )
    root_metrics = nodes["root_of"].to_numpy()
    roots = {
        metric: np.flatnonzero(root_metrics == metric)
        for metric in nodes["root_of"].drop_null().unique().to_pylist()
    }
    feature_index, threshold = (
        nodes[name].fill_null(0).to_numpy() for name in ("position", "threshold")
    )
    return roots, (
        feature_index.astype(np.intp),
        threshold,
        children,
        nodes["node_value"].to_numpy(),
    )


def _group_by_metric(
    model: tuple, metrics: pa.Array
) -> Iterator[tuple[Forest, np.ndarray]]:
    """Yield the forest and row indices for each metric in a batch."""
    roots, node_arrays = model
    for metric in metrics.unique():
        yield Forest(roots[metric.as_py()], *node_arrays), np.flatnonzero(
            pc.equal(metrics, metric)
        )


def _restore_row_order(results: Iterator[tuple[np.ndarray, pa.Array]]) -> pa.Array:
    indices, arrays = zip(*results)
    return pa.concat_arrays(arrays).take(np.argsort(np.concatenate(indices)))


SavedForests = BroadcastForests | JoinBasedForests
