"""Join-based scoring for forests whose node table is too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    percentile,
    sort_array,
    struct,
    transform,
    when,
)

from ordertide.functions.numbers import coalesce_zero
from ordertide.functions.predicates import all_not_null
from ordertide.operators.features import feature_array
from ordertide.operators.joins import lookup_join
from ordertide.session import materialize
from ordertide.settings import INTERVAL_LEVEL


class JoinBasedForests:
    """Forests of any size, traversed with one join per tree level. Scores and explains like ``BroadcastForests``."""

    def __init__(
        self, nodes_df: DataFrame, features: Sequence[str], max_nodes: int
    ) -> None:
        self.features = tuple(features)
        self.max_nodes = max_nodes
        self._nodes = nodes_df

    def score(
        self, df: DataFrame, level: float = INTERVAL_LEVEL, detailed: str = "false"
    ) -> DataFrame:
        tree_predictions = sort_array(collect_list(struct("tree", "node_value")))[
            "node_value"
        ]
        scored_df = self._over_trees(
            df,
            avg("node_value").alias("prediction"),
            percentile("node_value", (1 - level) / 2).alias("lower_bound"),
            percentile("node_value", (1 + level) / 2).alias("upper_bound"),
            tree_predictions.alias("tree_predictions"),
        )
        return scored_df.withColumn(
            "tree_predictions", when(expr(detailed), col("tree_predictions"))
        )

    def explain(self, df: DataFrame) -> DataFrame:
        contributions = array(
            *(avg(get("credits", position)) for position in range(len(self.features)))
        )
        return self._over_trees(
            df, avg("root_value").alias("base_value"), contributions.alias("credits")
        )

    def nodes_of(self, metric: str) -> DataFrame:
        """Return a metric's nodes and all other nodes reachable from them."""
        reachable_df = self._nodes.filter(col("metric") == metric)
        while True:
            child_ids_df = reachable_df.select(
                explode(array("left_id", "right_id")).alias("node_id")
            ).distinct()
            new_nodes_df = materialize(
                self._nodes.join(
                    child_ids_df.join(reachable_df, "node_id", "left_anti"),
                    "node_id",
                    "left_semi",
                )
            )
            if new_nodes_df.isEmpty():
                return reachable_df
            reachable_df = reachable_df.unionByName(new_nodes_df)

    def _over_trees(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Traverse every tree for each row, and add the given aggregates over the per-tree results."""
        # Materialize the IDs before use, since a recomputed partition could assign different ones.
        df = materialize(df.withColumn("row_id", monotonically_increasing_id()))
        inputs_df = df.select(
            "row_id",
            col("metric").alias("root_of"),
            feature_array(self.features).alias("cells"),
        )
        traversals_df = lookup_join(
            inputs_df, self._nodes.filter(all_not_null("root_of")), ["root_of"]
        ).withColumns(
            {
                "tree": struct("tree_no", "node_id"),
                "root_value": col("node_value"),
                "credits": array_repeat(lit(0.0), len(self.features)),
            }
        )
        finished_dfs = []
        while not finished_dfs or not traversals_df.isEmpty():
            next_level_df = materialize(self._step(traversals_df))
            finished_dfs.append(next_level_df.filter("NOT moved"))
            traversals_df = next_level_df.filter("moved")
        results_df = (
            reduce(DataFrame.unionByName, finished_dfs)
            .groupBy("row_id")
            .agg(*aggregates)
        )
        return df.join(results_df, "row_id").drop("row_id")

    def _step(self, traversals_df: DataFrame) -> DataFrame:
        """Advance each traversal by one level. If ``moved`` is false, it is finished and keeps its node's value."""
        goes_left = get("cells", "position") <= col("threshold")
        child_id = when(goes_left, col("left_id")).when(~goes_left, col("right_id"))
        routed_df = traversals_df.select(
            *("row_id", "cells", "tree", "root_value", "credits"),
            # Traversals that cannot advance join on their current node ID to avoid skew on a null join key.
            coalesce(child_id, "node_id").alias("node_id"),
            child_id.isNotNull().alias("can_move"),
            col("position").alias("split"),
            col("node_value").alias("parent_value"),
        )
        moved = col("can_move") & col("node_value").isNotNull()
        value_delta = when(moved, col("node_value") - col("parent_value"))
        contributions = transform(
            "credits",
            lambda x, i: x + coalesce_zero(when(col("split") == i, value_delta)),
        )
        return lookup_join(routed_df, self._nodes, ["node_id"], "left").withColumns(
            {
                "moved": moved,
                "credits": contributions,
                "node_value": coalesce("node_value", "parent_value"),
            }
        )
