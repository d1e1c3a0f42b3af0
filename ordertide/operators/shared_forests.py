"""Distributed training of one forest shared by many series, using MLlib or, for large inputs, binned features."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import PredictionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    get,
    greatest,
    lit,
    log2,
    posexplode,
    rint,
    shiftleft,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from ordertide.folders import HadoopDirectory
from ordertide.functions.numbers import coalesce_zero
from ordertide.operators.batches import (
    SCORES_SCHEMA,
    to_list_array,
    list_array_to_matrix,
)
from ordertide.operators.binned_forests import (
    BinnedForest,
    BinnedDataset,
    binned_rows,
    fit_binned_forest,
)
from ordertide.operators.features import (
    LOOKBACKS,
    MOVING_AVERAGE_WINDOWS,
    feature_array,
)
from ordertide.operators.saved_forests import load_forests
from ordertide.operators.trees import predict_per_tree
from ordertide.session import (
    cached,
    run_concurrently,
    heap_per_task_mb,
    materialize,
    get_shared_dir,
    stage_as_parquet,
)
from ordertide.settings import METRICS, ForestSettings

# Depth bounds the model size, and so what MLlib collects and broadcasts, regardless of the row count.
DEFAULT_DEPTH = 7
# MLlib stores about a kilobyte per row for 100 trees. Larger inputs use histogram-based training instead.
MAX_MLLIB_ROWS = 500_000
ROWS_PER_TRAINING_TASK = 250_000
# Below this row count, another task is not worth its overhead.
_MIN_ROWS_PER_TASK = 10_000

SERIES_LEVEL = "series_level"
# Features measured in order counts, and enough bins for their quantization grid to reach a billion.
DEMAND_FEATURES = (*MOVING_AVERAGE_WINDOWS, *LOOKBACKS, SERIES_LEVEL)
DEMAND_BINS = 128


def quantize_demand_features(rows: DataFrame) -> DataFrame:
    """Round the demand features of training rows to a log-scale grid with four values per power of two.

    MLlib only considers split thresholds at feature quantiles. Demand is long-tailed, so the top quantile would
    group the busiest stores with ones a hundredth their size. The grid leaves so few distinct values that
    every boundary between them is a candidate split. The fitted model accepts unquantized values.
    """
    quantized_cols = {}
    for name in (name for name in DEMAND_FEATURES if name in rows.columns):
        step = F.pow(2, floor(log2(greatest(F.abs(name), lit(0.5))))) / 4
        quantized_cols[name] = rint(col(name) / step) * step
    return rows.withColumns(quantized_cols)


def with_series_level(features_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each series' mean training label to distinguish series in future rows, where moving averages are 0."""
    series_partition = Window.partitionBy(*keys, "metric")
    train_mean = avg(when(~col("is_holdout"), col("label"))).over(series_partition)
    return features_df.withColumn(
        SERIES_LEVEL, coalesce(train_mean, avg("label").over(series_partition))
    )


@contextmanager
def training_set(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    tasks: int | None = None,
    bins: int = DEMAND_BINS,
) -> Iterator[DataFrame | BinnedDataset | None]:
    """Yield the ``label`` and ``features`` of the rows, cached for fitting, or None if there are no rows.

    MLlib's sampling depends on the partitioning and order of its input. Here both depend only on the data, so
    the model is reproducible on any cluster. Including the date in the partition key spreads even a single series,
    and sorting by the features makes adjacent rows update the same nodes, which improves CPU cache locality.

    Unless ``tasks`` is set, inputs too large for MLlib are yielded as a ``BinnedDataset`` with ``bins`` bins.
    """
    if tasks is None:
        row_count = rows.count()
        if row_count > MAX_MLLIB_ROWS:
            with binned_rows(rows, features, bins) as train:
                yield train
            return
        # Use a multiple of 8 tasks to match typical core counts, unless that leaves too few rows per task.
        tasks = min(
            8 * math.ceil(row_count / (8 * ROWS_PER_TRAINING_TASK)),
            math.ceil(row_count / _MIN_ROWS_PER_TASK),
        )
    if tasks == 0:
        yield None
        return
    partitioned_df = rows.repartition(tasks, *keys, "period").sortWithinPartitions(
        features[-1], *features, *keys, "period"
    )
    with cached(
        _assemble_features(partitioned_df, features).select(
            "features", col("label").cast("double")
        )
    ) as train:
        yield train


def fit_forest(
    train: DataFrame | BinnedDataset, settings: ForestSettings, bins: int = DEMAND_BINS
) -> RandomForestRegressionModel | BinnedForest:
    """Fit a forest on a ``training_set``."""
    depth = DEFAULT_DEPTH if settings.max_depth is None else settings.max_depth
    if isinstance(train, BinnedDataset):
        return fit_binned_forest(train, settings, depth)
    return RandomForestRegressor(
        numTrees=settings.trees,
        seed=settings.seed,
        maxDepth=depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy="all",
        maxBins=bins,
        cacheNodeIds=True,
        checkpointInterval=40,
        # Each task holds several times this much in statistics. A lower limit adds passes but gives the same model.
        maxMemoryInMB=min(256, max(8, heap_per_task_mb(train.sparkSession) // 8)),
    ).fit(train)


def fit_in_groups(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    metric: str,
    settings: ForestSettings,
    width: int = 4,
) -> DataFrame | None:
    """Fit a deep forest as concurrent groups of trees and return its node table, or None if there are no rows.

    Every MLlib task builds and shuffles statistics for all active nodes, however few rows it has, which soon costs
    more than the scan. Trees are independent, so the rows go into a few large partitions and the trees are split into
    groups until about ``width`` tasks run at once. Grouping depends on the row count, not on the cluster. Large inputs
    use binned training instead.
    """
    spark, row_count = rows.sparkSession, rows.count()
    if row_count == 0:
        return None
    if row_count > MAX_MLLIB_ROWS:
        with binned_rows(rows, features, DEMAND_BINS) as train:
            return build_node_table(
                spark, fit_forest(train, settings), metric, features
            )
    tasks = math.ceil(row_count / (2 * ROWS_PER_TRAINING_TASK))
    num_groups = min(
        math.ceil(width / tasks),
        math.ceil(row_count / _MIN_ROWS_PER_TASK),
        settings.trees,
    )
    bounds = [settings.trees * group // num_groups for group in range(num_groups + 1)]
    with training_set(rows, keys, features, tasks) as train:

        def fit_group(start: int, end: int) -> DataFrame:
            # MLlib adds the partition index to the seed, so space the group seeds by at least the task count.
            group_settings = replace(
                settings, trees=end - start, seed=settings.seed + start * tasks
            )
            return build_node_table(
                spark, fit_forest(train, group_settings), metric, features, start
            )

        node_tables = run_concurrently(
            spark, *(partial(fit_group, *tree_range) for tree_range in pairwise(bounds))
        )
    return reduce(DataFrame.unionByName, node_tables)


def add_prediction(
    model: PredictionModel | BinnedForest | None,
    rows: DataFrame,
    features: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the model's prediction as column ``name``, or null if no model could be fitted."""
    if model is None:
        return rows.withColumn(name, lit(None).cast("double"))
    if isinstance(model, BinnedForest):
        broadcast_trees = rows.sparkSession.sparkContext.broadcast(model.trees)
        num_features = len(features)

        @arrow_udf("DOUBLE")
        def predict(feature_batch: pa.Array) -> pa.Array:
            return pa.array(
                predict_per_tree(
                    broadcast_trees.value,
                    list_array_to_matrix(feature_batch, num_features),
                ).mean(axis=1)
            )

        return rows.withColumn(name, predict(feature_array(features)))
    return model.transform(
        _assemble_features(rows, features), {model.predictionCol: name}
    ).drop("features")


def _assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )


def build_node_table(
    spark: SparkSession,
    model: RandomForestRegressionModel | BinnedForest,
    metric: str,
    features: Sequence[str],
    first_tree: int = 0,
) -> DataFrame:
    """Convert a fitted forest to a node table with each split's ``error_removed``, numbering trees from ``first_tree``.

    MLlib exposes its nodes to Python only through a saved model, so the model is staged in the shared directory.
    Node ids are unique across metrics.
    """
    if isinstance(model, BinnedForest):
        return materialize(
            _link_nodes(_nodes_from_arrays(spark, model, features, first_tree), metric)
        )
    shared_dir = HadoopDirectory(spark, get_shared_dir(spark))
    name = shared_dir.new_name("forest")
    try:
        model.save(shared_dir.path(name))
        saved_nodes = spark.read.parquet(shared_dir.path(f"{name}/data")).withColumn(
            "treeID", col("treeID") + first_tree
        )
        return materialize(
            _link_nodes(_nodes_from_saved_model(saved_nodes, features), metric)
        )
    finally:
        shared_dir.discard(name)


def _nodes_from_arrays(
    spark: SparkSession, model: BinnedForest, features: Sequence[str], first_tree: int
) -> DataFrame:
    trees = model.trees
    is_split = model.error_removed > 0
    tree_sizes = np.diff(trees.roots, append=len(trees.value))
    root_offsets = np.repeat(trees.roots, tree_sizes)
    left, right = np.where(is_split, trees.children.T - root_offsets, -1).astype(
        np.int32
    )
    fields = {
        "left": left,
        "right": right,
        "feature": np.where(is_split, trees.feature, -1).astype(np.int32),
        "threshold": trees.threshold,
        "node_value": trees.value,
        "error_removed": model.error_removed,
    }
    tree_ids = np.arange(first_tree, first_tree + len(tree_sizes), dtype=np.int32)
    by_tree = pa.table(
        {
            "tree_no": tree_ids,
            **{
                name: to_list_array(field, tree_sizes) for name, field in fields.items()
            },
        }
    )
    nodes = spark.createDataFrame(by_tree).select(
        "tree_no", posexplode(arrays_zip(*fields)).alias("id", "node")
    )
    feature = get(lit(list(features)), "feature")
    threshold = when(col("left") >= 0, col("threshold"))
    return nodes.select("tree_no", "id", "node.*").withColumns(
        {"feature": feature, "threshold": threshold}
    )


def _nodes_from_saved_model(
    saved_nodes: DataFrame, features: Sequence[str]
) -> DataFrame:
    return saved_nodes.select(
        col("treeID").alias("tree_no"),
        col("nodeData.id").alias("id"),
        col("nodeData.leftChild").alias("left"),
        col("nodeData.rightChild").alias("right"),
        get(lit(list(features)), "nodeData.split.featureIndex").alias("feature"),
        get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
        col("nodeData.prediction").alias("node_value"),
        (col("nodeData.gain") * get("nodeData.impurityStats", 0)).alias(
            "error_removed"
        ),
    )


def _link_nodes(raw_nodes: DataFrame, metric: str) -> DataFrame:
    nodes = raw_nodes.groupBy("tree_no").applyInArrow(
        _with_depth, StructType([*raw_nodes.schema]).add("node_depth", "integer")
    )
    id_offset = shiftleft(
        col("tree_no").cast("long") * len(METRICS) + METRICS.index(metric), 32
    )
    is_split = col("left") >= 0
    return nodes.select(
        (id_offset + col("id")).alias("node_id"),
        lit(metric).alias("metric"),
        "tree_no",
        "node_depth",
        "feature",
        "threshold",
        when(is_split, id_offset + col("left")).alias("left_id"),
        when(is_split, id_offset + col("right")).alias("right_id"),
        "node_value",
        when(is_split, col("error_removed")).alias("error_removed"),
    )


def _with_depth(tree: pa.Table) -> pa.Table:
    tree = tree.sort_by("id")
    children = np.column_stack([tree["left"], tree["right"]])
    depth = np.zeros(len(tree), dtype=np.int32)
    frontier = np.array([0])
    while len(parents := frontier[children[frontier, 0] >= 0]):
        frontier = children[parents].ravel()
        depth[frontier] = depth[parents[0]] + 1
    return tree.append_column("node_depth", pa.array(depth))


def truncate_to_depth(nodes: DataFrame, depth: int) -> DataFrame:
    """Truncate a node table at ``depth``. Trees grow level by level, so this is equivalent to fitting to that depth."""
    can_split = col("node_depth") < depth
    split_cols = ("feature", "threshold", "left_id", "right_id", "error_removed")
    retained_nodes = nodes.filter(col("node_depth") <= depth)
    return retained_nodes.withColumns(
        {name: when(can_split, col(name)) for name in split_cols}
    )


def feature_importance(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's share of the squared error reduction per metric, or 0 if there are no splits."""
    error_reductions = [
        coalesce_zero(F.sum(when(col("feature") == name, col("error_removed"))))
        for name in features
    ]
    forest_stats = nodes.groupBy("metric").agg(
        count_if(col("node_depth") == 0).cast("int").alias("tree_count"),
        array(*error_reductions).alias("by_feature"),
        F.sum("error_removed").alias("overall"),
    )
    return forest_stats.select(
        "*", posexplode("by_feature").alias("position", "removed")
    ).select(
        "metric",
        get(lit(list(features)), "position").alias("feature"),
        (col("position") + 1).alias("feature_no"),
        "tree_count",
        coalesce_zero(try_divide("removed", "overall")).alias("importance"),
    )


def fit_and_score(
    features_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    settings: ForestSettings,
) -> DataFrame:
    """Fit and score like ``series_forests.fit_and_score``, but with one forest per metric shared by all series."""
    spark = features_df.sparkSession
    features_df = stage_as_parquet(features_df)

    def fit_metric(metric: str) -> DataFrame | None:
        rows = quantize_demand_features(
            features_df.filter((col("metric") == metric) & ~col("is_holdout"))
        )
        with training_set(rows, keys, features) as train:
            return (
                None
                if train is None
                else build_node_table(
                    spark, fit_forest(train, settings), metric, features
                )
            )

    forests = run_concurrently(
        spark, *(partial(fit_metric, metric) for metric in METRICS)
    )
    if any(forest is None for forest in forests):
        null_scores = {
            field.name: lit(None).cast(field.dataType)
            for field in StructType.fromDDL(SCORES_SCHEMA)
        }
        return features_df.drop(*features).withColumns(null_scores)
    model = load_forests(reduce(DataFrame.unionByName, forests), features)
    return model.score(
        features_df, settings.interval_level, detailed="is_holdout"
    ).drop(*features)
