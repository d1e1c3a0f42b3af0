"""Histogram-based training of shared forests on datasets too large for MLlib's bootstrap samples.

MLlib stores a sample count and a node ID per row and tree, about 1 KB per row. This module stores no per-tree row
state. Features are binned, and rows with identical bins and label are aggregated into one "cell" with a row count.
At each tree level, tasks regenerate the bootstrap weights and build histograms by node and bin. Spark merges the
histograms for each node, and only the best splits are collected to the driver. All rows are used and, as in MLlib,
each row has a Poisson(1) bootstrap weight in each tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode, xxhash64

from ordertide.folders import HadoopDirectory
from ordertide.operators.features import feature_array
from ordertide.operators.trees import Forest, predict_per_tree
from ordertide.session import materialize, get_shared_dir, stage_as_parquet
from ordertide.settings import ForestSettings

# Sized so that a block's arrays fit in the CPU cache and a task's blocks use about 50 MB.
CELLS_PER_BLOCK = 16_000
BLOCKS_PER_TASK = 128
NODES_PER_GROUP = 256
MAX_BINS = 256

_SPLITS_SCHEMA = "tree INT, node LONG, feature LONG, cut LONG, gain DOUBLE, value DOUBLE, left DOUBLE, right DOUBLE"
# Inverse CDF lookup table that maps a uniform 16-bit integer to a Poisson(1) sample.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(n) for n in range(12)]),
    np.arange(2**16) + 0.5,
)
_POISSON_TABLE = _POISSON_TABLE.astype(np.uint8)


@dataclass(frozen=True)
class BinnedDataset:
    """Binned training data: distinct rows (``cells``) with counts (``copies``), also packed into array ``blocks``."""

    edges: Mapping[str, np.ndarray]
    cells: DataFrame
    blocks: DataFrame

    def count(self) -> int:
        """Return the number of training rows before aggregation into cells."""
        return self.cells.agg(F.sum("copies")).first()[0]


class BinnedForest(NamedTuple):
    """Concatenated trees that score unbinned feature values, and the squared error reduction of each split."""

    trees: Forest
    error_removed: np.ndarray


class _TreeLevel(NamedTuple):
    """The splits at one depth of a tree. Node IDs start at 1; 0 is a sentinel for cells that already reached a leaf."""

    feature: np.ndarray
    cut: np.ndarray
    left_child: np.ndarray


def bin_column_names(features: Sequence[str]) -> list[str]:
    """Return the names of the bin columns added by ``with_bins``."""
    return [f"{name}_bin" for name in features]


def with_bins(rows: DataFrame, edges: Mapping[str, np.ndarray]) -> DataFrame:
    """Add a bin index column per feature, equal to the number of bin edges strictly below the value."""
    splits = [
        [-math.inf, *np.nextafter(feature_edges, math.inf).tolist(), math.inf]
        for feature_edges in edges.values()
    ]
    double_cols = {f"{name}_double": col(name).cast("double") for name in edges}
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(double_cols),
        outputCols=bin_column_names(edges),
    )
    return bucketizer.transform(rows.withColumns(double_cols)).drop(*double_cols)


def compute_bin_edges(
    rows: DataFrame, features: Sequence[str], bins: int
) -> dict[str, np.ndarray]:
    """Return each feature's bin edges: midpoints between its distinct values if they fit in ``bins``, else quantiles."""
    if not 2 <= bins <= MAX_BINS:
        raise ValueError(f"bins must be between 2 and {MAX_BINS}")
    # Round to 12 significant bits (Veltkamp splitting) to bound the number of distinct values regardless of row count.
    scaled = col("value") * float(2**41 + 1)
    rounded = (scaled - (scaled - col("value"))).alias("value")
    values = rows.select(posexplode(feature_array(features)).alias("position", "value"))
    value_counts = (
        values.groupBy("position", rounded).count().toArrow().sort_by("value")
    )
    positions, values, counts = (column.to_numpy() for column in value_counts.columns)
    edges = {}
    for position, name in enumerate(features):
        distinct_values = values[positions == position]
        cum_counts = np.cumsum(counts[positions == position])
        edges[name] = (
            (distinct_values[:-1] + distinct_values[1:]) / 2
            if len(distinct_values) > 1
            else distinct_values
        )
        if len(distinct_values) > bins:
            edges[name] = edges[name][_quantile_cuts(cum_counts, bins)]
    return edges


def _quantile_cuts(cum_counts: np.ndarray, bins: int) -> list[int]:
    """Return the indices of the distinct values after which to place a bin edge.

    The rows above each cut are divided evenly among the remaining bins, so a frequent value does not waste bins.
    """
    cuts, binned_count = [], 0
    for remaining_bins in range(bins, 1, -1):
        cuts.append(
            min(
                int(
                    np.searchsorted(
                        cum_counts,
                        binned_count + (cum_counts[-1] - binned_count) / remaining_bins,
                    )
                ),
                len(cum_counts) - 2,
            )
        )
        binned_count = cum_counts[cuts[-1]]
    return sorted(set(cuts))


@contextmanager
def binned_rows(
    rows: DataFrame, features: Sequence[str], bins: int
) -> Iterator[BinnedDataset]:
    """Yield a ``BinnedDataset`` built from a non-empty DataFrame with a ``label`` column.

    Block contents depend only on the input data, so reruns are deterministic.
    """
    spark = rows.sparkSession
    edges = compute_bin_edges(rows, features, bins)
    bin_cols = [
        col(name).cast("short").alias(name, metadata={})
        for name in bin_column_names(features)
    ]
    cells = with_bins(rows, edges).select(*bin_cols, col("label").cast("double"))
    keys = cells.columns
    staging_dir = HadoopDirectory(spark, get_shared_dir(spark))
    staging_name = staging_dir.new_name("cells")
    try:
        cells = stage_as_parquet(
            cells.groupBy(*keys).agg(F.count("*").alias("copies")),
            staging_dir.path(staging_name),
        )
        num_blocks = math.ceil(cells.count() / CELLS_PER_BLOCK)
        parallelism = spark.sparkContext.defaultParallelism
        num_partitions = min(
            num_blocks,
            parallelism * math.ceil(num_blocks / (parallelism * BLOCKS_PER_TASK)),
        )
        bucketed_df = cells.withColumn(
            "block", pmod(xxhash64(*keys), lit(num_blocks)).cast("int")
        )
        blocks = bucketed_df.groupBy("block").applyInArrow(
            _pack_block, "block INT, bins BINARY, labels BINARY, copies BINARY"
        )
        yield BinnedDataset(
            edges, cells, materialize(blocks.repartitionById(num_partitions, "block"))
        )
    finally:
        staging_dir.discard(staging_name)


def _pack_block(cells: pa.Table) -> pa.Table:
    """Serialize a block into one row. Cells with ``copies`` > 1 sort first, and only their counts are stored."""
    bin_names = cells.drop_columns(["block", "label", "copies"]).column_names
    cells = cells.sort_by(
        [(name, "descending") for name in ("copies", "label", *bin_names)]
    )
    bins = np.array([cells[name].to_numpy() for name in bin_names]).astype(np.uint8)
    copies = cells["copies"].to_numpy()
    arrays = {
        "bins": bins,
        "labels": cells["label"].to_numpy(),
        "copies": copies[copies > 1],
    }
    return pa.table(
        {
            "block": cells["block"][:1],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def fit_binned_forest(
    train: BinnedDataset, settings: ForestSettings, max_depth: int
) -> BinnedForest:
    """Fit a random forest with one pass over the blocks per tree level."""
    trees = _grow_trees(
        train, settings.trees, max_depth, settings.min_leaf_rows, seed=settings.seed
    )
    return _assemble_forest(trees, list(train.edges.values()))


def fit_gradient_boosting(
    train: BinnedDataset, trees: int, max_depth: int, min_leaf_rows: int, step: float
) -> BinnedForest:
    """Fit gradient-boosted trees with squared error loss, using the same step sizes as MLlib.

    The trees are scaled so that the ensemble's prediction is their mean.
    """
    edges = list(train.edges.values())
    fitted_trees = []
    ensemble = None
    # The first tree has weight 1. Later trees follow the gradient, which is twice the residual.
    weights = np.array([1.0, *[2 * step] * (trees - 1)])
    for _ in range(trees):
        fitted_trees += _grow_trees(
            train, 1, max_depth, min_leaf_rows, earlier=ensemble
        )
        ensemble = _assemble_forest(
            fitted_trees,
            [np.arange(len(feature_edges)) for feature_edges in edges],
            weights,
        ).trees
    return _assemble_forest(fitted_trees, edges, weights * trees)


def _feature_bin_offsets(edges: Iterable[np.ndarray]) -> np.ndarray:
    """Return each feature's start offset in a node's histogram, followed by the total number of bins."""
    return np.cumsum([0, *(len(feature_edges) + 1 for feature_edges in edges)])


def _grow_trees(
    train: BinnedDataset,
    trees: int,
    max_depth: int,
    min_leaf_rows: int,
    seed: int | None = None,
    earlier: Forest | None = None,
) -> list[pa.Table]:
    """Grow trees level by level and return a table of splits for each.

    If ``earlier`` is given, the trees are fitted to its residuals. Rows are bootstrapped only if ``seed`` is set.
    """
    sc = train.blocks.sparkSession.sparkContext
    offsets = _feature_bin_offsets(train.edges.values())
    active_trees, splits_by_tree = (
        {tree: [] for tree in range(trees)} for _ in range(2)
    )
    min_child_rows = min_leaf_rows if max_depth else math.inf

    def select_splits(partial_histograms: pa.Table) -> pa.Table:
        return _find_best_splits(offsets, min_child_rows, partial_histograms)

    for _ in range(max(max_depth, 1)):
        broadcast_trees = sc.broadcast(active_trees)
        histograms_df = train.blocks.mapInArrow(
            partial(_build_histograms, broadcast_trees, offsets, seed, earlier),
            "tree INT, first LONG, slots BINARY, sums BINARY",
        )
        best_splits = (
            histograms_df.groupBy("tree", "first")
            .applyInArrow(select_splits, _SPLITS_SCHEMA)
            .toArrow()
        )
        broadcast_trees.destroy()
        best_splits = best_splits.sort_by(
            [("tree", "ascending"), ("node", "ascending")]
        )
        tree_bounds = np.searchsorted(best_splits["tree"], np.arange(trees + 1))
        for tree in list(active_trees):
            nodes = best_splits[tree_bounds[tree] : tree_bounds[tree + 1]]
            splits_by_tree[tree].append(nodes)
            if np.any(nodes["gain"].to_numpy() > 0):
                active_trees[tree].append(_to_tree_level(nodes))
            else:
                del active_trees[tree]
        if not active_trees:
            break
    return [pa.concat_tables(levels) for levels in splits_by_tree.values()]


def _to_tree_level(nodes: pa.Table) -> _TreeLevel:
    feature, cut, gain = (
        np.append(0, nodes[name]) for name in ("feature", "cut", "gain")
    )
    is_split = gain > 0
    return _TreeLevel(
        feature,
        np.where(is_split, cut, MAX_BINS - 1).astype(np.uint8),
        is_split * (2 * np.cumsum(is_split) - 1),
    )


def bootstrap_weights(
    seed: int | None, tree: int, block: int, size: int, copies: np.ndarray
) -> np.ndarray:
    """Return a tree's bootstrap weight for each cell in a block, or the row counts if ``seed`` is None.

    A cell of n rows has a Poisson(n) weight, equivalent to the sum of n Poisson(1) samples.
    """
    if seed is None:
        return np.pad(copies, (0, size - len(copies)), constant_values=1)
    rng = np.random.default_rng([seed % 2**64, tree, block])
    single_row_weights = _POISSON_TABLE.take(
        rng.integers(2**16, size=size - len(copies), dtype=np.uint16)
    )
    return np.concatenate([rng.poisson(copies), single_row_weights])


def _build_histograms(
    growing: Broadcast,
    starts: np.ndarray,
    seed: int | None,
    earlier: Forest | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's sparse histograms for the active nodes of each tree.

    Each bin is a complex number: the real part is the weighted row count, the imaginary part the weighted label sum.
    """
    blocks, total_bins = [], int(starts[-1])
    for block in (block for batch in batches for block in batch.to_pylist()):
        bins = np.frombuffer(block["bins"], np.uint8).reshape(len(starts) - 1, -1)
        labels = np.frombuffer(block["labels"])
        if earlier is not None:
            # Round residuals to multiples of 2**-20 so that sums are exact and merge order cannot affect a split.
            labels = (
                np.rint(
                    (labels - predict_per_tree(earlier, bins.T).sum(axis=1)) * 2**20
                )
                / 2**20
            )
        blocks.append(
            (block["block"], bins, labels, np.frombuffer(block["copies"], np.int64))
        )
    for tree, levels in growing.value.items():
        num_nodes = levels[-1].left_child.max() + 2 if levels else 2
        histograms = np.zeros(num_nodes * total_bins, dtype=complex)
        for block, bins, labels, copies in blocks:
            weights = bootstrap_weights(seed, tree, block, len(labels), copies)
            cell_idx = np.flatnonzero(weights > 0)
            node_idx = np.ones_like(cell_idx)
            for feature, cut, left_child in levels:
                values = bins.take(
                    (feature * len(labels)).take(node_idx, mode="wrap") + cell_idx,
                    mode="wrap",
                )
                node_idx = left_child.take(node_idx, mode="wrap") + (
                    values > cut.take(node_idx, mode="wrap")
                )
            cell_stats = np.empty(len(cell_idx), dtype=complex)
            cell_stats.real = weights.take(cell_idx, mode="wrap")
            cell_stats.imag = cell_stats.real * labels.take(cell_idx, mode="wrap")
            node_idx *= total_bins
            for offset, feature_bins in zip(starts, bins):
                np.add.at(
                    histograms[offset:],
                    node_idx + feature_bins.take(cell_idx, mode="wrap"),
                    cell_stats,
                )
        for first_node in range(1, num_nodes, NODES_PER_GROUP):
            group = histograms[
                first_node * total_bins : (first_node + NODES_PER_GROUP) * total_bins
            ]
            nonzero_idx = np.flatnonzero(group.real > 0).astype(np.int32)
            if len(nonzero_idx):
                columns = [
                    pa.array([tree], pa.int32()),
                    [first_node],
                    [nonzero_idx.tobytes()],
                    [group[nonzero_idx].tobytes()],
                ]
                yield pa.record_batch(columns, names=["tree", "first", "slots", "sums"])


def _find_best_splits(
    starts: np.ndarray, min_child_rows: float, partial_histograms: pa.Table
) -> pa.Table:
    """Merge a node group's histograms and return the split that most reduces each node's squared error.

    Leaves have a ``gain`` of 0.
    """
    nonzero_indices = [
        np.frombuffer(part.as_buffer(), np.int32)
        for part in partial_histograms["slots"]
    ]
    total_bins = int(starts[-1])
    histograms = np.zeros(
        (max(idx[-1] for idx in nonzero_indices) // total_bins + 1, total_bins),
        dtype=complex,
    )
    for idx, part in zip(nonzero_indices, partial_histograms["sums"]):
        histograms.reshape(-1)[idx] += np.frombuffer(part.as_buffer(), complex)
    left = np.hstack(
        [
            np.cumsum(feature_hist, axis=1)
            for feature_hist in np.hsplit(histograms, starts[1:-1])
        ]
    )
    parent = left[:, [starts[1] - 1]]
    right = parent - left
    parent_mean, left_mean, right_mean = (
        stats.imag / np.maximum(stats.real, 1) for stats in (parent, left, right)
    )
    gain = np.square(left_mean - right_mean) * (left.real * right.real) / parent.real
    gain[np.minimum(left.real, right.real) < min_child_rows] = 0
    node_idx = np.arange(len(histograms))
    best_bin = gain.argmax(axis=1)
    feature = np.searchsorted(starts, best_bin, side="right") - 1
    return pa.table(
        {
            "tree": pa.repeat(partial_histograms["tree"][0], len(node_idx)),
            "node": node_idx + partial_histograms["first"][0].as_py(),
            "feature": feature,
            "cut": best_bin - starts[feature],
            "gain": gain[node_idx, best_bin],
            "value": parent_mean[:, 0],
            "left": left_mean[node_idx, best_bin],
            "right": right_mean[node_idx, best_bin],
        }
    )


def _assemble_forest(
    trees: list[pa.Table],
    edges: list[np.ndarray],
    weights: Iterable[float] = repeat(1.0),
) -> BinnedForest:
    """Build a forest from per-tree split tables, skipping trees whose bootstrap sample was empty.

    Nodes are in breadth-first order, so child indices are assigned sequentially.
    """
    thresholds = np.concatenate(
        [np.append(feature_edges, math.inf) for feature_edges in edges]
    )
    offsets = _feature_bin_offsets(edges)
    tree_arrays, root_idx = [], 0
    for tree, weight in zip(filter(len, trees), weights):
        split_idx = np.flatnonzero(tree["gain"].to_numpy() > 0)
        splits = {name: tree[name].to_numpy()[split_idx] for name in tree.column_names}
        num_nodes = 1 + 2 * len(split_idx)
        feature = np.zeros(num_nodes, dtype=np.intp)
        threshold = np.zeros(num_nodes)
        gain = np.zeros(num_nodes)
        feature[split_idx], gain[split_idx] = splits["feature"], splits["gain"]
        threshold[split_idx] = thresholds[offsets[splits["feature"]] + splits["cut"]]
        children = np.repeat(np.arange(num_nodes), 2).reshape(-1, 2)
        children[split_idx] = np.arange(1, num_nodes).reshape(-1, 2)
        value = np.append(
            tree["value"][0].as_py(), np.column_stack([splits["left"], splits["right"]])
        )
        tree_arrays.append(
            ([root_idx], feature, threshold, children + root_idx, weight * value, gain)
        )
        root_idx += num_nodes
    *fields, gain = map(np.concatenate, zip(*tree_arrays))
    return BinnedForest(Forest(*fields), gain)
