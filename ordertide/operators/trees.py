"""NumPy kernels for fitting and traversing regression trees inside Spark tasks.

Spark handles the partitioning; these helpers only do the computation for one series or one
Arrow batch. The method follows Breiman, "Random Forests", Machine Learning 45 (2001).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from ordertide.settings import ForestSettings

# Traversals per vectorized step: enough to amortize interpreter overhead, few enough to fit in the CPU cache.
TRAVERSALS_PER_CHUNK = 16_000


class Forest(NamedTuple):
    """Trees stored as parallel arrays indexed by node. A child link back to the node itself ends a traversal."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray


class _RankedFeatures(NamedTuple):
    """Non-constant features, their concatenated distinct values, each value's column, and each row's value indices."""

    varying: np.ndarray
    values: np.ndarray
    column_of: np.ndarray
    ranks: np.ndarray


def _take(
    array: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Return ``array[indices]`` using NumPy's fastest mode. The indices must be in bounds."""
    return array.take(indices, axis, mode="wrap")


def traverse_levels(
    forest: Forest, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Traverse all trees for all rows in lockstep, yielding ``(flat_index, parent, child)`` for each level.

    Entry ``i`` belongs to row ``i // trees`` and tree ``i % trees``. ``flat_index`` locates the feature value
    tested by the split in the flattened rows. A finished traversal stays on its node.
    """
    values = np.ravel(rows)
    children = forest.children.ravel()
    row_offsets = np.repeat(np.arange(len(rows)) * rows.shape[1], len(forest.roots))
    parent = np.tile(forest.roots, len(rows))
    for _ in range(len(forest.value)):
        flat_index = row_offsets + _take(forest.feature, parent)
        child = _take(
            children,
            2 * parent + (_take(values, flat_index) > _take(forest.threshold, parent)),
        )
        yield flat_index, parent, child
        if np.array_equal(parent, child):
            return
        parent = child
    raise ValueError("the links between the nodes form a cycle")


def iter_row_chunks(forest: Forest, row_count: int) -> Iterator[slice]:
    """Yield row slices sized for efficient processing by ``traverse_levels``."""
    size = max(1, TRAVERSALS_PER_CHUNK // len(forest.roots))
    return (slice(start, start + size) for start in range(0, row_count, size))


def predict_per_tree(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Return each tree's prediction for each row, with shape (rows, trees)."""
    predictions = np.empty((len(rows), len(forest.roots)))
    for chunk in iter_row_chunks(forest, len(rows)):
        predictions[chunk] = _take(
            forest.value, _find_leaf_nodes(forest, rows[chunk])
        ).reshape(-1, len(forest.roots))
    return predictions


def _find_leaf_nodes(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Return the leaf for each row and tree. Finished traversals are dropped so a few deep ones do not slow the rest."""
    values = np.ravel(rows)
    children = forest.children.ravel()
    row_offsets = np.repeat(np.arange(len(rows)) * rows.shape[1], len(forest.roots))
    parent = np.tile(forest.roots, len(rows))
    leaves = np.empty_like(parent)
    traversal_ids = np.arange(len(parent))
    for _ in range(len(forest.value)):
        goes_right = _take(values, row_offsets + _take(forest.feature, parent)) > _take(
            forest.threshold, parent
        )
        child = _take(children, parent + parent + goes_right)
        moved = child != parent
        if 3 * np.count_nonzero(moved) <= 2 * len(moved):
            leaves[traversal_ids], (active,) = child, moved.nonzero()
            if not len(active):
                return leaves
            traversal_ids = _take(traversal_ids, active)
            row_offsets = _take(row_offsets, active)
            child = _take(child, active)
        parent = child
    raise ValueError("the links between the nodes form a cycle")


def predict_at_depths(
    forest: Forest, rows: np.ndarray, depths: Sequence[int]
) -> np.ndarray:
    """Return the mean prediction with the trees truncated at each depth, with shape (rows, depths)."""
    means = np.empty((len(rows), len(depths)))
    for chunk in iter_row_chunks(forest, len(rows)):
        levels = [parent for _, parent, _ in traverse_levels(forest, rows[chunk])]
        for column, depth in enumerate(depths):
            nodes_at_depth = levels[min(depth, len(levels) - 1)]
            means[chunk, column] = (
                _take(forest.value, nodes_at_depth)
                .reshape(-1, len(forest.roots))
                .mean(axis=1)
            )
    return means


def feature_contributions(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Return, per row and feature, the change in prediction from splits on that feature, averaged over trees."""
    contributions = np.zeros(rows.shape)
    for chunk in iter_row_chunks(forest, len(rows)):
        chunk_view = contributions[chunk].reshape(-1)
        for flat_index, parent, child in traverse_levels(forest, rows[chunk]):
            chunk_view += np.bincount(
                flat_index,
                _take(forest.value, child) - _take(forest.value, parent),
                len(chunk_view),
            )
    return contributions / len(forest.roots)


def roll_forward(
    forest: Forest,
    history: np.ndarray,
    calendar: np.ndarray,
    lag_ranges: list[tuple[int, int]],
    round_forecasts: bool,
) -> np.ndarray:
    """Forecast many series recursively, one day at a time, returning shape (series, days).

    A day's features are its ``calendar`` values followed by the mean over each ``(max_lag, min_lag)`` range in
    ``lag_ranges``. The means ignore NaN and are 0 if no values remain.
    """
    history_days = history.shape[1]
    values = np.hstack([np.nan_to_num(history), np.zeros(calendar.shape[:2])])
    is_valid = np.hstack([~np.isnan(history), np.ones(calendar.shape[:2])])
    for day in range(history_days, values.shape[1]):
        windows = (
            slice(day - max_lag, day - min_lag + 1) for max_lag, min_lag in lag_ranges
        )
        means = [
            values[:, window].sum(axis=1)
            / np.maximum(is_valid[:, window].sum(axis=1), 1)
            for window in windows
        ]
        forecast = predict_per_tree(
            forest, np.column_stack([calendar[:, day - history_days], *means])
        ).mean(axis=1)
        values[:, day] = np.rint(forecast) if round_forecasts else forecast
    return values[:, history_days:]


def prediction_interval(tree_predictions: np.ndarray, level: float) -> np.ndarray:
    """Return the lower and upper percentiles of each row's per-tree predictions, linearly interpolated."""
    sorted_values = np.sort(tree_predictions, axis=1)
    position = np.array([1 - level, 1 + level]) / 2 * (tree_predictions.shape[1] - 1)
    below = sorted_values[:, np.floor(position).astype(int)]
    above = sorted_values[:, np.ceil(position).astype(int)]
    return (below + (above - below) * (position % 1)).T


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, settings: ForestSettings
) -> Forest:
    """Fit a forest on one series, in batches of trees sized to fit the CPU cache."""
    rng = np.random.default_rng(settings.seed)
    bootstrap_counts, rng.bit_generator.state = _draw_bootstrap_counts(
        settings.seed, settings.trees, len(labels)
    )
    ranked_features = _rank_features(rows)
    subforests = []
    id_offset = 0
    for batch_counts in np.array_split(
        bootstrap_counts,
        min(settings.trees, 1 + bootstrap_counts.size // TRAVERSALS_PER_CHUNK),
    ):
        subforest = fit_trees(ranked_features, labels, batch_counts, settings, rng)
        subforests.append(
            subforest._replace(
                roots=subforest.roots + id_offset,
                children=subforest.children + id_offset,
            )
        )
        id_offset += len(subforest.value)
    return Forest(*map(np.concatenate, zip(*subforests)))


@lru_cache(maxsize=256)
def _draw_bootstrap_counts(seed: int, trees: int, size: int) -> tuple[np.ndarray, dict]:
    """Return bootstrap counts per tree and row for any series of this size, and the resulting RNG state."""
    rng = np.random.default_rng(seed)
    counts = rng.multinomial(size, np.full(size, 1 / size), size=trees)
    return counts.astype(np.min_scalar_type(counts.max())), rng.bit_generator.state


def _rank_features(rows: np.ndarray) -> _RankedFeatures:
    varying = (
        np.flatnonzero(np.ptp(rows, axis=0))
        if np.ptp(rows, axis=0).any()
        else np.array([0])
    )
    values, ranks = zip(
        *(np.unique(rows[:, feature], return_inverse=True) for feature in varying)
    )
    counts = np.array([len(distinct) for distinct in values])
    ranks = np.array(ranks) + (np.cumsum(counts) - counts)[:, None]
    return _RankedFeatures(
        varying,
        np.concatenate(values),
        np.repeat(np.arange(len(varying)), counts),
        ranks,
    )


def fit_trees(
    rows: np.ndarray | _RankedFeatures,
    labels: np.ndarray,
    bootstrap_counts: np.ndarray,
    settings: ForestSettings,
    rng: np.random.Generator,
) -> Forest:
    """Fit one tree per row of ``bootstrap_counts`` (how often it sampled each training row), one level per pass.

    A sample is a training row drawn for one tree. A bin groups a node's samples that share one value of one
    feature. Bins stay sorted by node, feature and value, so cumulative sums give the exact gain of every split.
    """
    varying, values, column_of, ranks = (
        rows if isinstance(rows, _RankedFeatures) else _rank_features(rows)
    )
    num_features = len(varying)
    sample_indices = np.flatnonzero(bootstrap_counts > 0)
    node = sample_indices // len(labels)
    row = sample_indices - node * len(labels)
    weight = _take(bootstrap_counts, sample_indices).astype(float)
    label = _take(labels, row)
    bins = _take(ranks, row, 1) + node * len(values)
    bin_node, bin_value = np.divmod(
        np.arange(len(bootstrap_counts) * len(values)), len(values)
    )

    levels = []
    node_ids = np.arange(len(bootstrap_counts))
    while len(node_ids):
        node_weight = np.bincount(node, weight)
        mean = np.bincount(node, weight * label) / node_weight
        feature = np.zeros(len(node_ids), int)
        threshold = np.zeros(len(node_ids))
        children = node_ids.repeat(2).reshape(-1, 2)
        levels.append((feature, threshold, children, mean))

        residual = weight * (label - mean.take(node))
        is_impure = np.bincount(node, np.abs(residual)) > 1e-9
        if not is_impure.any() or len(levels) - 1 == settings.max_depth:
            break

        # Pack weights and residuals into complex numbers to sum both in one pass.
        sample_stats = np.empty(len(node), complex)
        bin_sums = np.zeros(len(bin_node), complex)
        sample_stats.real, sample_stats.imag = weight, residual
        for feature_bins in bins:
            np.add.at(bin_sums, feature_bins, sample_stats)
        (active_bins,) = (bin_sums.real > 0).nonzero()
        if not is_impure.all():
            active_bins = active_bins.compress(
                is_impure.take(bin_node.take(active_bins))
            )
        new_bin_index = np.empty(len(bin_sums), dtype=np.intp)
        new_bin_index[active_bins] = np.arange(len(active_bins))
        bin_sums = bin_sums.take(active_bins)
        bin_node = bin_node.take(active_bins)
        bin_value = bin_value.take(active_bins)
        group_weight = (node_weight * is_impure).repeat(num_features)
        group = bin_node * num_features + column_of.take(bin_value)
        best_bins = _find_best_split_bins(
            bin_node, group, group_weight, bin_sums, settings, rng
        )

        split_nodes = bin_node[best_bins]
        value = bin_value[best_bins]
        column = column_of[value]
        feature[split_nodes], threshold[split_nodes] = (
            varying[column],
            (values[value] + values[bin_value[best_bins + 1]]) / 2,
        )
        node_ids = node_ids[-1] + 1 + np.arange(2 * len(split_nodes))
        children[split_nodes] = node_ids.reshape(2, -1).T

        # All left children come first and reuse their parents' bins; right children get a copy.
        split_index = np.full(len(mean), -1)
        split_index[split_nodes] = np.arange(len(split_nodes))
        node = split_index.take(node)
        if len(split_nodes) < len(mean):
            (active_samples,) = (node >= 0).nonzero()
            node = node.take(active_samples)
            weight = weight.take(active_samples)
            label = label.take(active_samples)
            bins = _take(bins, active_samples, 1)
        bins = _take(new_bin_index, bins)
        goes_right = (
            bins.take((column * len(node)).take(node) + np.arange(len(node)))
            > best_bins.take(node)
        ).astype(int)
        node += goes_right * len(split_nodes)
        bins += goes_right * len(active_bins)
        bin_node = split_index.take(bin_node)
        bin_node = np.concatenate([bin_node, bin_node + len(split_nodes)])
        bin_value = np.concatenate([bin_value, bin_value])
    return Forest(np.arange(len(bootstrap_counts)), *map(np.concatenate, zip(*levels)))


def _find_best_split_bins(
    node: np.ndarray,
    group: np.ndarray,
    group_weight: np.ndarray,
    bin_sums: np.ndarray,
    settings: ForestSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return, for each splittable node, the bin after which a split reduces squared error the most.

    A group is the bins of one node and feature. Its residuals sum to 0, so the cumulative sum resets at each
    group boundary. Ties between features are broken at random.
    """
    cumulative_sums = bin_sums.cumsum()
    right_weight = group_weight.cumsum().take(group) - cumulative_sums.real
    left_weight = group_weight.take(group) - right_weight
    (candidates,) = (
        np.minimum(left_weight, right_weight) >= settings.min_leaf_rows
    ).nonzero()
    gain = (cumulative_sums.imag[candidates] ** 2 + 1e-12) / (
        left_weight * right_weight
    ).take(candidates)
    gain *= (1 + 1e-9 * rng.random(len(group_weight))).take(group.take(candidates))
    node, max_gain = node.take(candidates), np.zeros(node[-1] + 1)
    np.maximum.at(max_gain, node, gain)
    (best_indices,) = (gain == max_gain.take(node)).nonzero()
    node = node.take(best_indices)
    is_first = np.ones(len(best_indices), bool)
    is_first[1:] = node[1:] != node[:-1]
    return candidates.take(best_indices[is_first])
