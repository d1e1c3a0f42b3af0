"""Grid search over the depth and leaf size of the shared forest, using features free of target leakage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, get, inline, lit, struct, when

from ordertide.functions.numbers import constant_baseline_rmse, rmse
from ordertide.operators.features import LAGGED_FEATURES, LOOKBACKS
from ordertide.operators.saved_forests import BroadcastForests, load_forests
from ordertide.operators.shared_forests import (
    truncate_to_depth,
    fit_in_groups,
    quantize_demand_features,
)
from ordertide.session import run_concurrently
from ordertide.settings import SHARED_FOREST, STORE_KEYS, ForestSettings


class TuningResult(NamedTuple):
    """Validation errors for all candidates, plus the best settings and node table (None without training rows)."""

    report: DataFrame
    settings: ForestSettings
    nodes: DataFrame | None


def run_grid_search(
    rows: DataFrame,
    cutoff: date,
    depths: Sequence[int],
    leaf_sizes: Sequence[int],
    settings: ForestSettings = SHARED_FOREST,
) -> TuningResult:
    """Evaluate every combination of depth and leaf size on the output of ``with_lagged_features``.

    Rows before ``cutoff`` are used for training and the rest for validation. One fit and one traversal per
    leaf size cover all depths, since a shallow forest is a truncation of the deepest one.
    Ties go to the smaller depth, then to the larger leaf size.
    """
    spark = rows.sparkSession
    training_cols = {
        "label": col("total"),
        "metric": lit("total"),
        "is_train": col("period") < cutoff,
    }
    rows = rows.withColumns(training_cols).fillna(0, list(LOOKBACKS))
    candidates = [
        replace(settings, max_depth=depth, min_leaf_rows=leaf_size)
        for depth in sorted(depths)
        for leaf_size in sorted(leaf_sizes, reverse=True)
    ]
    fit = partial(
        fit_in_groups,
        quantize_demand_features(rows.filter("is_train")),
        STORE_KEYS,
        LAGGED_FEATURES,
        "total",
    )
    deepest_candidates = (
        replace(settings, max_depth=max(depths), min_leaf_rows=leaf_size)
        for leaf_size in leaf_sizes
    )
    nodes_by_leaf_size = dict(
        zip(
            leaf_sizes,
            run_concurrently(
                spark, *(partial(fit, candidate) for candidate in deepest_candidates)
            ),
        )
    )
    if any(nodes is None for nodes in nodes_by_leaf_size.values()):
        return TuningResult(
            _build_tuning_report(rows, dict.fromkeys(candidates), candidates[0]),
            candidates[0],
            None,
        )

    validation_jobs = (
        partial(_validation_errors_by_depth, nodes, rows, depths)
        for nodes in nodes_by_leaf_size.values()
    )
    errors_by_leaf_size = dict(
        zip(nodes_by_leaf_size, run_concurrently(spark, *validation_jobs))
    )
    errors = {
        candidate: errors_by_leaf_size[candidate.min_leaf_rows][candidate.max_depth]
        for candidate in candidates
    }
    best = min(candidates, key=lambda candidate: errors[candidate] or 0.0)
    return TuningResult(
        _build_tuning_report(rows, errors, best),
        best,
        truncate_to_depth(nodes_by_leaf_size[best.min_leaf_rows], best.max_depth),
    )


def _validation_errors_by_depth(
    nodes: DataFrame, rows: DataFrame, depths: Sequence[int]
) -> dict[int, float | None]:
    """Return the validation RMSE of a deep forest truncated at each depth."""
    model, rows = load_forests(nodes, LAGGED_FEATURES, ["total"]), rows.filter(
        "NOT is_train"
    )
    if isinstance(model, BroadcastForests):
        errors = (
            rmse(get("predictions", position) - col("label"))
            for position in range(len(depths))
        )
        return dict(
            zip(depths, model.score_at_depths(rows, depths).agg(*errors).first())
        )
    models_by_depth = {
        depth: load_forests(truncate_to_depth(nodes, depth), LAGGED_FEATURES, ["total"])
        for depth in depths
    }
    error = rmse(col("prediction") - col("label"))
    return {
        depth: truncated_model.score(rows).agg(error).first()[0]
        for depth, truncated_model in models_by_depth.items()
    }


def _build_tuning_report(
    rows: DataFrame, errors: Mapping[ForestSettings, float | None], best: ForestSettings
) -> DataFrame:
    train_label, validation_label = (
        when(condition, col("label"))
        for condition in (col("is_train"), ~col("is_train"))
    )
    candidate_results = [
        struct(
            lit(candidate.max_depth).alias("max_depth"),
            lit(candidate.min_leaf_rows).alias("min_leaf_rows"),
            lit(error).cast("double").alias("rmse"),
            lit(candidate == best).alias("is_best"),
        )
        for candidate, error in errors.items()
    ]
    return (
        rows.agg(
            count(train_label).alias("train_rows"),
            count(validation_label).alias("validation_rows"),
            constant_baseline_rmse(validation_label, avg(train_label)).alias(
                "baseline_rmse"
            ),
        )
        .select("*", inline(array(*candidate_results)))
        .select(
            "max_depth",
            "min_leaf_rows",
            "train_rows",
            "validation_rows",
            "rmse",
            "baseline_rmse",
            "is_best",
        )
    )
