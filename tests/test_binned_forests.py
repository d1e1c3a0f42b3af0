"""Tests for shared models on large inputs: the binned forest versus exhaustive search, and the jobs that use it."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from ordertide.operators import binned_forests, lagged_models, shared_forests
from ordertide.operators.features import with_lagged_features
from ordertide.operators.saved_forests import load_forests
from ordertide.operators.tuning import run_grid_search
from ordertide.plans import training
from ordertide.session import stage_as_parquet
from ordertide.settings import ForestSettings
from tests.support import expected_result, to_pandas, root_mean_square

FEATURES = ["a", "b", "constant"]
SMALL_FOREST = ForestSettings(trees=5, max_depth=3)


@pytest.fixture
def many_rows(monkeypatch):
    """Force the large-input code path and fail the test if MLlib's random forest is fitted."""
    monkeypatch.setattr(shared_forests, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("a bootstrap count is stored per row"),
    )


@pytest.fixture(scope="module")
def rows(spark):
    base_df = spark.range(900, numPartitions=2).selectExpr(
        "id", "id % 7 AS a", "pmod(hash(id), 20) / 4 - 1 AS b"
    )
    return base_df.selectExpr(
        "a",
        "b",
        "true AS constant",
        "if(a = 0, 90, a * b + pmod(hash(id, 1), 5)) AS label",
    )


@pytest.fixture(scope="module")
def store_days(spark):
    base_df = spark.range(360, numPartitions=1)
    days_df = base_df.selectExpr(
        "id % 3 AS store_id", "DATE '2025-01-06' + int(id / 3) AS period"
    )
    total_expr = "bigint((4 + store_id) * (2 + weekday(period)) + pmod(hash(store_id, period), 9)) AS total"
    return stage_as_parquet(
        with_lagged_features(days_df.selectExpr("*", total_expr), [])
    )


@pytest.mark.parametrize(("depth", "min_leaf_rows"), [(0, 1), (5, 1), (5, 60)])
def test_every_split_is_optimal_for_bootstrap_sample(
    rows, monkeypatch, depth, min_leaf_rows
):
    monkeypatch.setattr(binned_forests, "CELLS_PER_BLOCK", 200)
    settings = ForestSettings(trees=3, min_leaf_rows=min_leaf_rows)
    with binned_forests.binned_rows(rows, FEATURES, 32) as train:
        (forest, gains), blocks = (
            binned_forests.fit_binned_forest(train, settings, depth),
            train.blocks.collect(),
        )
        assert train.cells.count() < train.count() == 900 and len(blocks) > 1
    a, b, _ = np.hstack(
        [np.frombuffer(block.bins, np.uint8).reshape(3, -1) for block in blocks]
    )
    columns = [a, b / 4 - 1]
    labels = np.concatenate([np.frombuffer(block.labels) for block in blocks])

    def squared_error(indices):
        return labels[indices].var() * len(indices)

    def check_subtree(node, indices, node_depth):
        assert forest.value[node] == pytest.approx(labels[indices].mean())
        split_masks = [
            column[indices] <= value
            for column in columns
            for value in np.unique(column)
        ]
        valid_masks = [
            mask
            for mask in split_masks
            if min(mask.sum(), (~mask).sum()) >= min_leaf_rows and node_depth < depth
        ]
        best_gain = max(
            (
                squared_error(indices)
                - squared_error(indices[mask])
                - squared_error(indices[~mask])
                for mask in valid_masks
            ),
            default=0,
        )
        assert gains[node] == pytest.approx(best_gain, abs=1e-7)
        if best_gain < 1e-7:
            assert list(forest.children[node]) == [node, node]
            return
        left_mask = columns[forest.feature[node]][indices] <= forest.threshold[node]
        assert squared_error(indices) - squared_error(
            indices[left_mask]
        ) - squared_error(indices[~left_mask]) == pytest.approx(best_gain)
        for child, mask in zip(forest.children[node], (left_mask, ~left_mask)):
            check_subtree(child, indices[mask], node_depth + 1)

    assert len(set(forest.value[forest.roots])) == 3
    block_specs = [
        (block.block, len(block.labels) // 8, np.frombuffer(block.copies, np.int64))
        for block in blocks
    ]
    for tree_index, root in enumerate(forest.roots):
        weights = np.concatenate(
            [
                binned_forests.bootstrap_weights(settings.seed, tree_index, *spec)
                for spec in block_specs
            ]
        )
        check_subtree(root, np.repeat(np.arange(len(labels)), weights), 0)


def test_cell_bootstrap_weight_scales_with_row_count():
    multi_row, single_row = np.split(
        binned_forests.bootstrap_weights(42, 0, 0, 200_000, np.full(100_000, 300)), 2
    )
    assert [
        multi_row.mean(),
        multi_row.var(),
        single_row.mean(),
        single_row.var(),
    ] == pytest.approx([300, 300, 1, 1], rel=0.02)


def test_bin_edges_are_exact_for_low_cardinality_and_quantiles_otherwise(spark):
    df = spark.range(4000).selectExpr(
        "2023 + id % 3 AS year", "greatest(id - 2499, 0) AS mostly_zero"
    )
    edges = binned_forests.compute_bin_edges(df, df.columns, 4)
    assert edges["year"].tolist() == [2023.5, 2024.5] and edges[
        "mostly_zero"
    ].tolist() == [0.5, 500.5, 1000.5]


def test_predictions_match_after_repartitioning_and_node_table_round_trip(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(binned_forests, "CELLS_PER_BLOCK", 200)
    with binned_forests.binned_rows(rows, FEATURES, 8) as train:
        model = shared_forests.fit_forest(train, SMALL_FOREST)
    with binned_forests.binned_rows(rows.repartition(5), FEATURES, 8) as train:
        nodes = shared_forests.build_node_table(
            spark, shared_forests.fit_forest(train, SMALL_FOREST), "total", FEATURES
        )
    fitted = shared_forests.add_prediction(
        model, rows.selectExpr("*", "'total' AS metric"), FEATURES, "fitted"
    )
    scored = to_pandas(load_forests(nodes, FEATURES, ["total"]).score(fitted))
    assert (scored.prediction == scored.fitted).all()
    assert root_mean_square(scored.fitted - scored.label) < 0.2 * scored.label.std()


def test_large_input_backtest_beats_seasonal_naive_baseline(many_rows, store_days):
    backtest = to_pandas(
        lagged_models.backtest_months(store_days, [date(2025, 4, 1)], SMALL_FOREST)
    )
    forest_rmse, baseline_rmse = (
        root_mean_square(backtest[name] - backtest.actual)
        for name in ("prediction", "baseline")
    )
    assert len(backtest) == 90 and forest_rmse < baseline_rmse


def test_large_input_grid_search_evaluates_every_candidate(many_rows, store_days):
    report, best_settings, nodes = run_grid_search(
        store_days, date(2025, 4, 1), (1, 3), (1, 40), SMALL_FOREST
    )
    report = to_pandas(report)
    assert len(report) == 4 and (report.rmse < report.baseline_rmse).all()
    assert best_settings.max_depth == to_pandas(nodes).node_depth.max() == 3


def test_large_input_produces_prediction_interval_for_every_holdout_day(
    many_rows, spark, data
):
    scored = to_pandas(training.holdout_intervals(spark, data, SMALL_FOREST))
    scored = scored.merge(
        expected_result(data, "training_matrix"), how="outer", validate="1:1"
    )
    assert (scored.actual == scored.label).all()
    assert ((scored.lower_bound <= scored.upper_bound) == scored.is_holdout).all()
    for _, holdout in scored[scored.is_holdout].groupby("metric"):
        assert root_mean_square(
            holdout.prediction - holdout.actual
        ) < holdout.actual.std(ddof=0)


def test_large_input_forecast_preserves_per_store_mean(many_rows, store_days):
    forecast = to_pandas(lagged_models.forecast_stores(store_days, [], SMALL_FOREST))
    assert forecast.groupby("store_id").total_forecast.mean().tolist() == pytest.approx(
        [24, 29, 34], rel=0.1
    )


def test_large_input_saved_forests_report_full_training_row_count(
    many_rows, spark, data, folder
):
    report = to_pandas(
        training.train_and_save_forests(spark, data, folder, SMALL_FOREST)
    )
    assert set(report.train_rows) == {
        (~expected_result(data, "holdout_split").is_holdout).sum()
    }
    assert set(report.tree_count) == {5} and np.allclose(
        report.groupby("metric").importance.sum(), 1
    )


def test_binned_gradient_boosting_matches_mllib(rows):
    with binned_forests.binned_rows(rows, FEATURES, 32) as train:
        binned_model = binned_forests.fit_gradient_boosting(train, 3, 3, 20, 0.3)
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        rows
    )
    mllib_model = GBTRegressor(
        maxIter=3, maxDepth=3, minInstancesPerNode=20, stepSize=0.3
    ).fit(assembled_df)
    scored = to_pandas(
        shared_forests.add_prediction(
            binned_model,
            mllib_model.transform(assembled_df).drop("features"),
            FEATURES,
            "binned",
        )
    )
    np.testing.assert_allclose(scored.binned, scored.prediction, atol=1e-5)
