"""Tests for store-level models: output rows, out-of-sample accuracy and reproducibility."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from ordertide.operators import lagged_models, shared_forests
from ordertide.operators.features import WEEKLY, with_lagged_features
from ordertide.operators.forecasting import predict_series
from ordertide.operators.saved_forests import load_forests
from ordertide.operators.tuning import run_grid_search
from ordertide.plans import training
from ordertide.settings import METRICS, STORE_KEYS, ForestSettings
from ordertide.sources.tables import Table
from tests.support import to_pandas, root_mean_square, collect_sorted_rows

SUMMARY_BASED_JOBS = (
    training.holdout_intervals,
    training.lagged_store_forecast,
    training.holdout_rmse,
)
STORE_DAY_COLUMNS = ["store_id", "period"]


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def share_of_stores_improved(
    pdf, prediction_col, baseline_col, actual_col="actual", min_rows=60
):
    store_pdfs = [
        store_pdf
        for _, store_pdf in pdf.groupby("store_id")
        if len(store_pdf) >= min_rows
    ]
    errors = [
        [
            root_mean_square(store_pdf[column] - store_pdf[actual_col])
            for column in (prediction_col, baseline_col)
        ]
        for store_pdf in store_pdfs
    ]
    return np.mean([error < baseline_error for error, baseline_error in errors])


def assert_store_forecast(forecast, series, horizon_fn, min_rows):
    assert set(forecast.store_id) == set(series.store_id)
    for store_id, store_forecast in forecast.sort_values("period").groupby("store_id"):
        store_series = series[series.store_id == store_id]
        assert store_forecast[~store_forecast.is_future].period.tolist() == sorted(
            store_series.period
        )
        assert store_forecast[store_forecast.is_future].period.tolist() == horizon_fn(
            store_series.period.max()
        )
        for metric in METRICS:
            assert (
                store_forecast[f"{metric}_forecast"]
                .between(store_series[metric].min(), store_series[metric].max())
                .all()
            )
    history = series.assign(
        usual=series.groupby("store_id").total.transform("mean")
    ).merge(forecast, on=STORE_DAY_COLUMNS)
    assert (
        share_of_stores_improved(history, "total_forecast", "usual", "total", min_rows)
        > 0.9
    )


@pytest.fixture(scope="module")
def three_stores(spark):
    ids_df = spark.range(360, numPartitions=1)
    store_days_df = ids_df.selectExpr(
        "id % 3 AS store_id", "DATE '2025-01-06' + int(id / 3) AS period"
    )
    total_expr = "bigint((1 + 4 * store_id) * (2 + weekday(period)) + pmod(hash(store_id, period), 5) - 2)"
    return store_days_df.selectExpr(
        "*", *(f"{total_expr} AS {metric}" for metric in METRICS)
    )


def test_per_store_forests_are_independent_of_other_stores_and_row_order(three_stores):
    def predict(series_df):
        scored_df = predict_series(
            series_df, [], WEEKLY, STORE_KEYS, ForestSettings(trees=5)
        )
        return collect_sorted_rows(
            scored_df.where("store_id = 1 AND metric = 'total'").select(
                "period", "prediction"
            )
        )

    assert predict(three_stores) == predict(
        three_stores.where("store_id = 1").orderBy(desc("period"))
    )


def test_truncated_shared_forest_matches_shallow_forest_regardless_of_partitioning(
    spark, three_stores
):
    features = ["weekday", "lag_1", "lag_7"]
    df = (
        with_lagged_features(three_stores, [])
        .fillna(0)
        .selectExpr("*", "total AS label", "'total' AS metric")
    )
    with shared_forests.training_set(df, STORE_KEYS, features) as train_set:
        shallow_model = shared_forests.fit_forest(
            train_set, ForestSettings(trees=4, max_depth=2)
        )
    with shared_forests.training_set(
        df.repartition(5), STORE_KEYS, features
    ) as train_set:
        deep_model = shared_forests.fit_forest(
            train_set, ForestSettings(trees=4, max_depth=5)
        )
    truncated_nodes = shared_forests.truncate_to_depth(
        shared_forests.build_node_table(spark, deep_model, "total", features), 2
    )
    predicted_df = shared_forests.add_prediction(shallow_model, df, features, "shallow")
    scored_pdf = to_pandas(
        load_forests(truncated_nodes, features, ["total"]).score(predicted_df)
    )
    assert np.allclose(scored_pdf.prediction, scored_pdf.shallow)


def test_fit_in_groups_builds_distinct_trees_regardless_of_partitioning(spark):
    df = spark.range(25_000).selectExpr(
        "id % 7 AS store_id", "id AS period", "id % 50 AS lag_1"
    )
    df = df.selectExpr(
        "*", "lag_1 + pmod(hash(period), 9) AS label", "'total' AS metric"
    )
    settings = ForestSettings(trees=7, max_depth=4)
    nodes, repartitioned_nodes, empty_input_nodes = (
        shared_forests.fit_in_groups(input_df, STORE_KEYS, ["lag_1"], "total", settings)
        for input_df in (df, df.repartition(5), df.limit(0))
    )
    assert (
        collect_sorted_rows(nodes) == collect_sorted_rows(repartitioned_nodes)
        and empty_input_nodes is None
    )
    nodes_pdf = to_pandas(nodes)
    roots = nodes_pdf[nodes_pdf.node_depth == 0]
    assert nodes_pdf.node_id.is_unique and sorted(roots.tree_no) == list(range(7))
    assert roots.node_value.is_unique, "every tree has a bootstrap sample of its own"
    scored_pdf = to_pandas(load_forests(nodes, ["lag_1"], ["total"]).score(df))
    assert root_mean_square(scored_pdf.prediction - (scored_pdf.lag_1 + 4)) < 1


def test_saved_forest_is_retrained_when_training_data_changes(
    spark, three_stores, folder
):
    features_df = three_stores.selectExpr(
        "*", "weekday(period) AS weekday", "'total' AS metric", "false AS is_holdout"
    )
    table = Table(spark, folder)
    for label in (1, 2):
        train_df = features_df.withColumn("label", lit(label))
        training.train_forest(
            train_df, "total", ["weekday"], table, ForestSettings(trees=2)
        )
        assert collect_sorted_rows(table.read().select("node_value").distinct()) == [
            (label,)
        ]


def test_demand_quantization_reduces_shared_forest_error_for_busiest_store(spark):
    # Store n sells 2000 / n per day, so the three busiest stores all fall into MLlib's top quantile bin.
    store_days_df = spark.range(8000).selectExpr(
        "1 + id % 400 AS store_id", "date_from_unix_date(id) AS period"
    )
    df = store_days_df.selectExpr("*", "2000 / store_id AS ma_7", "ma_7 AS label")

    def compute_busiest_store_error(train_df):
        with shared_forests.training_set(train_df, STORE_KEYS, ["ma_7"]) as train_set:
            model = shared_forests.fit_forest(train_set, ForestSettings(trees=3))
        return abs(
            shared_forests.add_prediction(
                model, df.where("store_id = 1"), ["ma_7"], "fitted"
            )
            .first()
            .fitted
            - 2000
        )

    assert (
        compute_busiest_store_error(shared_forests.quantize_demand_features(df))
        < 100
        < compute_busiest_store_error(df)
    )


def test_forecast_preserves_store_level_and_weekly_seasonality(three_stores):
    forecast_df = lagged_models.forecast_stores(
        with_lagged_features(three_stores, []), [], ForestSettings(trees=10)
    )
    weekday_means_df = forecast_df.groupBy("store_id", F.weekday("period")).avg(
        "total_forecast"
    )
    store_id, weekday, mean_forecast = np.transpose(
        collect_sorted_rows(weekday_means_df)
    )
    np.testing.assert_allclose(
        mean_forecast, (1 + 4 * store_id) * (2 + weekday), rtol=0.2
    )


def test_backtest_has_no_target_leakage(three_stores):
    origin = date(2025, 4, 1)
    changed_from = date(2025, 4, 10)

    def predict(series_df):
        settings = ForestSettings(trees=4, max_depth=3)
        backtest_df = lagged_models.backtest_months(
            with_lagged_features(series_df, []), [origin], settings
        )
        return collect_sorted_rows(
            backtest_df.where(col("period") <= changed_from).select(
                *STORE_DAY_COLUMNS, "prediction"
            )
        )

    modified_df = three_stores.withColumn(
        "total", when(col("period") >= changed_from, 999).otherwise(col("total"))
    )
    assert predict(modified_df) == predict(three_stores)


def test_predictions_are_null_without_training_data(three_stores):
    features_df = with_lagged_features(three_stores, [])
    cutoff = date(2025, 1, 1)
    assert collect_sorted_rows(
        lagged_models.backtest_months(features_df, [cutoff])
        .select("prediction")
        .distinct()
    ) == [(None,)]
    challenger_df = lagged_models.run_boosting_challenger(features_df, cutoff)
    assert collect_sorted_rows(
        challenger_df.select("boosted_prediction").distinct()
    ) == [(None,)]
    report_df, _, nodes = run_grid_search(features_df, cutoff, (8, 4), (1, 20))
    assert nodes is None
    assert collect_sorted_rows(report_df.where("is_best")) == [
        (4, 20, 0, 360, None, None, True)
    ]
