"""Tests that compare saved-model scoring with a reference node-by-node tree traversal."""

from collections import Counter
from dataclasses import replace
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest

from ordertide.operators.features import WEEKLY, Lookback
from ordertide.operators.recursion import forecast_recursively
from ordertide.operators.saved_forests import (
    BroadcastForests,
    JoinBasedForests,
    load_forests,
)
from ordertide.plans import scoring
from ordertide.settings import METRICS
from ordertide.sources.inputs import SCHEMAS
from tests.support import (
    query_pandas,
    expected_result,
    to_pandas,
    submit_jobs,
    root_mean_square,
    collect_sorted_rows,
    run_sql,
    six_month_horizon,
)

# Tree traversal in pure Python is slow, so each test samples about this many rows across all stores.
TRAVERSED_ROW_COUNT = 300


class ReferenceForest:
    def __init__(self, data):
        self.nodes = {
            node["node_id"]: node
            for node in run_sql(data, "FROM forest_nodes").to_pylist()
        }
        roots = [node for node in self.nodes.values() if node["node_depth"] == 0]
        self.roots = {
            metric: [node for node in roots if node["metric"] == metric]
            for metric in METRICS
        }
        self.holidays = set(query_pandas(data, "FROM holiday_calendar").holiday_date)

    def paths(self, metric, day, ma_3, ma_7):
        features = {
            "weekday": day.weekday(),
            "is_weekend": day.weekday() >= 5,
            "day_of_month": day.day,
            "month": day.month,
        }
        features |= {"year": day.year, "is_holiday": day in self.holidays}
        features |= {
            "ma_3": float(np.nan_to_num(ma_3)),
            "ma_7": float(np.nan_to_num(ma_7)),
        }
        for node in self.roots[metric]:
            path = []
            while node:
                path.append(node)
                if node["feature"] not in features or node["threshold"] is None:
                    break
                node = self.nodes.get(
                    node[
                        (
                            "left_id"
                            if features[node["feature"]] <= node["threshold"]
                            else "right_id"
                        )
                    ]
                )
            yield path

    def values(self, *args):
        return np.array([path[-1]["node_value"] for path in self.paths(*args)])


@pytest.fixture(scope="module")
def walker(data):
    return ReferenceForest(data)


@pytest.fixture(scope="module")
def history(data):
    return (
        expected_result(data, "daily_features")
        .set_index(["store_id", "period"])
        .sort_index()
    )


@pytest.fixture(scope="module")
def result(spark, data):
    job_names = (
        "forecast_with_saved_forest",
        "saved_forest_intervals",
        "saved_forest_contributions",
        "recursive_forecast",
    )
    futures = submit_jobs(
        {name: partial(getattr(scoring, name), spark, data) for name in job_names}
    )
    return (
        lambda name: futures[name]
        .result()
        .to_pandas()
        .sort_values(["store_id", "period"])
    )


def get_moving_averages(history, row, metric):
    return history.loc[(row.store_id, row.period), [f"{metric}_ma_3", f"{metric}_ma_7"]]


def test_prediction_intervals_match_reference(result, walker, history):
    scored = result("saved_forest_intervals")
    for metric, group in scored.groupby("metric"):
        assert group.actual.tolist() == history[metric].fillna(0).tolist()
    for _, group in scored.groupby(["store_id", "metric"]):
        assert np.allclose(
            group.series_rmse, root_mean_square(group.prediction - group.actual)
        )
    for row in (
        scored.sample(frac=1, random_state=0).head(TRAVERSED_ROW_COUNT).itertuples()
    ):
        tree_predictions = walker.values(
            row.metric, row.period, *get_moving_averages(history, row, row.metric)
        )
        expected = [
            tree_predictions.mean(),
            *np.percentile(tree_predictions, [2.5, 97.5]),
        ]
        assert [row.prediction, row.lower_bound, row.upper_bound] == pytest.approx(
            expected, abs=1e-9
        )


def test_forecast_matches_reference(result, walker, history):
    forecast = result("forecast_with_saved_forest")
    assert list(
        forecast[~forecast.is_future].set_index(["store_id", "period"]).index
    ) == list(history.index)
    for store_id, store_forecast in forecast.groupby("store_id"):
        assert store_forecast[
            store_forecast.is_future
        ].period.tolist() == six_month_horizon(history.loc[store_id].index.max())
    for row in (
        forecast.sample(frac=1, random_state=0).head(TRAVERSED_ROW_COUNT).itertuples()
    ):
        for metric in METRICS:
            tree_predictions = walker.values(
                metric,
                row.period,
                *(
                    (0, 0)
                    if row.is_future
                    else get_moving_averages(history, row, metric)
                ),
            )
            assert getattr(row, f"{metric}_forecast") == round(tree_predictions.mean())


def test_feature_contributions_match_reference(result, walker, history):
    explanations = result("saved_forest_contributions")
    assert len(explanations) == len(history)
    for row in (
        explanations.sample(frac=1, random_state=0)
        .head(TRAVERSED_ROW_COUNT)
        .itertuples()
    ):
        paths, contributions = (
            list(
                walker.paths(
                    "total", row.period, *get_moving_averages(history, row, "total")
                )
            ),
            Counter(),
        )
        for path in paths:
            for parent, child in zip(path, path[1:]):
                contributions[parent["feature"]] += (
                    child["node_value"] - parent["node_value"]
                ) / len(paths)
        assert row[3:] == pytest.approx(
            [
                np.mean([path[0]["node_value"] for path in paths]),
                contributions["weekday"] + contributions["is_weekend"],
                contributions["day_of_month"]
                + contributions["month"]
                + contributions["year"],
                contributions["is_holiday"],
                contributions["ma_3"] + contributions["ma_7"],
                np.mean([path[-1]["node_value"] for path in paths]),
            ],
            abs=1e-9,
        )


def test_recursive_forecast_matches_reference(result, walker, history):
    forecast = result("recursive_forecast")
    stores_by_history_length = history.groupby("store_id").size().sort_values().index
    assert set(forecast.store_id) == set(stores_by_history_length)
    for store_id in stores_by_history_length[
        [0, 1, len(stores_by_history_length) // 2, -1]
    ]:
        store_forecast = forecast[forecast.store_id == store_id]
        assert store_forecast.period.tolist() == six_month_horizon(
            history.loc[store_id].index.max()
        )
        for metric in METRICS:
            series = history.loc[store_id, metric].tolist()
            for day in store_forecast.period:
                moving_averages = (
                    pd.Series(series[-window_size:], dtype=float).mean()
                    for window_size in (3, 7)
                )
                series.append(
                    round(walker.values(metric, day, *moving_averages).mean())
                )
            assert (
                store_forecast[f"{metric}_forecast"].tolist()
                == series[-len(store_forecast) :]
            )


def test_recursive_forecast_is_unchanged_when_node_limit_allows_only_one_forest(
    spark, data, result, monkeypatch
):
    max_forest_nodes = int(
        query_pandas(
            data, "SELECT count(*) AS nodes FROM forest_nodes GROUP BY metric"
        ).nodes.max()
    )
    monkeypatch.setattr(
        scoring,
        "load_forests",
        partial(load_forests, max_nodes=max_forest_nodes * 3 // 2),
    )
    forecast = to_pandas(
        scoring.recursive_forecast(spark, data).orderBy("store_id", "period")
    )
    assert forecast.equals(result("recursive_forecast").reset_index(drop=True))


@pytest.fixture(scope="module")
def damaged_nodes(spark):
    nodes = [
        # The second tree's right child does not exist, and its left child splits on an unknown feature.
        (10, "total", 1, 0, "mean", 2.0, 11, 404, 6.0),
        (11, "total", 1, 1, "weather", 0.0, 1, 1, 4.0),
        (1, "total", 0, 0, "mean", 4.0, 2, 3, 5.0),
        (2, "total", 0, 1, "is_holiday", 0.5, None, 4, 3.0),
        (3, "total", 0, 1, "mean", None, 2, 2, 9.0),
        (4, "total", 0, 2, None, None, None, None, 1.0),
    ]
    return spark.createDataFrame(nodes, SCHEMAS["forest_nodes"]).coalesce(1).cache()


@pytest.mark.parametrize(
    ("max_nodes", "kind"), [(6, BroadcastForests), (5, JoinBasedForests)]
)
def test_broadcast_and_join_based_traversal_stop_at_malformed_nodes(
    spark, damaged_nodes, max_nodes, kind
):
    model = load_forests(damaged_nodes, ["is_holiday", "mean"], ["total"], max_nodes)
    assert isinstance(model, kind)
    df = spark.sql(
        "VALUES ('total', true, 2.0D), ('total', false, 4.0D), ('total', false, 5.0D)"
    )
    df = df.toDF("metric", "is_holiday", "mean")
    assert collect_sorted_rows(
        model.score(df, 0.5, detailed="mean < 5").drop("metric", "is_holiday")
    ) == [
        (2, 2.5, 1.75, 3.25, [1, 4]),
        (4, 4.5, 3.75, 5.25, [3, 6]),
        (5, 7.5, 6.75, 8.25, None),
    ]
    explanations_df = model.explain(df).drop("metric", "is_holiday")
    assert collect_sorted_rows(explanations_df) == [
        (2, 5.5, [-1, -2]),
        (4, 5.5, [0, -1]),
        (5, 5.5, [0, 2]),
    ]


def test_recursive_forecast_runs_per_metric_when_model_exceeds_broadcast_limit(
    spark, damaged_nodes
):
    # The "delivered" root points to a leaf of the "total" forest.
    delivered_nodes = spark.createDataFrame(
        [(20, "delivered", 0, 0, "mean", 9.0, 4, None, 7.0)], SCHEMAS["forest_nodes"]
    )
    labels_df = spark.sql(
        """VALUES (DATE '2024-12-23', 'total', 1), (DATE '2024-12-30', 'total', NULL),
        (DATE '2024-12-30', 'delivered', 3) AS labels(period, metric, label)"""
    )

    def run_forecast(max_nodes, weeks):
        """Return the forecast rows and the number of Spark jobs used to compute them."""
        model = load_forests(
            damaged_nodes.union(delivered_nodes),
            ["is_holiday", "mean"],
            ["total"],
            max_nodes,
        )
        grain = replace(WEEKLY, horizon_weeks=weeks)
        job_group = f"{max_nodes} nodes, {weeks} weeks"
        spark.sparkContext.setJobGroup(job_group, job_group)
        forecast_df = forecast_recursively(
            labels_df, [(1, 6)], model, {"mean": Lookback(2)}, [], True, grain
        )
        rows = collect_sorted_rows(forecast_df.select("period", "metric", "prediction"))
        return rows, len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )

    (
        (broadcast_rows, _),
        (short_horizon_rows, short_job_count),
        (long_horizon_rows, long_job_count),
    ) = (run_forecast(7, 26), run_forecast(6, 3), run_forecast(6, 26))
    assert [row for row in short_horizon_rows if row[1] == "total"] == [
        (date(2025, 1, 6), "total", 2),
        (date(2025, 1, 13), "total", 4),
        (date(2025, 1, 20), "total", 4),
    ]
    assert (
        long_horizon_rows == broadcast_rows
        and broadcast_rows[0] == (date(2025, 1, 6), "delivered", 1)
        and long_job_count < 1.2 * short_job_count
    )
    with pytest.raises(ValueError, match='"total" has over 5 nodes'):
        run_forecast(5, 3)


@pytest.mark.parametrize("max_nodes", [6, 5])
def test_load_forests_raises_for_metric_without_trees(damaged_nodes, max_nodes):
    with pytest.raises(ValueError, match='"delivered"'):
        load_forests(damaged_nodes, ["mean"], max_nodes=max_nodes)
