"""Tests for the query plan and session properties that scalability depends on."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from ordertide.cli import discover_jobs
from ordertide.operators import joins
from ordertide.operators.features import DAILY
from ordertide.operators.forecasting import predict_series
from ordertide.operators.series import build_order_series
from ordertide.session import (
    heap_per_task_mb,
    materialize,
    new_scratch_path,
    get_shared_dir,
)
from ordertide.sources.inputs import read_orders
from tests.support import collect_sorted_rows


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("keys", [(), ("store_id",)])
def test_predict_series_uses_single_shuffle_that_aqe_cannot_coalesce(
    spark, data, capsys, keys
):
    series = materialize(build_order_series(read_orders(spark, data), keys))
    plan = get_query_plan(predict_series(series, [], DAILY, keys), capsys)
    (shuffle,) = re.findall(r"Arguments: (?:hashpartitioning|SinglePartition).*", plan)
    assert "REPARTITION_BY_NUM" in shuffle


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data, capsys):
    plan = get_query_plan(
        discover_jobs()["forecast_accuracy_by_store"](spark, data), capsys
    )
    assert "struct<store_id:bigint,ordered_at:timestamp_ntz,status:string>" in plan
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(forecast_date,2025-08-31\)", plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(ordered_at\)", plan)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key and a ten-key lookup, with auto-broadcast and AQE off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(9000, numPartitions=32).selectExpr(
        "int(if(id % 3 = 0, 7, nullif(id, 5))) AS key", "id"
    )
    return df, session.range(10).selectExpr("id AS key", "-id AS value")


def test_lookup_is_broadcast_only_within_threshold(skewed, monkeypatch, capsys):
    for threshold, is_broadcast in ((10, True), (9, False)):
        monkeypatch.setattr(joins, "MAX_BROADCAST_ITEMS", threshold)
        assert (
            "BroadcastHashJoin"
            in get_query_plan(joins.lookup_join(*skewed, ["key"]), capsys)
        ) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_above_threshold_spreads_hot_key_and_matches_plain_join(
    skewed, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ITEMS", 0)
    df, lookup_df = skewed
    joined = joins.lookup_join(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    hot_key_counts = (
        joined.withColumn("task", spark_partition_id())
        .filter("key = 7")
        .groupBy("task")
        .count()
    )
    assert all(count < 1000 for _, count in hot_key_counts.collect())


def test_text_heavy_lookup_uses_shuffle_join_with_struct_key_and_existing_salt_column(
    skewed, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", 99)
    df = skewed[0].selectExpr("struct(id) AS key", "'mine' AS salt")
    lookup_df = skewed[1].selectExpr(
        "struct(nullif(key, 0) AS id) AS key", "repeat('x', 10) AS text"
    )
    joined = joins.lookup_join(df, lookup_df, ["key"])
    assert "Broadcast" not in get_query_plan(joined, capsys)
    assert collect_sorted_rows(joined) == [
        ((i,), "mine", "x" * 10) for i in range(1, 10)
    ]


def test_heap_per_task_uses_executor_settings_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert heap_per_task_mb(spark) == 1024 // 8


def fake_cluster_session(**settings):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_checkpoint_dir():
    configured_session = fake_cluster_session(
        **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "job").startswith(
        "hdfs:///shared/ordertide/job-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_cluster_session())
