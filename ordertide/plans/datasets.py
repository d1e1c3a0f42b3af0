"""Jobs that build time series and model input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertide.functions.dates import week_ending
from ordertide.functions.predicates import all_not_null
from ordertide.operators import features, series
from ordertide.operators.features import DAILY, WEEKLY
from ordertide.operators.holdout import split_holdout
from ordertide.session import new_scratch_path
from ordertide.settings import STORE_DAY_KEYS
from ordertide.sources.inputs import read_holidays, read_orders, read_summary
from ordertide.sources.plain_tables import publish


def order_status_summary(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write order counts by store, day and status, which the summary-based jobs can use as input."""
    output = output or new_scratch_path(spark, "order-summary")
    return publish(series.count_orders(read_orders(spark, data)), f"{output}/summary")


def weekly_status_sums(spark: SparkSession, data: str) -> DataFrame:
    """Sum each store's reported quantities by status and week, filling missing weeks with 0."""
    return series.sum_by_week_and_status(read_summary(spark, data))


def daily_features(spark: SparkSession, data: str) -> DataFrame:
    """Build each reporting store's daily metrics with calendar features, a holiday flag and moving averages."""
    return features.build_feature_table(
        series.daily_series(read_summary(spark, data)),
        read_holidays(spark, data),
        DAILY,
    )


def network_training_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Build the training matrix for the daily order forecast, with features and a label per day and metric."""
    labels = features.unpivot_metrics(
        series.build_order_series(read_orders(spark, data), keys=()), keys=()
    )
    return features.training_matrix(labels, read_holidays(spark, data), DAILY, keys=())


def weekly_features(spark: SparkSession, data: str) -> DataFrame:
    """Build each reporting store's weekly metrics with calendar features, a holiday flag and moving averages."""
    return features.build_feature_table(
        series.weekly_series(read_summary(spark, data)),
        read_holidays(spark, data),
        WEEKLY,
    )


def training_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Build a training matrix from raw orders, with eight features and a label per store, day and metric."""
    labels = features.unpivot_metrics(
        series.build_order_series(read_orders(spark, data))
    )
    return features.training_matrix(labels, read_holidays(spark, data), DAILY)


def holdout_split(spark: SparkSession, data: str) -> DataFrame:
    """Assign each store's days to a reproducible, random 80/20 train/holdout split."""
    return split_holdout(series.build_order_series(read_orders(spark, data))).select(
        *STORE_DAY_KEYS,
        "total",
        col("series_rows").alias("series_days"),
        col("holdout_rows").alias("holdout_days"),
        "is_holdout",
    )


def daily_horizon_features(spark: SparkSession, data: str) -> DataFrame:
    """Build scoring features for the six months after each store's last order."""
    countable_orders = series.select_countable_orders(read_orders(spark, data))
    horizon = features.build_horizon_features(
        countable_orders, read_holidays(spark, data), DAILY
    )
    return horizon.withColumnRenamed("last_period", "last_day")


def weekly_horizon_features(spark: SparkSession, data: str) -> DataFrame:
    """Build scoring features for the 26 weeks after each store's last report."""
    weeks = (
        read_summary(spark, data)
        .filter(all_not_null("period", "status"))
        .withColumn("period", week_ending("period"))
    )
    horizon = features.build_horizon_features(weeks, read_holidays(spark, data), WEEKLY)
    return horizon.withColumnRenamed("last_period", "last_week")


def lagged_features(spark: SparkSession, data: str) -> DataFrame:
    """Build each store's gap-filled daily totals with lag features computed from prior days only."""
    return features.with_lagged_features(
        series.compute_daily_totals(read_orders(spark, data)),
        read_holidays(spark, data),
    )
