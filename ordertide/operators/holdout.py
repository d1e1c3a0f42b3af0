"""Train/holdout splitting and holdout evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    concat_ws,
    count,
    desc,
    lit,
    md5,
    row_number,
    when,
)

from ordertide.functions.numbers import constant_baseline_rmse, rmse
from ordertide.settings import DEFAULT_FOREST, STORE_KEYS, ForestSettings

PREVIEW_ROWS = 5


def split_holdout(
    df: DataFrame,
    keys: Sequence[str] = STORE_KEYS,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Flag a random fraction of each series' periods, rounded up, as ``is_holdout``.

    Periods are ordered by a hash of the seed, series keys and date, and ``draw`` is the rank in that order.
    The split is therefore identical across metrics and reruns, and independent of partitioning and of other
    series. Also adds the counts ``series_rows`` and ``holdout_rows``.
    """
    base_window = Window.partitionBy(*keys, *({"metric"} & set(df.columns)))
    sort_hash = md5(
        concat_ws(
            "|",
            lit(settings.seed),
            *(() if settings.holdout_by_date else keys),
            "period",
        )
    )
    ordered_window = (
        base_window.orderBy(desc("period"))
        if settings.chronological
        else base_window.orderBy(sort_hash, "period")
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Use Decimal because floating-point error can push a product just above an integer, which ceil would round up.
    holdout_fraction = lit(Decimal(str(settings.holdout_share)))
    return (
        df.withColumns(
            {
                "draw": row_number().over(ordered_window),
                "series_rows": count("*").over(unbounded_window),
            }
        )
        .withColumn(
            "holdout_rows", ceil(col("series_rows") * holdout_fraction).cast("long")
        )
        .withColumn("is_holdout", col("draw") <= col("holdout_rows"))
    )


def get_holdout_predictions(
    scored_df: DataFrame, keys: Sequence[str] = STORE_KEYS
) -> DataFrame:
    """Return the holdout periods with their predictions and intervals, numbered in sampling order."""
    return scored_df.filter("is_holdout").select(
        *keys,
        "metric",
        col("draw").alias("sample_no"),
        "period",
        col("label").alias("actual"),
        "prediction",
        "lower_bound",
        "upper_bound",
        "tree_predictions",
    )


def preview_holdout(
    scored_df: DataFrame, keys: Sequence[str] = STORE_KEYS, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``num_rows`` holdout samples of each series and metric."""
    return get_holdout_predictions(scored_df, keys).filter(col("sample_no") <= num_rows)


def holdout_rmse(scored_df: DataFrame, keys: Sequence[str] = STORE_KEYS) -> DataFrame:
    """Return the holdout RMSE per series and metric, with the RMSE of a baseline that predicts the training mean."""
    is_holdout = col("is_holdout")
    label = col("label")
    holdout_label = when(is_holdout, label)
    train_label = when(~is_holdout, label)
    return scored_df.groupBy(*keys, "metric").agg(
        count(train_label).alias("train_rows"),
        count(holdout_label).alias("holdout_rows"),
        rmse(col("prediction") - holdout_label).alias("rmse"),
        constant_baseline_rmse(holdout_label, avg(train_label)).alias("baseline_rmse"),
    )
